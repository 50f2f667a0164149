-- Revision chains (original id, else own id) with two or more rows.
SELECT coalesce(original_id, id) AS original_id, count(*) AS revisions,
  count(*) FILTER (WHERE is_current_revision = 1) AS current_revisions, max(id) AS latest_id
FROM activity GROUP BY coalesce(original_id, id) HAVING count(*) >= 2
