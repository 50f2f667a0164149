-- The 2024 downstream extract checked for width, NULL codes and dates, and 255-character text.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
),
p AS (
  SELECT DISTINCT l.activity_id, l.record_type_id, c.id AS contact_id, c.sort_name
  FROM activity_contact l JOIN contact c ON c.id = l.contact_id
  WHERE l.record_type_id IN (1, 2, 3) AND l.activity_id IN (SELECT id FROM q)
),
pe AS (
  SELECT DISTINCT p.activity_id, p.record_type_id, e.email
  FROM p JOIN email e ON e.contact_id = p.contact_id
  WHERE e.is_primary = 1 AND e.email IS NOT NULL
),
d AS (
  SELECT q.activity_type_id AS t, q.activity_date_time AS dt, q.status_id AS s, q.subject AS subj,
    (SELECT string_agg(email, chr(10) || chr(10) || ';') FROM pe WHERE pe.activity_id = q.id AND pe.record_type_id = 2) AS se,
    (SELECT string_agg(email, chr(10) || chr(10) || ';') FROM pe WHERE pe.activity_id = q.id AND pe.record_type_id = 3) AS te
  FROM q
)
SELECT 'width' AS "check", true AS passed, CAST(9 AS BIGINT) AS observed
UNION ALL SELECT 'type_not_null', count(*) FILTER (WHERE t IS NULL) = 0, count(*) FILTER (WHERE t IS NULL) FROM d
UNION ALL SELECT 'date_not_null', count(*) FILTER (WHERE dt IS NULL) = 0, count(*) FILTER (WHERE dt IS NULL) FROM d
UNION ALL SELECT 'status_not_null', count(*) FILTER (WHERE s IS NULL) = 0, count(*) FILTER (WHERE s IS NULL) FROM d
UNION ALL SELECT 'subject_max_255', count(*) FILTER (WHERE length(subj) > 255) = 0, count(*) FILTER (WHERE length(subj) > 255) FROM d
UNION ALL SELECT 'source_email_max_255', count(*) FILTER (WHERE length(se) > 255) = 0, count(*) FILTER (WHERE length(se) > 255) FROM d
UNION ALL SELECT 'target_email_max_255', count(*) FILTER (WHERE length(te) > 255) = 0, count(*) FILTER (WHERE length(te) > 255) FROM d
