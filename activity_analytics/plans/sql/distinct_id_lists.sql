-- Distinct contact ids per qualifying 2024 activity and role.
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
)
SELECT activity_id, record_type_id, array_to_string(list_sort(list(contact_id)), chr(10) || chr(10) || ';') AS contact_ids
FROM p GROUP BY activity_id, record_type_id
