-- Per contact and role: the distinct qualifying 2024 activities, ascending.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
),
part AS (
  SELECT DISTINCT l.activity_id, l.record_type_id, l.contact_id
  FROM activity_contact l
  WHERE l.record_type_id IN (1, 2, 3)
    AND l.activity_id IN (SELECT id FROM q)
    AND l.contact_id IN (SELECT id FROM contact)
)
SELECT contact_id, record_type_id, list(activity_id ORDER BY activity_id) AS activity_ids, count(*) AS activities
FROM part GROUP BY contact_id, record_type_id
