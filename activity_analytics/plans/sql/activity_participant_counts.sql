-- Distinct assignees, sources and targets of each qualifying 2024 activity.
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
SELECT q.id AS activity_id,
  (SELECT count(*) FROM part WHERE part.activity_id = q.id AND record_type_id = 1) AS assignees,
  (SELECT count(*) FROM part WHERE part.activity_id = q.id AND record_type_id = 2) AS sources,
  (SELECT count(*) FROM part WHERE part.activity_id = q.id AND record_type_id = 3) AS targets
FROM q
