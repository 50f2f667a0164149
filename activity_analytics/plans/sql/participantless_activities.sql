-- Qualifying 2024 activities with no role 1-3 link to an existing contact.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT q.id AS activity_id, EXISTS (SELECT 1 FROM activity_contact l WHERE l.activity_id = q.id) AS has_links
FROM q
WHERE NOT EXISTS (
  SELECT 1 FROM activity_contact l JOIN contact c ON c.id = l.contact_id
  WHERE l.activity_id = q.id AND l.record_type_id IN (1, 2, 3))
