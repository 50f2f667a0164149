-- Source links of qualifying 2024 activities with each primary email of the contact.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT l.activity_id, c.id AS contact_source_id, e.email AS email_source
FROM activity_contact l JOIN contact c ON c.id = l.contact_id
LEFT JOIN email e ON e.contact_id = c.id AND e.is_primary = 1
WHERE l.record_type_id = 2 AND l.activity_id IN (SELECT id FROM q)
