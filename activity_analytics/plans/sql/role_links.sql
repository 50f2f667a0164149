-- Target links (role 3) of qualifying 2024 activities, repeats and missing contacts kept.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT l.activity_id, l.contact_id, l.record_type_id FROM activity_contact l
WHERE l.record_type_id = 3 AND l.activity_id IN (SELECT id FROM q)
