-- Distinct 2024 target contacts with each primary email and address, and their activity counts.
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
),
t AS (SELECT contact_id, count(*) AS activities FROM part WHERE record_type_id = 3 GROUP BY contact_id)
SELECT DISTINCT c.id AS contact_id, c.sort_name, e.email, a.street_address, a.city, a.postal_code, t.activities
FROM t JOIN contact c ON c.id = t.contact_id
LEFT JOIN email e ON e.contact_id = c.id AND e.is_primary = 1
LEFT JOIN address a ON a.contact_id = c.id AND a.is_primary = 1
