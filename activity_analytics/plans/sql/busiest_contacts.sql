-- The 100 contacts in the most distinct qualifying 2024 activities, ties by contact id.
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
per AS (SELECT contact_id, count(DISTINCT activity_id) AS activities FROM part GROUP BY contact_id)
SELECT CAST(row_number() OVER (ORDER BY per.activities DESC, per.contact_id) AS INTEGER) AS rank,
  per.contact_id, c.sort_name, per.activities
FROM per JOIN contact c ON c.id = per.contact_id
ORDER BY rank LIMIT 100
