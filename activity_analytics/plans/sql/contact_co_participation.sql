-- Contact pairs sharing two or more qualifying 2024 activities of at most 50 participants.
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
m AS (SELECT DISTINCT activity_id, contact_id FROM part),
small AS (SELECT activity_id FROM m GROUP BY activity_id HAVING count(*) <= 50)
SELECT a.contact_id AS contact_a, b.contact_id AS contact_b, count(*) AS shared
FROM m a JOIN m b ON a.activity_id = b.activity_id AND a.contact_id < b.contact_id
WHERE a.activity_id IN (SELECT activity_id FROM small)
GROUP BY a.contact_id, b.contact_id HAVING count(*) >= 2
