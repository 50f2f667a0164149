-- Per contact and role, the latest qualifying activity over all dates and the largest id at that time.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7) AND activity_date_time IS NOT NULL
),
part AS (
  SELECT DISTINCT l.activity_id, l.record_type_id, l.contact_id, q.activity_date_time
  FROM activity_contact l JOIN q ON q.id = l.activity_id
  WHERE l.record_type_id IN (1, 2, 3) AND l.contact_id IN (SELECT id FROM contact)
),
latest AS (SELECT contact_id, record_type_id, max(activity_date_time) AS t FROM part GROUP BY 1, 2)
SELECT latest.contact_id, latest.record_type_id, latest.t AS last_activity_time,
  (SELECT max(p.activity_id) FROM part p WHERE p.contact_id = latest.contact_id
     AND p.record_type_id = latest.record_type_id AND p.activity_date_time = latest.t) AS last_activity_id
FROM latest
