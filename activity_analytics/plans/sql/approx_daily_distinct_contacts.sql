-- Distinct contacts taking part in qualifying activities per day of 2021-2024, counted exactly.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2021-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
),
l AS (SELECT l.contact_id, CAST(q.activity_date_time AS DATE) AS day FROM activity_contact l JOIN q ON q.id = l.activity_id
      WHERE l.record_type_id IN (1, 2, 3) AND l.contact_id IN (SELECT id FROM contact))
SELECT day, CAST(count(DISTINCT contact_id) AS DOUBLE) AS contacts_estimate FROM l GROUP BY day
