-- Qualifying activities of 2021-2024 per month, type and status.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2021-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT CAST(date_trunc('month', activity_date_time) AS DATE) AS month, activity_type_id, status_id, count(*) AS activities
FROM q GROUP BY 1, 2, 3
