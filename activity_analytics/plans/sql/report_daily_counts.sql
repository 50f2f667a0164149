-- Qualifying 2024 activities per calendar day.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT CAST(activity_date_time AS DATE) AS report_date, count(*) AS report_rows FROM q GROUP BY 1
