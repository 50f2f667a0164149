-- Activity days of 2021-2024 with rows modified on or after 2024-06-01, which a daily backfill must rebuild.
SELECT CAST(activity_date_time AS DATE) AS report_date, count(*) AS modified_activities
FROM activity
WHERE activity_date_time >= TIMESTAMP '2021-01-01 00:00:00' AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
  AND modified_date >= TIMESTAMP '2024-06-01 00:00:00'
GROUP BY 1
