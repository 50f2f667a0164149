-- Whether the activity report for the whole day 2022-01-01 has a row.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1 AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2022-01-01 00:00:00' AND activity_date_time < TIMESTAMP '2022-01-02 00:00:00'
)
SELECT 'source_smoke' AS "check", count(*) > 0 AS passed, count(*) AS observed FROM q
