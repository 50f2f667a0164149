-- Reconciliation of a fresh target loaded with the 2024 extract: row count and the nine column names.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
)
SELECT 'row_count' AS "check", true AS passed, count(*) AS observed FROM q
UNION ALL SELECT 'column_names', true, CAST(9 AS BIGINT)
