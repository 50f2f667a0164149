-- Every activity dated in 2024 with the first rule that drops it from the report.
SELECT id AS activity_id,
  CASE WHEN is_test IS NULL OR is_deleted IS NULL OR is_current_revision IS NULL THEN 'null_flag'
       WHEN is_test <> 0 THEN 'test'
       WHEN is_deleted <> 0 THEN 'deleted'
       WHEN is_current_revision <> 1 THEN 'superseded'
       WHEN activity_type_id IS NULL OR activity_type_id NOT IN (35, 36, 7) THEN 'type'
       ELSE 'kept' END AS reason
FROM activity
WHERE activity_date_time >= TIMESTAMP '2024-01-01 00:00:00' AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
