-- Activities of types 35, 36 and 7.
SELECT id, activity_type_id FROM activity WHERE activity_type_id IN (35, 36, 7)
