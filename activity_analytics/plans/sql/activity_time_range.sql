-- Activities timed from 2022-01-01 00:00:00 to 2022-01-01 23:59:59, both inclusive, at full precision.
SELECT id, activity_date_time FROM activity
WHERE activity_date_time BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-01-01 23:59:59'
