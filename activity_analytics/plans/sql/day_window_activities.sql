-- Activities dated on the whole day 2023-06-01, every fraction of its last second included.
SELECT id, activity_date_time FROM activity
WHERE activity_date_time >= TIMESTAMP '2023-06-01 00:00:00' AND activity_date_time < TIMESTAMP '2023-06-02 00:00:00'
