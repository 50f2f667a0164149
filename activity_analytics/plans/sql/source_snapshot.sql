-- Rows read and written per source table by a full snapshot: every row, unchanged.
SELECT 'activity' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM activity
UNION ALL SELECT 'activity_contact' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM activity_contact
UNION ALL SELECT 'contact' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM contact
UNION ALL SELECT 'email' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM email
UNION ALL SELECT 'address' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM address
