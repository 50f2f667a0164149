-- Contacts holding at least 1% of the role 1-3 links of qualifying activities of 2021-2024, with exact shares.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2021-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
),
l AS (SELECT contact_id FROM activity_contact WHERE record_type_id IN (1, 2, 3) AND activity_id IN (SELECT id FROM q))
SELECT contact_id, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM l) AS share_estimate
FROM l GROUP BY contact_id HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM l) >= 0.01
