-- Link triples stored two or more times.
SELECT activity_id, contact_id, record_type_id, count(*) AS copies
FROM activity_contact GROUP BY activity_id, contact_id, record_type_id HAVING count(*) >= 2
