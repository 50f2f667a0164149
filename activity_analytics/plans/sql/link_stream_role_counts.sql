-- Per role over the whole link stream: link rows, distinct activities, distinct contacts.
SELECT record_type_id, count(*) AS links, count(DISTINCT activity_id) AS activities, count(DISTINCT contact_id) AS contacts
FROM activity_contact GROUP BY record_type_id
