-- Distinct link triples whose activity or contact is missing, with copies.
SELECT activity_id, contact_id, record_type_id,
  CASE WHEN activity_id NOT IN (SELECT id FROM activity) AND contact_id NOT IN (SELECT id FROM contact) THEN 'both'
       WHEN activity_id NOT IN (SELECT id FROM activity) THEN 'activity' ELSE 'contact' END AS missing,
  count(*) AS copies
FROM activity_contact
WHERE activity_id NOT IN (SELECT id FROM activity) OR contact_id NOT IN (SELECT id FROM contact)
GROUP BY activity_id, contact_id, record_type_id
