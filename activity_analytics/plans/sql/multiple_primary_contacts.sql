-- Contacts with two or more primary email rows or primary address rows.
SELECT c.id AS contact_id,
  (SELECT count(*) FROM email e WHERE e.contact_id = c.id AND e.is_primary = 1) AS primary_email_rows,
  (SELECT count(*) FROM address a WHERE a.contact_id = c.id AND a.is_primary = 1) AS primary_address_rows
FROM contact c
WHERE (SELECT count(*) FROM email e WHERE e.contact_id = c.id AND e.is_primary = 1) >= 2
   OR (SELECT count(*) FROM address a WHERE a.contact_id = c.id AND a.is_primary = 1) >= 2
