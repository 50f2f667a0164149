-- Each contact with each of its primary addresses; NULL columns when it has none.
SELECT c.id AS contact_id, a.street_name, a.street_number, a.street_address, a.city, a.postal_code FROM contact c
LEFT JOIN address a ON a.contact_id = c.id AND a.is_primary = 1
