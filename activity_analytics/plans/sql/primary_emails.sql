-- Each contact with each of its primary emails; one NULL row when it has none.
SELECT c.id AS contact_id, e.email FROM contact c
LEFT JOIN email e ON e.contact_id = c.id AND e.is_primary = 1
