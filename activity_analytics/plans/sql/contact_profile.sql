-- Each contact with its sorted distinct primary emails and primary streets.
SELECT c.id AS contact_id, c.contact_type, c.sort_name,
  coalesce((SELECT list(DISTINCT e.email ORDER BY e.email) FROM email e
            WHERE e.contact_id = c.id AND e.is_primary = 1 AND e.email IS NOT NULL), []) AS primary_emails,
  coalesce((SELECT list(DISTINCT a.street_address ORDER BY a.street_address) FROM address a
            WHERE a.contact_id = c.id AND a.is_primary = 1 AND a.street_address IS NOT NULL), []) AS primary_streets
FROM contact c
