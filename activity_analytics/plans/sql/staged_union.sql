-- Staging relation: target rows, assignee rows and source rows of 2024 under one 23-column schema.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
),
t AS (
SELECT c.sort_name AS civicrm_contact_contact_target, c.id AS civicrm_contact_contact_target_id,
  e.email AS civicrm_email_contact_target_email,
  q.id AS civicrm_activity_id, q.source_record_id AS civicrm_activity_source_record_id,
  q.activity_type_id AS civicrm_activity_activity_type_id, q.subject AS civicrm_activity_activity_subject,
  q.activity_date_time AS civicrm_activity_activity_date_time, q.status_id AS civicrm_activity_status_id,
  q.details AS civicrm_activity_details,
  a.street_name AS civicrm_address_street_name, a.street_number AS civicrm_address_street_number,
  a.street_address AS civicrm_address_street_address, a.city AS civicrm_address_city,
  a.postal_code AS civicrm_address_postal_code
FROM q JOIN activity_contact l ON l.activity_id = q.id AND l.record_type_id = 3
JOIN contact c ON c.id = l.contact_id
LEFT JOIN email e ON e.contact_id = c.id AND e.is_primary = 1
LEFT JOIN address a ON a.contact_id = c.id AND a.is_primary = 1
)
SELECT civicrm_contact_contact_target, CAST(civicrm_contact_contact_target_id AS VARCHAR) AS civicrm_contact_contact_target_id,
  civicrm_email_contact_target_email, civicrm_activity_id, civicrm_activity_source_record_id,
  civicrm_activity_activity_type_id, civicrm_activity_activity_subject, civicrm_activity_activity_date_time,
  civicrm_activity_status_id, civicrm_activity_details, civicrm_address_street_name, civicrm_address_street_number,
  civicrm_address_street_address, civicrm_address_city, civicrm_address_postal_code,
  NULL::VARCHAR AS civicrm_contact_contact_assignee, NULL::VARCHAR AS civicrm_contact_contact_source,
  NULL::VARCHAR AS civicrm_contact_contact_assignee_id, NULL::VARCHAR AS civicrm_contact_contact_source_id,
  NULL::VARCHAR AS civicrm_phone_contact_assignee_phone, NULL::VARCHAR AS civicrm_phone_contact_source_phone,
  NULL::VARCHAR AS civicrm_email_contact_assignee_email, NULL::VARCHAR AS civicrm_email_contact_source_email
FROM t
UNION ALL
SELECT NULL, NULL, NULL, q.id, q.source_record_id, q.activity_type_id, q.subject, q.activity_date_time, q.status_id,
  q.details, NULL, NULL, NULL, NULL, NULL,
  c.sort_name, NULL, CAST(c.id AS VARCHAR), NULL, NULL, NULL, NULL, NULL
FROM q JOIN activity_contact l ON l.activity_id = q.id AND l.record_type_id = 1
JOIN contact c ON c.id = l.contact_id
UNION ALL
SELECT NULL, NULL, NULL, q.id, q.source_record_id, q.activity_type_id, q.subject, q.activity_date_time, q.status_id,
  q.details, NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, NULL, CAST(c.id AS VARCHAR), NULL, NULL, NULL, e.email
FROM q JOIN activity_contact l ON l.activity_id = q.id AND l.record_type_id = 2
JOIN contact c ON c.id = l.contact_id
LEFT JOIN email e ON e.contact_id = c.id AND e.is_primary = 1
