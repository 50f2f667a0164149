-- Subject and email-list values of the 2024 report longer than 255 characters.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
),
p AS (
  SELECT DISTINCT l.activity_id, l.record_type_id, c.id AS contact_id
  FROM activity_contact l JOIN contact c ON c.id = l.contact_id
  WHERE l.record_type_id IN (1, 2, 3) AND l.activity_id IN (SELECT id FROM q)
),
pe AS (
  SELECT DISTINCT p.activity_id, p.record_type_id, e.email
  FROM p JOIN email e ON e.contact_id = p.contact_id
  WHERE e.is_primary = 1 AND e.email IS NOT NULL
),
cells AS (
  SELECT id AS activity_id, 'civicrm_activity_activity_subject' AS column_name, subject AS v FROM q
  UNION ALL SELECT activity_id, 'civicrm_email_contact_source_email', string_agg(email, chr(10) || chr(10) || ';') FROM pe WHERE record_type_id = 2 GROUP BY activity_id
  UNION ALL SELECT activity_id, 'civicrm_email_contact_target_email', string_agg(email, chr(10) || chr(10) || ';') FROM pe WHERE record_type_id = 3 GROUP BY activity_id
)
SELECT activity_id, column_name, CAST(length(v) AS INTEGER) AS chars FROM cells WHERE length(v) > 255
