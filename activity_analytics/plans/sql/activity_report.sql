-- Activity report for 2024: one row per qualifying activity, each list an independent subquery.
WITH q AS (
  SELECT * FROM activity
  WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
    AND activity_type_id IN (35, 36, 7)
    AND activity_date_time >= TIMESTAMP '2024-01-01 00:00:00'
    AND activity_date_time < TIMESTAMP '2025-01-01 00:00:00'
),
p AS (
  SELECT DISTINCT l.activity_id, l.record_type_id, c.id AS contact_id, c.sort_name
  FROM activity_contact l JOIN contact c ON c.id = l.contact_id
  WHERE l.record_type_id IN (1, 2, 3) AND l.activity_id IN (SELECT id FROM q)
),
pe AS (
  SELECT DISTINCT p.activity_id, p.record_type_id, e.email
  FROM p JOIN email e ON e.contact_id = p.contact_id
  WHERE e.is_primary = 1 AND e.email IS NOT NULL
)
SELECT
  (SELECT array_to_string(list_sort(list(DISTINCT sort_name) FILTER (WHERE sort_name IS NOT NULL)), chr(10) || chr(10) || ';') FROM p WHERE p.activity_id = q.id AND p.record_type_id = 1) AS civicrm_contact_contact_assignee,
  (SELECT array_to_string(list_sort(list(DISTINCT sort_name) FILTER (WHERE sort_name IS NOT NULL)), chr(10) || chr(10) || ';') FROM p WHERE p.activity_id = q.id AND p.record_type_id = 3) AS civicrm_contact_contact_target,
  (SELECT array_to_string(list_sort(list(DISTINCT contact_id) FILTER (WHERE contact_id IS NOT NULL)), chr(10) || chr(10) || ';') FROM p WHERE p.activity_id = q.id AND p.record_type_id = 2) AS civicrm_contact_contact_source_id,
  (SELECT array_to_string(list_sort(list(DISTINCT contact_id) FILTER (WHERE contact_id IS NOT NULL)), chr(10) || chr(10) || ';') FROM p WHERE p.activity_id = q.id AND p.record_type_id = 1) AS civicrm_contact_contact_assignee_id,
  (SELECT array_to_string(list_sort(list(DISTINCT contact_id) FILTER (WHERE contact_id IS NOT NULL)), chr(10) || chr(10) || ';') FROM p WHERE p.activity_id = q.id AND p.record_type_id = 3) AS civicrm_contact_contact_target_id,
  (SELECT array_to_string(list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)), chr(10) || chr(10) || ';') FROM pe WHERE pe.activity_id = q.id AND pe.record_type_id = 2) AS civicrm_email_contact_source_email,
  (SELECT array_to_string(list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)), chr(10) || chr(10) || ';') FROM pe WHERE pe.activity_id = q.id AND pe.record_type_id = 3) AS civicrm_email_contact_target_email,
  q.id AS civicrm_activity_id,
  q.source_record_id AS civicrm_activity_source_record_id,
  q.activity_type_id AS civicrm_activity_activity_type_id,
  q.subject AS civicrm_activity_activity_subject,
  q.activity_date_time AS civicrm_activity_activity_date_time,
  q.status_id AS civicrm_activity_status_id,
  q.details AS civicrm_activity_details
FROM q
