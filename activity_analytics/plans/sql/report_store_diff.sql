-- Rows replacing the downstream table with the 2024 extract would add and remove, with copies.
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
),
r AS (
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
),
d AS (
  SELECT civicrm_contact_contact_assignee AS Assignee_Name_act, civicrm_contact_contact_target AS Target_Name_act, civicrm_email_contact_source_email AS Source_Email_act, civicrm_email_contact_target_email AS Target_Email_act, civicrm_activity_activity_type_id AS Activity_Type_act, civicrm_activity_activity_subject AS Subject_act, civicrm_activity_activity_date_time AS Activity_Date_act, civicrm_activity_status_id AS Activity_Status_act, civicrm_activity_details AS Activity_Details_act
  FROM r
),
o AS (SELECT Assignee_Name_act, Target_Name_act, Source_Email_act, Target_Email_act, Activity_Type_act, Subject_act, Activity_Date_act, Activity_Status_act, Activity_Details_act, count(*) AS a FROM report_store GROUP BY ALL),
n AS (SELECT Assignee_Name_act, Target_Name_act, Source_Email_act, Target_Email_act, Activity_Type_act, Subject_act, Activity_Date_act, Activity_Status_act, Activity_Details_act, count(*) AS b FROM d GROUP BY ALL)
SELECT coalesce(o.Assignee_Name_act, n.Assignee_Name_act) AS Assignee_Name_act, coalesce(o.Target_Name_act, n.Target_Name_act) AS Target_Name_act, coalesce(o.Source_Email_act, n.Source_Email_act) AS Source_Email_act, coalesce(o.Target_Email_act, n.Target_Email_act) AS Target_Email_act, coalesce(o.Activity_Type_act, n.Activity_Type_act) AS Activity_Type_act, coalesce(o.Subject_act, n.Subject_act) AS Subject_act, coalesce(o.Activity_Date_act, n.Activity_Date_act) AS Activity_Date_act, coalesce(o.Activity_Status_act, n.Activity_Status_act) AS Activity_Status_act, coalesce(o.Activity_Details_act, n.Activity_Details_act) AS Activity_Details_act,
  CASE WHEN coalesce(n.b, 0) > coalesce(o.a, 0) THEN 'added' ELSE 'removed' END AS change,
  abs(coalesce(n.b, 0) - coalesce(o.a, 0)) AS copies
FROM o FULL OUTER JOIN n ON o.Assignee_Name_act IS NOT DISTINCT FROM n.Assignee_Name_act AND o.Target_Name_act IS NOT DISTINCT FROM n.Target_Name_act AND o.Source_Email_act IS NOT DISTINCT FROM n.Source_Email_act AND o.Target_Email_act IS NOT DISTINCT FROM n.Target_Email_act AND o.Activity_Type_act IS NOT DISTINCT FROM n.Activity_Type_act AND o.Subject_act IS NOT DISTINCT FROM n.Subject_act AND o.Activity_Date_act IS NOT DISTINCT FROM n.Activity_Date_act AND o.Activity_Status_act IS NOT DISTINCT FROM n.Activity_Status_act AND o.Activity_Details_act IS NOT DISTINCT FROM n.Activity_Details_act
WHERE coalesce(o.a, 0) <> coalesce(n.b, 0)
