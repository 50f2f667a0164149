-- Activity rows that are not test, not deleted and the current revision.
SELECT id, activity_type_id, activity_date_time, status_id FROM activity
WHERE is_test = 0 AND is_deleted = 0 AND is_current_revision = 1
