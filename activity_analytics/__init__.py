"""Activity analytics on Spark.

Reports on CRM activity records: select live activities by date window and
type, resolve their assignees, targets and sources to names, ids and primary
emails, roll them up into one row per activity, check the result against the
downstream table's rules and publish it as CSV or as an all-or-nothing table
refresh.  Every step is a DataFrame plan; nothing is collected to the driver.
"""

SEPARATOR = "\n\n;"
"""Joins the elements of a participant list: LF, LF, semicolon."""

REPORTED_TYPES = (35, 36, 7)
"""Activity type codes that the activity report covers by default."""

ASSIGNEE, SOURCE, TARGET = 1, 2, 3
"""Participant roles, as stored in activity_contact.record_type_id."""
