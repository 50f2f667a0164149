"""operators of the activity analytics engine."""
