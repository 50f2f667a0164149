"""functions of the activity analytics engine."""
