"""sources of the activity analytics engine."""
