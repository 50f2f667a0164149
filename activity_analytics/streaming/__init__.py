"""streaming of the activity analytics engine."""
