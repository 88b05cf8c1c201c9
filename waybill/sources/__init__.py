"""Source file specifications, validation and readers."""
