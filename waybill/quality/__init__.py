"""Data quality tests, checks and reconciliations that report on data without modifying it."""
