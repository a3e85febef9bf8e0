"""Schemas, scans, file readers and the change-set sink."""
