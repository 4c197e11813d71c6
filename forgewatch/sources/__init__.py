"""Typed reads of the landed tables, repository registration and landing checks."""
