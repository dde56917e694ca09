"""Data sources: SQL databases, stored tables and the staging area."""
