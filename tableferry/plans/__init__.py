"""End-to-end jobs that copy multiple tables, or one large table in several steps."""
