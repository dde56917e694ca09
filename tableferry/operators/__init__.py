"""Single-table operators: convert, validate, load, merge, compare, profile and maintain."""
