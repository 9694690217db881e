"""Reusable DataFrame operators: quality rules, change application, joins, audits, sketches."""
