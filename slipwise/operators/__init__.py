"""Relational operators of the report: selections, joins and aggregations."""
