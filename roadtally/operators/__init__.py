"""Reusable DataFrame operators: deduplication, cleaning, joins, aggregation, ranking."""
