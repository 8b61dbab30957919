"""Filters, joins and aggregations the outreach metrics are built from."""
