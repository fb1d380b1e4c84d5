"""Relational operators of the loads: filters, projections, lookups, joins and checks."""
