"""Reusable DataFrame operators: spatial joins, ranking and ordered distinct lists."""
