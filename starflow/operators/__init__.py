"""Reusable DataFrame operators: dedupe, keyed merges, ids, constraints,
graph components and sessionization."""
