"""Reusable DataFrame operators: conforming documents, per-key survivors,
size-checked joins, item unnesting, ranking and graph components."""
