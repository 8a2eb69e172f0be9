"""Reusable DataFrame operators: size-checked joins, top-k, first-row-by,
graph iterations and sessionisation."""
