"""Relational operators: filters, trace-scoped joins, interval joins and
per-trace ranking."""
