"""Utilities for scalable query plans: lineage truncation, skew-resistant joins and ordering, size-bounded groups."""
