"""Transformations from raw permits and inspections to project metrics."""
