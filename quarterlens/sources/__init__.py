"""Readers and writers for input tables, stages, updatable tables, exports and the report database."""
