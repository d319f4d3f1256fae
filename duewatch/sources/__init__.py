"""Readers of the job's input tables."""

from duewatch.sources.tables import INPUT_SCHEMAS, RUN_TABLES, Inputs, read_inputs, read_table

__all__ = ["INPUT_SCHEMAS", "RUN_TABLES", "Inputs", "read_inputs", "read_table"]
