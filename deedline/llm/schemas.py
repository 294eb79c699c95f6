"""Schemas of rows that functions on Arrow batches return."""

from __future__ import annotations

from pyspark.sql.types import StructType


def widened(schema: StructType, **kinds: str) -> StructType:
    """A new schema with further columns; ``StructType.add`` would change the given one."""
    new = StructType(list(schema.fields))
    for name, kind in kinds.items():
        new.add(name, kind)
    return new
