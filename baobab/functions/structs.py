"""Nested-record helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_columns(schema: T.StructType, prefix: str = "", sep: str = "_") -> list[Column]:
    """One column per leaf of nested structs, named by the path joined with ``sep``; arrays kept whole.

    A null struct gives nulls in all of its leaf columns.
    """
    cols = []
    for field in schema.fields:
        path = f"{prefix}.`{field.name}`" if prefix else f"`{field.name}`"
        name = path.replace("`", "").replace(".", sep)
        if isinstance(field.dataType, T.StructType):
            cols.extend(flatten_columns(field.dataType, path, sep))
        else:
            cols.append(F.col(path).alias(name))
    return cols
