"""MLlib vectors to and from plain arrays, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VECTOR_STRUCT = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def sparse_parts(vector: Column) -> Column:
    """Struct ``(indices, values)`` of a vector column, computed in the JVM.

    A vector serializes through its SQL layout; a sparse vector keeps its
    ascending indices, a dense one has null indices.
    """
    parsed = F.from_json(F.to_json(F.struct(vector.alias("v"))), _VECTOR_STRUCT)
    return parsed["v"]
