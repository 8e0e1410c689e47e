"""Literals, vector conversions and dot products for array columns."""

import json

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    unwrap_udt,
    zip_with,
)
from pyspark.sql.types import StructType


def nested_literal(value, data_type: str) -> Column:
    """Build a nested literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def as_sparse(df: DataFrame, column: str) -> Column:
    """Convert an array or Spark ML vector column to ``struct<size, indices, values>``."""
    size = indices = lit(None)
    if isinstance(df.schema[column].dataType, VectorUDT):
        size, indices, values = (
            unwrap_udt(column)[field] for field in ("size", "indices", "values")
        )
    else:
        values = col(column).cast("array<double>")
    return struct(
        coalesce(size, array_size(values)).alias("size"),
        coalesce(indices, transform(values, lambda _, index: index)).alias("indices"),
        values.alias("values"),
    )


def as_ml_vector(vector: Column, size: int) -> Column:
    """Convert a ``struct<indices, values>`` to a sparse Spark ML vector.

    This round-trips through JSON because Spark SQL can only create a vector by parsing one.
    """
    udt_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        *[vector[name].alias(name) for name in ("indices", "values")],
    )
    parsed = from_json(
        to_json(struct(udt_struct.alias("v"))), StructType().add("v", VectorUDT())
    )
    return parsed["v"]


def sparse_dot(vector: Column, weights: Column) -> Column:
    """Compute the dot product of a ``struct<indices, values>`` and an array of weights."""
    products = zip_with(
        vector["indices"], vector["values"], lambda i, v: weights[i] * v
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def add(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (array_position(values, array_max(values)) - 1).cast("int")
