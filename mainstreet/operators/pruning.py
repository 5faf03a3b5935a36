"""Null pruning for nested documents.

Null fields and null array elements are removed, as is any array or object that is or becomes empty,
at any depth. Zero, false and empty strings are kept. Pruning does not recurse into array elements.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    lit,
    map_filter,
    size,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from mainstreet.functions.text import quoted
from mainstreet.operators import json_pruning
from mainstreet.schema import INTEGER, TEXT, columns

_FIELD_SCHEMA = columns(path=TEXT, json_type=TEXT, element_count=INTEGER)
_PRUNED_SCHEMA = columns(document=TEXT, fields=ArrayType(_FIELD_SCHEMA))


def _null_if_empty(container: Column) -> Column:
    return when(size(container) > 0, container)


def _pruned(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return _null_if_empty(array_compact(value))
    if isinstance(dtype, MapType):
        pruned_map = transform_values(
            value, lambda _, item: _pruned(item, dtype.valueType)
        )
        return _null_if_empty(map_filter(pruned_map, lambda _, item: item.isNotNull()))
    if isinstance(dtype, StructType):
        fields = {
            field.name: _pruned(value[field.name], field.dataType) for field in dtype
        }
        any_non_null = reduce(
            or_, (field.isNotNull() for field in fields.values()), lit(False)
        )
        return when(
            any_non_null, struct(*(field.alias(name) for name, field in fields.items()))
        )
    return value


def prune_columns(documents: DataFrame) -> DataFrame:
    """Prune typed documents. Removed fields become null, which a JSON writer can omit."""
    pruned_columns = {
        f.name: _pruned(col(quoted(f.name)), f.dataType) for f in documents.schema
    }
    return documents.withColumns(pruned_columns)


def _make_prune_json_udf() -> Callable[[str], Column]:
    """Build an Arrow UDF that prunes a JSON string into a ``_PRUNED_SCHEMA`` struct.

    The UDF returns null for input that is not a single JSON object.
    """
    # Pickle the module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(json_pruning)
    prune = json_pruning.pruned_document
    arrow_type = to_arrow_type(_PRUNED_SCHEMA)

    def prune_lines(lines: pa.Array) -> pa.Array:
        return pa.array([prune(line) for line in lines.to_pylist()], arrow_type)

    # Mark as nondeterministic so that Catalyst does not re-evaluate it for a filter on its result.
    return arrow_udf(prune_lines, _PRUNED_SCHEMA).asNondeterministic()


def prune_json(df: DataFrame, column: str) -> DataFrame:
    """Prune schemaless documents, dropping rows whose ``column`` is not a single JSON object.

    The column is replaced by the pruned ``document`` and by ``fields``, which lists the key
    ``path``, ``json_type`` and (for arrays) ``element_count`` of each remaining non-object value.
    """
    pruned_df = df.withColumn("_pruned", _make_prune_json_udf()(column)).where(
        "_pruned IS NOT NULL"
    )
    return pruned_df.drop(column).select("*", "_pruned.*").drop("_pruned")
