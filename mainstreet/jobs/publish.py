"""Convert the tables into five document collections: exported with nulls, published without.

Collections already in the target folder are kept, so an interrupted run can be retried. Use a new
folder for each new snapshot of the tables, or update a publication with ``jobs.refresh``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    json_array_length,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from mainstreet.frames import parallel_map, union_with_label
from mainstreet.operators.nesting import nest_children
from mainstreet.operators.pruning import prune_columns
from mainstreet.schema import PRIMARY_KEYS, TABLES, extend_schema
from mainstreet.sources import json_lines
from mainstreet.sources.collection_folder import CollectionFolder
from mainstreet.sources.scratch import materialize
from mainstreet.sources.store import Store


@dataclass(frozen=True, eq=False)
class Collection:
    """A collection with one document per row of ``table``.

    ``arrays`` maps each array field to its child table and column.
    """

    name: str
    table: str
    arrays: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The document schema: the table's columns followed by the array fields."""
        array_types = {
            name: ArrayType(TABLES[child_table][column].dataType)
            for name, (child_table, column) in self.arrays.items()
        }
        return extend_schema(TABLES[self.table], **array_types)

    def build(self, store: Store, only: DataFrame | None = None) -> DataFrame:
        """Build documents from the current tables, restricted to the ids in ``only`` if given."""
        parent_df = store.read(self.table)
        if only is not None:
            parent_df = materialize(
                parent_df.join(only, only.columns, "left_semi"), "chosen-parents"
            )
        if not self.arrays:
            return parent_df
        (key,) = PRIMARY_KEYS[self.table]
        child_dfs = {
            name: store.read(child_table).select(key, column)
            for name, (child_table, column) in self.arrays.items()
        }
        return nest_children(parent_df, key, child_dfs)

    def folder(
        self,
        spark: SparkSession,
        parent_folder: str,
        documents_per_file: int = json_lines.DOCUMENTS_PER_FILE,
    ) -> CollectionFolder:
        """Return this collection's publication folder. Only collections with arrays are keyed."""
        key = PRIMARY_KEYS[self.table][0] if self.arrays else None
        return CollectionFolder(
            spark, f"{parent_folder}/{self.name}", self.schema, key, documents_per_file
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the documents from an export or publication."""
        return self.folder(spark, folder).read()

    def tables(self, documents_df: DataFrame) -> dict[str, DataFrame]:
        """Normalize documents into parent and child table rows; the inverse of ``build``."""
        table_dfs = {self.table: documents_df.drop(*self.arrays)}
        for name, (child_table, column) in self.arrays.items():
            exploded_col = explode(name).alias(column)
            table_dfs[child_table] = documents_df.select(
                *PRIMARY_KEYS[self.table], exploded_col
            )
        return table_dfs


BUSINESS = Collection(
    "Business", "business", {"categories": ("business_category", "category")}
)
USERS = Collection(
    "Users",
    "user_table",
    {"friends": ("user_friend", "friend"), "elite": ("user_elite", "elite")},
)
REVIEW = Collection("Review", "review")
CHECKIN = Collection("Checkin", "checkin")
TIP = Collection("Tip", "tip")

COLLECTIONS = (BUSINESS, USERS, REVIEW, CHECKIN, TIP)


def export(
    store: Store,
    folder: str,
    collections: Sequence[Collection] = COLLECTIONS,
    compression: str = json_lines.PLAIN,
) -> None:
    """Write each collection to ``folder/NAME``. Documents include every field, even if null."""

    def export_collection(collection: Collection) -> None:
        documents_df = collection.build(store)
        path = f"{folder}/{collection.name}"
        json_lines.write_documents(
            documents_df, path, explicit_nulls=True, compression=compression
        )

    parallel_map(store.spark, export_collection, collections)


def publish(
    spark: SparkSession,
    export_folder: str,
    output_folder: str,
    documents_per_file: int = json_lines.DOCUMENTS_PER_FILE,
    collections: Sequence[Collection] = COLLECTIONS,
    compression: str = json_lines.PLAIN,
) -> None:
    """Copy an export to ``output_folder`` without nulls or empty arrays, in files of bounded size.

    Businesses and users are partitioned by id, so that a later change rewrites only its partition.
    A collection keeps its ``compression`` across all later updates.
    """

    def publish_collection(collection: Collection) -> None:
        documents_df = prune_columns(collection.read(spark, export_folder))
        collection.folder(spark, output_folder, documents_per_file).publish(
            documents_df, compression
        )

    parallel_map(spark, publish_collection, collections)


def restore(folder: str, store: Store) -> None:
    """Create the eight tables in ``store`` from an export or publication.

    Documents do not preserve orphaned child rows, and published ones also omit null array elements.
    """
    table_dfs: dict[str, DataFrame] = {}
    for collection in COLLECTIONS:
        table_dfs |= collection.tables(collection.read(store.spark, folder))
    parallel_map(
        store.spark, lambda name: store.table(name).create(table_dfs[name]), table_dfs
    )


def count_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the files of an export or publication by collection and field.

    ``document_count`` counts the documents that have the field, and ``null_count`` those where it
    is null. ``value_count`` counts its non-null values, or its elements if it is an array.
    """

    def read_field_stats(collection: Collection) -> DataFrame:
        is_array = col("field").isin(list(collection.arrays))
        value_count = when(is_array, json_array_length("value")).when(
            isnotnull("value"), 1
        )
        fields_df = json_lines.read_document_fields(
            spark, f"{folder}/{collection.name}"
        )
        return fields_df.select(
            "field", isnull("value").alias("is_null"), value_count.alias("values")
        )

    return (
        union_with_label(
            {c.name: read_field_stats(c) for c in COLLECTIONS}, "collection"
        )
        .groupBy("collection", "field")
        .agg(
            count("*").alias("document_count"),
            count_if("is_null").alias("null_count"),
            F.sum(zeroifnull("values")).alias("value_count"),
        )
    )
