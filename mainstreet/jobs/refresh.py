"""Incrementally refresh published businesses and users by publishing only changed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mainstreet.frames import parallel_map, union_with_label
from mainstreet.jobs import merge, publish
from mainstreet.jobs.publish import Collection
from mainstreet.operators import feeds
from mainstreet.operators.pruning import prune_columns
from mainstreet.schema import PRIMARY_KEYS
from mainstreet.sources.json_lines import write_documents
from mainstreet.sources.scratch import materialize
from mainstreet.sources.store import Store

# Collections whose documents have an id, mapped to the feed that updates them.
KEYED_COLLECTIONS = {publish.BUSINESS: feeds.BUSINESS, publish.USERS: feeds.USER}


def changed_documents(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the documents in ``new_df`` that are missing from or different in ``old_df``.

    ``change`` is ``inserted`` or ``replaced``, and ``changed_fields`` lists the fields that differ.
    Array comparison ignores order but not duplicates.
    """

    def build_diff_expr(name: str, dtype: str) -> str:
        template = "sort_array({}.{})" if dtype.startswith("array") else "{}.{}"
        return f"IF({template.format('old', name)} <=> {template.format('new', name)}, NULL, '{name}')"

    diff_exprs = ", ".join(
        build_diff_expr(name, dtype) for name, dtype in sorted(new_df.dtypes)
    )
    return (
        new_df.alias("new")
        .join(old_df.alias("old"), expr(f"new.{key} = old.{key}"), "left")
        .selectExpr(
            "new.*",
            f"IF(old.{key} IS NULL, 'inserted', 'replaced') AS change",
            f"array_compact(array({diff_exprs})) AS changed_fields",
        )
        .filter("size(changed_fields) > 0")
    )


def publish_changes(
    lines: DataFrame,
    store: Store,
    delivery: str,
    published_folder: str,
    changes_folder: str,
) -> DataFrame:
    """Upsert the business and user feeds and write the changed documents to ``changes_folder``.

    Only documents for the upserted ids are built, and only their partitions of ``published_folder``
    are read for comparison. Returns ``(collection, document_id, change, changed_fields)`` for each
    changed document.
    """

    def refresh_collection(collection: Collection) -> DataFrame:
        (key,) = PRIMARY_KEYS[collection.table]
        upserted_keys_df = merge.upsert(
            lines, KEYED_COLLECTIONS[collection], store, delivery
        )
        publication = collection.folder(store.spark, published_folder)
        publication.finish()
        old_df = publication.read(publication.parts_of(upserted_keys_df)).join(
            upserted_keys_df, key, "left_semi"
        )
        new_df = prune_columns(collection.build(store, only=upserted_keys_df))
        changed_df = materialize(
            changed_documents(old_df, new_df, key), "changed-documents"
        )
        documents_df = changed_df.select(*collection.schema.names)
        write_documents(
            documents_df, f"{changes_folder}/{collection.name}", explicit_nulls=False
        )
        return changed_df.selectExpr(
            f"{key} AS document_id", "change", "changed_fields"
        )

    changes = parallel_map(store.spark, refresh_collection, KEYED_COLLECTIONS)
    return union_with_label({c.name: df for c, df in changes.items()}, "collection")


def apply_changes(
    spark: SparkSession, published_folder: str, changes_folder: str
) -> dict[str, list[str]]:
    """Upsert changed documents into ``published_folder`` by id; return the rewritten partitions.

    Only the partitions of changed ids are read and rewritten. The operation is idempotent and safe
    to retry after an interruption.
    """

    def upsert_collection(collection: Collection) -> list[str]:
        publication = collection.folder(spark, published_folder)
        changed_df = collection.read(spark, changes_folder)
        publication.finish()
        partitions = publication.parts_of(changed_df)
        unchanged_df = publication.read(partitions).join(
            changed_df.select(publication.key), publication.key, "left_anti"
        )
        publication.revise(partitions, unchanged_df.unionByName(changed_df))
        return partitions

    return {
        c.name: partitions
        for c, partitions in parallel_map(
            spark, upsert_collection, KEYED_COLLECTIONS
        ).items()
    }
