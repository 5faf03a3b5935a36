"""Erase users, and all rows that reference them, from the tables and published collections.

Only tables and collection parts that contain an erased id are rewritten. Each step checks for
remaining matches, so the job is idempotent and a rerun completes an interrupted run. Replaced files
are no longer read but are not deleted; ``list_superseded_folders`` lists them.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from mainstreet.frames import parallel_map, create_local_df, union_all
from mainstreet.jobs import publish
from mainstreet.jobs.key_index import KeyIndex
from mainstreet.jobs.publish import Collection
from mainstreet.operators import bloom
from mainstreet.operators.comparing import verify_absent
from mainstreet.operators.nesting import nest_children
from mainstreet.schema import BIGINT, PRIMARY_KEYS, TEXT, TIME, columns
from mainstreet.sources.scratch import materialize, scratch_scope
from mainstreet.sources.store import Store

# The columns that contain a user id, by table.
USER_COLUMNS = {
    "user_table": ("user_id",),
    "user_elite": ("user_id",),
    "user_friend": ("user_id", "friend"),
    "review": ("user_id",),
    "tip": ("user_id",),
}
USER_COLLECTIONS = (publish.USERS, publish.REVIEW, publish.TIP)
# The timestamp column that records user activity, by table.
ACTIVITY_TIMES = {
    "user_table": "member_since",
    "review": "review_date",
    "tip": "tip_date",
}

REPORT_SCHEMA = columns(
    kind=TEXT,
    name=TEXT,
    removed_count=BIGINT,
    changed_count=BIGINT,
    remaining_count=BIGINT,
)

# Matches exactly one exploded reference per source row or document, even if the id is null.
_FIRST_REFERENCE_FILTER = "place = 0"


class _ErasureCounts(NamedTuple):
    removed: int
    changed: int
    remaining: int


def find_inactive_users(store: Store, since: datetime) -> DataFrame:
    """Return the ids of users whose last known activity was before ``since``.

    Users with no activity timestamp are excluded.
    """
    activity_df = union_all(
        store.read(table).selectExpr(
            "user_id", f"{time_column} AS time", f"'{table}' AS origin"
        )
        for table, time_column in ACTIVITY_TIMES.items()
    )
    is_user = bool_or(col("origin") == "user_table")
    is_inactive = F.max("time") < lit(since.isoformat()).cast(TIME)
    flagged_df = activity_df.groupBy("user_id").agg(
        (is_user & is_inactive).alias("is_due")
    )
    return flagged_df.filter("is_due").select("user_id")


def _explode_user_ids(df: DataFrame, user_columns: tuple[str, ...]) -> DataFrame:
    return df.select(posexplode(array(*user_columns)).alias("place", "user_id"))


def _count_and_verify_erasure(
    references_df: DataFrame, erasure_filter: bloom.Screen, location: str
) -> int:
    """Count the source rows or documents and verify, in one scan, that no erased id remains."""
    scan_stats = erasure_filter.census(references_df, counted=_FIRST_REFERENCE_FILTER)
    verify_absent(
        references_df.select("user_id"), erasure_filter.wanted, location, scan_stats
    )
    return scan_stats.row_count


def _erase_from_table(
    erasure_filter: bloom.Screen, store: Store, name: str
) -> _ErasureCounts:
    table = store.copy_from_base(name)
    user_columns = USER_COLUMNS[name]
    table = table.with_all_columns(table.current())
    retained_df = table.read_or_empty()
    stats_before = erasure_filter.census(
        _explode_user_ids(retained_df, user_columns), counted=_FIRST_REFERENCE_FILTER
    )
    if not stats_before.has_match:
        return _ErasureCounts(0, 0, stats_before.row_count)
    for column in user_columns:
        retained_df = bloom.anti_join(
            retained_df, erasure_filter.wanted.toDF(column), [column], stats_before
        )
    table.replace(retained_df, table.next_name("erasure"))
    remaining_count = _count_and_verify_erasure(
        _explode_user_ids(table.read(), user_columns),
        erasure_filter,
        f"the table {name}",
    )
    return _ErasureCounts(stats_before.row_count - remaining_count, 0, remaining_count)


def _extract_document_user_ids(
    documents_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row for each document's ``user_id`` and one per friend, with ``friend_of`` set."""
    friends_expr = (
        "coalesce(friends, array())" if "friends" in documents_df.columns else "array()"
    )
    explode_expr = (
        f"posexplode(concat(array(user_id), {friends_expr})) AS (place, named)"
    )
    return documents_df.selectExpr("user_id", explode_expr, *extra_columns).selectExpr(
        "place",
        "named AS user_id",
        "IF(place > 0, user_id, NULL) AS friend_of",
        *extra_columns,
    )


def _remove_erased_friends(
    documents_df: DataFrame, matches_df: DataFrame, scan_stats: bloom.ScanStats
) -> tuple[DataFrame, int]:
    """Drop erased users' documents and friend entries; also return the updated document count."""
    by_owner = matches_df.groupBy(coalesce("friend_of", "user_id").alias("user_id"))
    affected_df = materialize(
        by_owner.agg(every(isnotnull("friend_of")).alias("stays")), "affected"
    )
    to_update_df = bloom.semi_join(
        documents_df, affected_df.filter("stays"), ["user_id"]
    )
    # Add a surrogate key, because a user id that was loaded twice has two documents.
    numbered_df = materialize(
        to_update_df.withColumn("_number", monotonically_increasing_id()), "users"
    )
    friends_df = numbered_df.select("_number", explode("friends").alias("user_id"))
    retained_friends_df = bloom.anti_join(
        friends_df, scan_stats.screen.wanted, ["user_id"], scan_stats
    )
    updated_df = nest_children(
        numbered_df.drop("friends"), "_number", {"friends": retained_friends_df}
    ).drop("_number")
    return (
        bloom.anti_join(documents_df, affected_df, ["user_id"]).unionByName(updated_df),
        numbered_df.count(),
    )


def _erase_from_collection(
    erasure_filter: bloom.Screen, collections_folder: str, collection: Collection
) -> _ErasureCounts:
    user_ids_df = erasure_filter.wanted
    folder = collection.folder(user_ids_df.sparkSession, collections_folder)
    folder.finish()
    references_df = _extract_document_user_ids(
        folder.read().select("*", folder.part()), "part"
    ).drop("place")
    # Parsing documents is expensive, so materialize the references that pass the filter.
    candidates_df = materialize(
        erasure_filter.split(references_df, ["user_id"])[0], "suspects"
    )
    scan_stats = erasure_filter.census(candidates_df)
    if not scan_stats.has_match:
        return _ErasureCounts(0, 0, folder.read().count())
    matches_df = materialize(
        bloom.semi_join(candidates_df, user_ids_df, ["user_id"], scan_stats),
        "erased-mentions",
    )
    removed_counts = dict(
        matches_df.groupBy("part").agg(count_if(isnull("friend_of"))).collect()
    )
    parts = sorted(removed_counts)
    documents_df = folder.read(parts)
    if "friends" in documents_df.columns:
        retained_df, changed_count = _remove_erased_friends(
            documents_df, matches_df, scan_stats
        )
    else:
        retained_df = bloom.anti_join(
            documents_df, user_ids_df, ["user_id"], scan_stats
        )
        changed_count = 0
    folder.revise(parts, retained_df)
    remaining_references_df = _extract_document_user_ids(folder.read())
    remaining_count = _count_and_verify_erasure(
        remaining_references_df, erasure_filter, f"the collection {collection.name}"
    )
    return _ErasureCounts(sum(removed_counts.values()), changed_count, remaining_count)


def _get_key_indexes(store: Store) -> list[KeyIndex]:
    indexes = (KeyIndex(store, name) for name in USER_COLUMNS if name in PRIMARY_KEYS)
    return [index for index in indexes if index.entries.batches()]


def erase_users(
    user_ids_df: DataFrame, store: Store, collections_folder: str
) -> DataFrame:
    """Erase every ``user_id`` in ``user_ids_df``; return a report with ``REPORT_SCHEMA``.

    Any number of ids is supported. Ids are matched exactly, and nulls are ignored.
    Raises ``MismatchError`` if an erased id is still present in the output.
    """
    spark = store.spark

    def erase_from_target(target: str | Collection) -> tuple:
        if isinstance(target, Collection):
            return (
                "collection",
                target.name,
                *_erase_from_collection(erasure_filter, collections_folder, target),
            )
        return "table", target, *_erase_from_table(erasure_filter, store, target)

    with scratch_scope():
        distinct_ids_df = materialize(
            user_ids_df.select("user_id").dropna().distinct(), "erased-users"
        )
        erasure_filter = bloom.build_shared_filter(distinct_ids_df)
        report = parallel_map(
            spark, erase_from_target, [*USER_COLUMNS, *USER_COLLECTIONS]
        )
        parallel_map(spark, KeyIndex.refresh, _get_key_indexes(store))
    return create_local_df(spark, report.values(), REPORT_SCHEMA)


def list_superseded_folders(store: Store, collections_folder: str) -> list[str]:
    """The folders whose files are out of use but may still hold erased rows or documents."""
    tables = [
        *map(store.table, USER_COLUMNS),
        *(index.entries for index in _get_key_indexes(store)),
    ]
    collections = [
        collection.folder(store.spark, collections_folder)
        for collection in USER_COLLECTIONS
    ]
    return [
        path for dataset in (*tables, *collections) for path in dataset.superseded()
    ]
