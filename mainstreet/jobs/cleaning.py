"""Write a store that satisfies all key constraints, quarantining invalid rows with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc_nulls_last, lit, when

from mainstreet.frames import parallel_map, union_with_label
from mainstreet.jobs import audit
from mainstreet.operators import constraints
from mainstreet.operators.skew import skew_join
from mainstreet.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, TEXT, extend_schema
from mainstreet.sources.scratch import materialize, scratch_scope
from mainstreet.sources.store import Store, Table

OUTCOMES = ("kept", "null_key", "orphan", "duplicate")
KEYED_TABLES = tuple(
    dict.fromkeys([*PRIMARY_KEYS, *(key.table for key in FOREIGN_KEYS)])
)


def get_rejected_table(store: Store, table: str) -> Table:
    """Return the quarantine table for ``table``: unmodified rejected rows plus ``outcome``."""
    schema = extend_schema(TABLES[table], table_name=TEXT, outcome=TEXT)
    return store.table(f"{table}_quarantine", schema)


def _flag_key_violations(store: Store, table: str) -> DataFrame:
    """Read the table and set ``outcome`` to null_key, orphan, or null if neither applies."""
    df = store.read(table)
    has_null = (
        constraints.any_null(PRIMARY_KEYS[table])
        if table in PRIMARY_KEYS
        else lit(False)
    )
    flagged_df = df.withColumn("outcome", when(has_null, "null_key"))
    for fk in (fk for fk in FOREIGN_KEYS if fk.table == table):
        orphans_df = constraints.orphans(
            df, fk.column, store.read(fk.parent), fk.parent_column
        )
        orphans_df = orphans_df.selectExpr(
            f"missing_value AS {fk.column}", "'orphan' AS fault"
        )
        flagged_df = skew_join(
            flagged_df, materialize(orphans_df, "orphans"), [fk.column], "left", like=df
        )
        flagged_df = flagged_df.withColumn(
            "outcome", coalesce("outcome", "fault")
        ).drop("fault")
    return flagged_df


def _clean_table(store: Store, table: str, output: Store) -> None:
    with scratch_scope():
        flagged_df = materialize(_flag_key_violations(store, table), "marked")
        valid_df, rejected_df = flagged_df.filter("outcome IS NULL"), flagged_df.filter(
            "outcome IS NOT NULL"
        )
        if table in PRIMARY_KEYS:
            # Order by every column so that deduplication is deterministic across reruns.
            order_by = [desc_nulls_last(name) for name in TABLES[table].names]
            valid_df, duplicates_df = constraints.split_by_primary_key(
                valid_df, PRIMARY_KEYS[table], order_by
            )
            rejected_df = rejected_df.unionByName(
                duplicates_df.withColumn("outcome", lit("duplicate"))
            )
        get_rejected_table(output, table).create(
            rejected_df.withColumn("table_name", lit(table))
        )
        output.table(table).create(valid_df)


def clean_store(store: Store, output: Store) -> DataFrame:
    """Write the seven keyed tables to ``output``; return ``(table_name, outcome, row_count)``.

    Rows with a null in the primary key are rejected first, then orphans. The remaining rows are
    deduplicated by primary key, so an orphan never displaces a valid row. Reruns skip completed
    tables. Raises ``ConstraintError`` if the output violates a key constraint.
    """
    pending_tables = [
        table for table in KEYED_TABLES if not output.table(table).batches()
    ]
    parallel_map(
        store.spark, lambda table: _clean_table(store, table, output), pending_tables
    )
    checks = (audit.key_report, audit.orphan_report)
    for violation in parallel_map(
        store.spark, lambda check: check(output).first(), checks
    ).values():
        if violation:
            raise constraints.ConstraintError(
                f"a key does not hold after cleaning: {violation}"
            )

    def count_outcomes(table: str) -> DataFrame:
        valid_df = output.read(table).select(lit("kept").alias("outcome"))
        map_entries = ", ".join(
            f"'{outcome}', count_if(outcome = '{outcome}')" for outcome in OUTCOMES
        )
        outcomes_df = valid_df.union(
            get_rejected_table(output, table).read().select("outcome")
        )
        return outcomes_df.selectExpr(
            f"explode(map({map_entries})) AS (outcome, row_count)"
        )

    return union_with_label(
        {table: count_outcomes(table) for table in KEYED_TABLES}, "table_name"
    )
