"""Repair recoverable quarantined lines and append them exactly once.

Invalid values are set to null and invalid list tokens are dropped, so a single one no longer
rejects the whole record. Malformed lines stay in quarantine.

A run first stages its lines in ``recovered_lines`` under a batch name, appends from that copy, and
removes them from quarantine last. The next run resumes an interrupted one under the same name.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from mainstreet.frames import parallel_map, union_all
from mainstreet.jobs.load import QUARANTINE_SCHEMA, quarantine
from mainstreet.operators import feeds
from mainstreet.operators.feeds import FEEDS, Feed
from mainstreet.schema import BIGINT, TEXT, columns, extend_schema
from mainstreet.sources.scratch import materialize, scratch_scope
from mainstreet.sources.store import Store, Table

_LINE_KEY_SCHEMA = columns(delivery=TEXT, feed=TEXT, file_name=TEXT, line_id=BIGINT)


def recovered_lines(store: Store) -> Table:
    """Return the table of all lines recovered from quarantine, in their original form."""
    return store.table("recovered_lines", QUARANTINE_SCHEMA)


def repairs(store: Store) -> Table:
    """Return the table of repairs with their line, ``json_key`` and ``original`` value or token.

    ``action`` is ``cleared`` for a value set to null and ``dropped`` for a removed token.
    """
    return store.table(
        "repairs",
        extend_schema(_LINE_KEY_SCHEMA, json_key=TEXT, action=TEXT, original=TEXT),
    )


def recovery_log(store: Store) -> Table:
    """Return the table that counts the repairs and added rows for each recovered line."""
    count_types = {
        "values_cleared": BIGINT,
        "tokens_dropped": BIGINT,
        "rows_added": BIGINT,
    }
    return store.table("recovery_log", extend_schema(_LINE_KEY_SCHEMA, **count_types))


def _complete_recovery(store: Store, batch: str, iso_times: bool) -> None:
    staged_df = recovered_lines(store).read_batch(batch)

    def repair_and_append(feed: Feed) -> DataFrame:
        repaired_df = feeds.repair_feed(staged_df, replace(feed, iso_times=iso_times))
        repaired_df = materialize(repaired_df, "repaired-lines")
        for name in feed.tables:
            store.copy_from_base(name).append(
                feeds.table_rows(repaired_df, feed, name), batch
            )
        return repaired_df.select(
            *_LINE_KEY_SCHEMA.names,
            "repairs",
            feeds.rows_per_line(feed).alias("rows_added"),
        )

    with scratch_scope():
        repaired_df = union_all(
            parallel_map(store.spark, repair_and_append, FEEDS).values()
        )
        repairs(store).append(repaired_df.select("*", inline("repairs")), batch)
        repair_counts_df = repaired_df.selectExpr(
            "*",
            "size(filter(repairs, one -> one.action = 'cleared')) AS values_cleared",
            "size(filter(repairs, one -> one.action = 'dropped')) AS tokens_dropped",
        )
        recovery_log(store).append(repair_counts_df, batch)
    # A load may have quarantined more lines since this batch was staged.
    quarantined_df = quarantine(store).read()
    unrecovered_df = quarantined_df.filter("reason = 'unfit_value'").exceptAll(
        staged_df
    )
    quarantine(store).replace(
        quarantined_df.filter("reason != 'unfit_value'").union(unrecovered_df), batch
    )


def recover(store: Store, iso_times: bool = False) -> DataFrame:
    """Recover the store's repairable quarantined lines; return this run's ``recovery_log`` rows.

    Existing rows are not modified. Repaired lines are appended as in a plain load, regardless of
    duplicate ids or which job quarantined them. With ``iso_times``, ISO timestamps need no repair.
    """
    recovered_table = recovered_lines(store)
    log_table = recovery_log(store)
    batches = []
    if (last_change := recovered_table.last_change()) and not quarantine(store).has(
        last_change.name
    ):
        batches.append(last_change.name)
        _complete_recovery(store, last_change.name, iso_times)
    recoverable_df = quarantine(store).read_or_empty().filter("reason = 'unfit_value'")
    if not recoverable_df.isEmpty():
        batches.append(recovered_table.next_name("recovery"))
        recovered_table.append(recoverable_df, batches[-1])
        _complete_recovery(store, batches[-1], iso_times)
    return union_all([log_table.read_or_empty([]), *map(log_table.read_batch, batches)])
