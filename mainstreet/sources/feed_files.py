"""Read delivered JSON Lines files as raw text so that malformed lines are preserved verbatim."""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from mainstreet.frames import create_local_df, union_all
from mainstreet.schema import FEED_LINES, FEED_NAMES, TEXT, columns
from mainstreet.sources import files

log = logging.getLogger(__name__)

# Maps each feed to its file names within one folder. An entry may also be a folder of part files.
Manifest = Mapping[str, Sequence[str]]
# The checksum of an empty file.
EMPTY_CHECKSUM = "0-0-0-0"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION = f"(monotonically_increasing_id() & {(1 << 33) - 1})"
_MODIFIED = "CAST(_metadata.file_modification_time AS timestamp_ntz)"
# The Mersenne prime 2^61 - 1, as a decimal so that sums of line hashes do not overflow.
_MODULUS = f"{2**61 - 1}BD"


class DeliveryError(ValueError):
    """Raised when a delivery's files fail validation, before any data is written."""


def find_unlisted_files(
    spark: SparkSession, folder: str, manifest: Manifest
) -> list[str]:
    """List files in ``folder`` not in ``manifest``. Raise ``DeliveryError`` if it is invalid."""
    listed_files = [name for names in manifest.values() for name in names]
    if unknown_feeds := sorted(set(manifest).difference(FEED_NAMES)):
        raise DeliveryError(f"there are no feeds {unknown_feeds}")
    if len(set(listed_files)) < len(listed_files):
        raise DeliveryError("a file is stated twice")
    existing_files = set(files.list_names(spark, folder, "[!_.]*"))
    if missing_files := sorted(set(listed_files) - existing_files):
        raise DeliveryError(f"{folder} lacks the stated files {missing_files}")
    return sorted(existing_files.difference(listed_files))


def infer_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Assign files to feeds by their full alphabetic prefix, e.g. ``tip-0402.json`` to ``tip``."""
    manifest = {feed: [] for feed in FEED_NAMES}
    for name in files.list_names(spark, folder):
        manifest.get(re.match("[A-Za-z]*", name)[0], []).append(name)
    return manifest


def _read_text_lines(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Read each line as ``value``, with its entry in ``file_names`` as ``file_name``."""
    paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", f"{folder}/{name}") for name in file_names
    ]
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        "value", "_metadata", f"{files.entry_name_sql(spark, folder)} AS file_name"
    )


def read_manifest_files(
    spark: SparkSession, folder: str, manifest: Manifest
) -> DataFrame:
    """Read the files in ``manifest`` as raw lines with the ``FEED_LINES`` schema.

    Filtering on a feed scans only that feed's files, and large files are split across tasks.

    ``received_at`` is the file's modification time in UTC. ``line_id`` increases within a file but
    is not the line number, which would require a shuffle or a second pass. If two files contain
    the same id, the one that should take precedence in a merge needs the later modification time.
    """

    # Filters cannot be pushed down past the row numbering, so read each feed separately.
    def read_feed(feed: str) -> DataFrame:
        return _read_text_lines(spark, folder, manifest[feed]).select(
            expr(f"_metadata.file_block_start + {_POSITION} + 1 AS line_id"),
            lit(feed).alias("feed"),
            "file_name",
            expr(f"convert_timezone('UTC', {_MODIFIED}) AS received_at"),
            col("value").alias("raw_line"),
        )

    feed_dfs = [read_feed(feed) for feed in manifest if manifest[feed]]
    return union_all(feed_dfs or [create_local_df(spark, [], FEED_LINES)])


def file_checksums(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    """Return ``(file_name, checksum)`` per file, to distinguish modified files from redeliveries.

    The checksum combines the line count, the byte count and two sums of line hashes, one weighted
    by line number as in Fletcher's checksum. It depends on line order, but not on compression,
    part files or input splits. Each split is aggregated locally, so only one row per split is
    shuffled and no file has to go through a single task.
    """
    files_df = create_local_df(
        spark, [(name,) for name in file_names], columns(file_name=TEXT)
    )
    if not file_names:
        return files_df.withColumn("checksum", lit(""))
    hashed_df = _read_text_lines(spark, folder, file_names).selectExpr(
        "file_name",
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
        f"CAST({_POSITION} AS decimal(10, 0)) AS position",
        "CAST(xxhash64(value) AS decimal(19, 0)) AS hash",
        "octet_length(value) AS bytes",
    )
    hash_sum_sql = f"pmod(sum(hash), {_MODULUS})"
    weighted_sum_sql = f"pmod(sum(pmod(position * hash, {_MODULUS})) - min(position) * {hash_sum_sql}, {_MODULUS})"
    split_totals_df = hashed_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        expr(f"{hash_sum_sql} AS plain"),
        expr(f"{weighted_sum_sql} AS weighted"),
    )
    line_offset_sql = "sum(lines) OVER (PARTITION BY file_name ORDER BY split) - lines"
    totals_sql = f"""array(
        sum(lines),
        sum(bytes),
        pmod(sum(plain), {_MODULUS}),
        pmod(sum(pmod(weighted + lines_before * plain, {_MODULUS})), {_MODULUS})
    )"""
    checksums_df = (
        split_totals_df.selectExpr(
            "*", f"CAST({line_offset_sql} AS decimal(16, 0)) AS lines_before"
        )
        .groupBy("file_name")
        .agg(expr(f"array_join(CAST({totals_sql} AS array<string>), '-') AS checksum"))
    )
    return files_df.join(checksums_df, "file_name", "left").fillna(
        {"checksum": EMPTY_CHECKSUM}
    )


def read_feed_files(
    spark: SparkSession, folder: str, skip_unmatched: bool = False
) -> DataFrame:
    """Read raw lines from ``folder``, inferring each file's feed from its name.

    Also supports the layout written by ``write_feed_files``. Raises ``DeliveryError`` if no file
    matches a feed or any file is unmatched. With ``skip_unmatched``, the latter is only logged.
    """
    if files.exists(spark, f"{folder}/_numbered"):
        return spark.read.json(f"{folder}/lines", FEED_LINES, mode="FAILFAST").to(
            FEED_LINES
        )
    manifest = infer_manifest(spark, folder)
    unmatched = find_unlisted_files(spark, folder, manifest)
    if not any(manifest.values()):
        raise DeliveryError(
            f"no file of {folder} is named for one of {FEED_NAMES}: {unmatched}"
        )
    if unmatched and not skip_unmatched:
        raise DeliveryError(
            f"these files of {folder} are named for no feed: {unmatched}"
        )
    if unmatched:
        log.warning(
            "skipped the files of %s that are named for no feed: %s", folder, unmatched
        )
    return read_manifest_files(spark, folder, manifest)


def write_feed_files(lines_df: DataFrame, folder: str) -> None:
    """Export a table of raw feed lines as JSON Lines files, partitioned by feed.

    Each object wraps one line with its id and source metadata. This preserves the exact text,
    including line breaks and byte order marks, and lets a large file be split across tasks.
    """

    def write(path: str) -> None:
        lines_df.write.partitionBy("feed").json(f"{path}/lines")
        files.make_folder(lines_df.sparkSession, f"{path}/_numbered")

    files.write_once(lines_df.sparkSession, folder, write)
