"""Read and write documents as JSON Lines."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import explode_outer, from_json, lit, replace
from pyspark.sql.types import StructType

from mainstreet.schema import TIME
from mainstreet.sources.files import write_once

DOCUMENTS_PER_FILE = 500_000
# Readers infer the codec from the extension. Gzip is not splittable, but file size is bounded.
PLAIN, GZIP = "none", "gzip"


def document_writer(
    documents: DataFrame,
    explicit_nulls: bool,
    documents_per_file: int = DOCUMENTS_PER_FILE,
    compression: str = PLAIN,
) -> DataFrameWriter:
    """Return a writer configured to output one JSON object per row.

    Timestamps use ISO 8601 without a time zone, with fractional seconds only when nonzero.
    """
    timestamp_cols = {
        field.name: replace(documents[field.name].cast("string"), lit(" "), lit("T"))
        for field in documents.schema
        if field.dataType == TIME
    }
    return documents.withColumns(timestamp_cols).write.options(
        ignoreNullFields=not explicit_nulls,
        maxRecordsPerFile=documents_per_file,
        compression=compression,
    )


def write_documents(
    documents: DataFrame,
    path: str,
    explicit_nulls: bool,
    documents_per_file: int = DOCUMENTS_PER_FILE,
    compression: str = PLAIN,
) -> bool:
    """Write the documents if ``path`` does not exist. Return whether they were written."""
    writer = document_writer(documents, explicit_nulls, documents_per_file, compression)
    return write_once(documents.sparkSession, path, writer.json)


def read_documents(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read documents recursively from ``path``, failing on any that do not match ``schema``."""
    return spark.read.json(path, schema, mode="FAILFAST", recursiveFileLookup=True)


def read_document_fields(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``(field, value)`` row per document field, with values as nullable strings.

    Unlike ``read_documents``, this distinguishes a missing field from an explicit null.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    fields = from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    # A plain explode would add a filter for empty maps, parsing every line two more times.
    return lines_df.select(explode_outer(fields).alias("field", "value")).filter(
        "field IS NOT NULL"
    )
