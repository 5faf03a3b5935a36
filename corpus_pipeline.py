"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Each result is written to shared scratch storage and
read back, so losing an executor only recomputes part of one stage.

Every stage accepts nulls in any column, never truncates text, treats null text as empty, ignores
extra columns regardless of their names, and returns empty output for empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from mainstreet.llm import bpe, language, mixing, secret_scan
from mainstreet.llm.corpus import freeing_shuffles
from mainstreet.llm.jaccard_join import jaccard_join
from mainstreet.llm.queries import read_table, plan_standard_mix
from mainstreet.sources.scratch import scratch_path, scratch_scope

log = logging.getLogger(__name__)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.TextModel | None = None,
) -> DataFrame:
    """Keep documents confidently identified as a known language, and correct ``lang``.

    Texts without letters are dropped, and duplicate rows are kept or dropped together. If ``model``
    is omitted, one is fitted on the corpus's ``lang`` labels. If there are no labels to train on,
    the stage logs a warning and keeps every document.
    """
    model = model or language.fit_text_model(read_table(spark, sf_dir, "documents"))
    if model.languages == (language.UNDETERMINED,):
        log.warning(
            "no document of %s has a language to learn from, so all are kept", sf_dir
        )
        return docs.select(COLUMNS)
    identified = language.identify_languages(
        docs, model, declared="lang", host="source"
    )
    return identified.filter("kept").withColumn("lang", col("language")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Duplicate rows collapse to one, and ties on id are broken by a hash of the text. Texts without
    words never match, so they are all kept.
    """
    return jaccard_join(docs).filter("is_first").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials, leaving widely copied examples and placeholders unchanged.

    Document frequency is computed over the full corpus because ``docs`` is already deduplicated.
    No rows are dropped, and null text stays null.
    """
    scanned = secret_scan.find_secrets(
        docs, corpus=read_table(spark, sf_dir, "documents")
    )
    masked = scanned.withColumn("masked", secret_scan.redact_secrets())
    n_chars = expr("if(masked <=> text, n_chars, length(masked))")
    return masked.withColumns({"text": col("masked"), "n_chars": n_chars}).select(
        COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep their id.

    A null source forms its own group, texts without words are dropped, and duplicate rows are
    sampled individually.
    """
    return mixing.explode_copies(plan_standard_mix(docs)).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether they decode back to the original.

    No rows are dropped; an empty text has no ids.
    """
    return bpe.encode_and_decode(
        docs.select(COLUMNS), bpe.Vocabulary.load()
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS decodes_to_text",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(), freeing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
