"""Queries that run each corpus operator with production settings on a data directory.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality,
toxic)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding, label)``. Texts, spans
and ids are reported as counts and digests; call the operators directly for the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from mainstreet.llm import (
    bpe,
    language,
    mixing,
    quality_rules,
    resampling,
    secret_scan,
    spelling,
    vector_codes,
)
from mainstreet.llm.corpus import text_bytes
from mainstreet.llm.jaccard_join import jaccard_join
from mainstreet.llm.repeats import remove_repeats
from mainstreet.llm.sharding import assign_shards
from mainstreet.llm.token_counts import TokenCache, Tokenizer, count_tokens
from mainstreet.llm.top_k import quantize_embeddings, top_k
from mainstreet.sources.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 8
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other vectors by integer inner product for every hundredth id."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled.

    The target is the high-quality documents; the sampling rate is their fraction of all rated ones.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = resampling.sample_examples(docs, labels.filter("quality = 1"))
    (fraction,) = labels.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()
    log_ratios = resampling.fit_log_ratios(target, docs)
    resampled = resampling.resample(docs, log_ratios, round(fraction * docs.count()))
    return resampled.select("doc_id", "log_weight", "draw", "kept")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    joined = jaccard_join(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus word count, capping each source at twice its size."""
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, MIX_SHARE, MAX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix, including repeats."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    n_bytes = length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, treating each source as an owner and each document as a repository."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_by_value(field: str, *values: str) -> list[Column]:
        return [
            size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [kind.name for kind in secret_scan.BASE_KINDS]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_by_value("kind", *base_kinds),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *count_by_value("verdict", "live", "example", "placeholder"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shuffled shards, balanced by row count."""
    docs = read_table(spark, data_dir, "documents").withColumns(
        {
            "size": length(text_bytes()).cast("long") + 1,
            "text_crc32": crc32(text_bytes()),
        }
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify document and web page languages. Each row has either a ``doc_id`` or a ``page_id``.

    Pages take their declared language from the HTML and their host from the URL. Documents use
    ``lang`` and ``source`` instead. The text model is fitted on the documents, so they are scored
    out of fold.
    """
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_text_model(docs)
    pages = language.extract_page_features(read_table(spark, data_dir, "pages"))
    result_cols = ["language", "confidence", "text_language", "kept"]
    doc_languages = language.identify_languages(
        docs, model, declared="lang", host="source", held_out=True
    )
    page_languages = language.identify_languages(
        pages, model, declared="declared", host="host"
    )
    return doc_languages.selectExpr(
        "doc_id", "bigint(NULL) AS page_id", *result_cols
    ).union(page_languages.selectExpr("NULL", "doc_id", *result_cols))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results for its language and source."""
    results = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    violations = array_join("broken_rules", ",").alias("broken_rules")
    return results.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", violations
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, repeated word to a much more frequent spelling at edit distance 1, if any."""
    words = spelling.extract_words(read_table(spark, data_dir, "documents"))
    return spelling.group_variants(spelling.count_words(words))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag those over the context length. The cache starts empty."""
    cache = TokenCache(spark, scratch_path(spark, "token-cache"), Tokenizer.load())
    docs = read_table(spark, data_dir, "documents")
    docs_with_size = docs.withColumn("n_bytes", length(text_bytes()).cast("long"))
    return count_tokens(docs_with_size, cache).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error and its label's total error."""
    vectors = vector_codes.with_quantized_vector(
        read_table(spark, data_dir, "embeddings")
    )
    codebooks = vector_codes.fit(vectors)
    encoded = vector_codes.encode(vectors, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    return vector_codes.with_group_error(encoded, "label").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256()}' AS codebooks_sha256",
    )
