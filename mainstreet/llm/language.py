"""Language identification by Bayesian fusion of text and metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a byte trigram model. The other two factors, the reliability of
declared languages and each host's language distribution, are estimated from the input corpus by
summing the text-only predictions (soft votes). Priors are smoothed hierarchically: host towards
domain, domain towards suffix (TLD), and suffix towards the corpus distribution, weighted in favour
of the language of the suffix's country.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from mainstreet.frames import repartition_if_small
from mainstreet.llm.batches import to_list_array, split_batches
from mainstreet.llm.corpus import attach_results, skew_join, row_key, stored, text_bytes

# Label for text that is more likely under a uniform model than under any known language.
UNDETERMINED = "und"
BUCKET_BITS = 16
# Caps the broadcast size at 64 MB for the full model and 128 MB for the two held-out models.
MAX_LANGUAGES = 255
# Fraction of each language's trigrams assumed to be noise.
NOISE_RATE = 0.01
# Priors: accuracy of declared languages, and the odds multiplier for a country suffix's language.
DECLARATION_ACCURACY = 0.8
SUFFIX_ODDS = 20.0
# Country-code TLDs, grouped by the language that most of their sites use.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Second-level labels used by country registries, as in example.co.uk and example.com.br.
SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)
HOST_LEVELS = ("suffix", "domain", "host")

_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# An unclosed element matches to the end of the input, which keeps matching time linear.
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z_-]+)"""
_DOMAIN_PATTERN = (
    rf"(?<![^.])[^.]*[.](?:(?:{'|'.join(SECOND_LEVEL_DOMAINS)})[.][a-z]{{2}}|[^.]*)\z"
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:.\s])"


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract ``(doc_id, text, declared, host)`` from web pages ``(page_id, url, html)``.

    Returns one row per page, using its full HTML. A null HTML or URL yields nulls, and a field
    with no match is an empty string. Other columns are dropped.
    """
    return pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        regexp_extract("html", _HTML_LANG_PATTERN, 1).alias("declared"),
        regexp_extract("url", _HOST_PATTERN, 1).alias("host"),
    )


def _primary_subtag(tag: Column) -> Column:
    """Return the lowercase primary subtag (``de`` for ``DE-at``), or null if it has no letters."""
    return regexp_substr(lower(tag), lit("[a-z]+"))


def trigrams(text: bytes) -> np.ndarray:
    """Lowercase the text and return the hash bucket of the trigram centred on each letter byte."""
    letters = f" {text.decode(errors='replace').lower()} ".encode().translate(
        _LETTER_TRANSLATION_TABLE
    )
    data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    packed = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[data[1:-1] != 32]
    return packed * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of each trigram bucket (columns) for each language (rows).

    Training texts are split into two folds. For each fold, ``without_half`` holds an equivalent
    table fitted on the other fold only.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    without_half: np.ndarray


def _assign_fold(text: bytes) -> int:
    """Assign fold 0 or 1 by content hash, so duplicate texts share a fold."""
    return xxh3_64_intdigest(text) % 2


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log probabilities along the last axis, uniform where all counts are zero."""
    counts = np.where(counts.any(axis=-1, keepdims=True), counts, 1)
    probs = (1 - NOISE_RATE) * counts / counts.sum(
        axis=-1, keepdims=True
    ) + NOISE_RATE / counts.shape[-1]
    return np.log(probs).astype(np.float32)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for chunk in split_batches(batches, "bytes"):
        for index, text in zip(
            chunk["language"].to_pylist(), chunk["bytes"].to_pylist()
        ):
            np.add.at(counts[2 * index + _assign_fold(text)], trigrams(text), 1)
    for index, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {"cell": nonzero + (index << BUCKET_BITS), "grams": bucket_counts[nonzero]}
        )


def fit_text_model(labelled: DataFrame, label_col: str = "lang") -> TextModel:
    """Fit a trigram model on the labelled texts. Unlabelled rows are ignored."""
    tag = _primary_subtag(col(label_col))
    train_df = labelled.filter(tag != UNDETERMINED)
    tags = sorted(
        name for (name,) in train_df.select(tag).distinct().take(MAX_LANGUAGES + 1)
    )
    if len(tags) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")
    languages = [*tags, UNDETERMINED]
    language_index = array_position(lit(languages), tag) - 1
    texts = repartition_if_small(
        train_df.select(language_index.alias("language"), text_bytes().alias("bytes"))
    )
    partial_counts = texts.mapInArrow(_count, "cell long, grams long")
    totals = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros((len(languages), 2, 1 << BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["grams"].to_numpy()
    out_of_fold = np.stack([counts[:, 1], counts[:, 0]])
    return TextModel(
        tuple(languages),
        _smoothed_log_probs(counts.sum(axis=1)),
        _smoothed_log_probs(out_of_fold),
    )


def _likelihoods(log_probabilities: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return a text's likelihood under each language, normalized to sum to 1."""
    # Each byte appears in three trigrams, so divide by 3 to avoid overcounting its evidence.
    log_likelihoods = (
        log_probabilities.take(buckets, axis=1).sum(axis=1, dtype=float) / 3
    )
    unnormalized = np.exp(log_likelihoods - log_likelihoods.max())
    return unnormalized / unnormalized.sum()


def _score_batches(
    batches: Iterable[pa.RecordBatch], *, model: Broadcast, held_out: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "bytes"):
        texts = chunk["bytes"].to_pylist()
        text_buckets = list(map(trigrams, texts))
        tables = (
            model.value[_assign_fold(text)] if held_out else model.value
            for text in texts
        )
        votes = to_list_array(list(map(_likelihoods, tables, text_buckets)), float)
        has_letters = pa.array([len(buckets) > 0 for buckets in text_buckets])
        batch = chunk.drop_columns("bytes").append_column("has_letters", has_letters)
        yield batch.append_column("vote", votes)


def _sum_vectors(vector_col: str, size: int) -> Column:
    return array(*(F.sum(col(vector_col)[i]) for i in range(size)))


def _normalize_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )


def _times(weights: Column, factors: Column) -> Column:
    return zip_with(weights, factors, lambda weight, factor: weight * factor)


def _lookup_factors(key: str, table: dict[str, np.ndarray], size: int) -> Column:
    """Look up column ``key`` in ``table``, defaulting to a neutral vector of ones."""
    factors = lit([1.0] * size)
    if table:
        rows = array(*(lit(row) for row in table.values()))
        factors = coalesce(map_from_arrays(lit(list(table)), rows)[col(key)], factors)
    return factors


def _estimate_corpus_factors(
    votes_df: DataFrame, languages: Sequence[str], prior_strength: float
) -> list[Column]:
    """Return the suffix prior (before adding its own votes) and the declared tag's likelihood."""
    size = len(languages)
    identity = np.eye(len(languages), dtype=bool)
    votes_by_tag = dict(
        votes_df.groupBy("declared").agg(_sum_vectors("vote", size)).collect()
    )
    corpus_votes = np.sum([np.ones(size), *votes_by_tag.values()], axis=0)
    odds = {
        suffix: np.where(identity[i], SUFFIX_ODDS, 1.0)
        for i, language in enumerate(languages)
        for suffix in COUNTRY_SUFFIXES.get(language, ())
    }
    confusion = np.array(
        [votes_by_tag.get(declared, np.zeros(size)) for declared in languages]
    )
    confusion += prior_strength * np.where(
        identity, DECLARATION_ACCURACY, (1 - DECLARATION_ACCURACY) / max(size - 1, 1)
    )
    likelihoods = dict(zip(languages, confusion / confusion.sum(axis=0)))
    return [
        _normalize_weights(
            _times(lit(corpus_votes), _lookup_factors("suffix", odds, size))
        ),
        _lookup_factors("declared", likelihoods, size),
    ]


def _aggregate_host_votes(votes_df: DataFrame, size: int) -> DataFrame:
    """Return one row per ``host`` with vote totals at the suffix, domain and host levels."""
    hosts = votes_df.groupBy(*HOST_LEVELS).agg(
        _sum_vectors("vote", size).alias("host_votes")
    )
    hosts = stored(hosts, "host-votes")
    for level in HOST_LEVELS[:-1]:
        level_votes = hosts.groupBy(level).agg(
            _sum_vectors("host_votes", size).alias(f"{level}_votes")
        )
        hosts = stored(skew_join(hosts, level_votes, [level], "left"), "host-votes")
    return hosts.drop(*HOST_LEVELS[:-1])


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    declared: str | None = None,
    host: str | None = None,
    accepted: Sequence[str] | None = None,
    min_confidence: float = 0.8,
    prior_strength: float = 10.0,
    held_out: bool = False,
) -> DataFrame:
    """Add ``language``, its posterior ``confidence``, ``text_language`` and ``kept``.

    ``declared`` names a column of language tags, and ``host`` a column of hostnames or other source
    identifiers. Null or blank values are ignored. Each level of the prior weights its parent as
    ``prior_strength`` pseudo-documents, and a document's own vote is excluded from its host prior.

    Set ``held_out`` if the model was fitted on these documents. Each text is then scored out of
    fold, by a model trained without it or its duplicates, to prevent label leakage.

    A row is kept if its language is in ``accepted`` (default: any known language) with at least
    ``min_confidence``. A text without letters is classified from the other evidence, has a null
    ``text_language`` and is not kept. Ties go to the first language in code point order.
    """
    languages = list(model.languages)
    size = len(model.languages)
    metadata_cols = [
        (col(name) if name else lit(None)).cast("string") for name in (declared, host)
    ]
    key = row_key(*metadata_cols)
    tag = _primary_subtag(metadata_cols[0])
    hostname = nullif(lower(trim(metadata_cols[1])), lit(""))
    texts = docs.select(
        key.alias("key"),
        when(~tag.isin(languages), UNDETERMINED).otherwise(tag).alias("declared"),
        when(hostname.contains("."), substring_index(hostname, ".", -1)).alias(
            "suffix"
        ),
        regexp_substr(hostname, lit(_DOMAIN_PATTERN)).alias("domain"),
        hostname.alias("host"),
        text_bytes().alias("bytes"),
    )
    score_schema = StructType.fromDDL("has_letters boolean, vote array<double>")
    tables = model.without_half if held_out else model.log_probabilities
    score_fn = partial(
        _score_batches,
        model=docs.sparkSession.sparkContext.broadcast(tables),
        held_out=held_out,
    )
    evidence = repartition_if_small(texts).mapInArrow(
        score_fn, StructType([*texts.drop("bytes").schema, *score_schema])
    )
    evidence = stored(evidence, "language-evidence")
    votes_df = evidence.filter("has_letters")

    prior, declared_likelihood = _estimate_corpus_factors(
        votes_df, languages, prior_strength
    )
    joined = skew_join(
        evidence, _aggregate_host_votes(votes_df, size), ["host"], "left"
    )
    joined = joined.withColumn("prior", prior)
    for level in HOST_LEVELS:
        other_votes = f"greatest({level}_votes[n] - if(has_letters, vote[n], 0), 0)"
        smoothed = expr(
            f"transform(prior, (share, n) -> {prior_strength}D * share + {other_votes})"
        )
        joined = joined.withColumn("prior", _normalize_weights(smoothed))
    posterior = _normalize_weights(
        _times(_times(col("prior"), declared_likelihood), col("vote"))
    )

    def argmax_language(probs_col: str) -> Column:
        return lit(languages)[array_position(probs_col, array_max(probs_col)) - 1]

    is_accepted = col("language").isin(
        languages[:-1] if accepted is None else list(accepted)
    )
    predictions = joined.withColumn("posterior", posterior).select(
        "key",
        argmax_language("posterior").alias("language"),
        F.round(array_max("posterior"), 6).alias("confidence"),
        when(col("has_letters"), argmax_language("vote")).alias("text_language"),
    )
    is_confident = col("text_language").isNotNull() & (
        col("confidence") >= min_confidence
    )
    return attach_results(
        docs,
        key,
        predictions.withColumn("kept", is_accepted & is_confident).dropDuplicates(
            ["key"]
        ),
    )
