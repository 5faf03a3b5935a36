"""Secret scanning that classifies each candidate by how widely it occurs across the corpus.

A value shared by many owners and repositories is treated as an example copied from documentation.
A rare value that is not a placeholder is probably live. Candidate values are shuffled and stored
only as hashes. Spans are measured in code points, with exclusive ends.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from mainstreet.frames import repartition_if_small
from mainstreet.llm.batches import split_batches
from mainstreet.llm.corpus import attach_results, skew_join, row_key, stored, text_bytes


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose last group (or whole match) is a secret of at least ``min_length`` characters.

    If ``generated`` is set, the value must also look randomly generated.
    """

    name: str
    pattern: str
    min_length: int = 0
    generated: bool = False


# Matches of these patterns are reported regardless of verdict.
BASE_KINDS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
# Matches of these patterns are reported only if live and not fully covered by earlier matches.
SUSPECT_KINDS = (
    SecretPattern(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)", 32
    ),
    SecretPattern("random", r"[A-Za-z0-9+_-]{20,}={0,2}", generated=True),
)
KINDS = BASE_KINDS + SUSPECT_KINDS

# Common credential placeholders, matched against the whole value.
PLACEHOLDER = re.compile(
    r"(?i)example|changeme|placeholder|redacted|dummy|(.)\1*"
    r"|your[_-](?:password|secret|token|(?:api_?)?key)(?:[_-]here)?"
)
MIN_RANDOM_BITS = 3.5
MIN_RANDOM_SWITCHES = 0.4

_CANDIDATE = pa.schema(
    [
        ("start", pa.int32()),
        ("kind", pa.int32()),
        ("end", pa.int32()),
        ("value_start", pa.int32()),
        ("digest", pa.binary()),
        ("looks_live", pa.bool_()),
    ]
)


def _shannon_entropy(value: str) -> float:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def _looks_generated(value: str) -> bool:
    """Check for high entropy and frequent switches among uppercase, lowercase and digits."""
    run_counts = [
        len(re.findall(pattern, value)) for pattern in ("[A-Z]+", "[a-z]+", "[0-9]+")
    ]
    alternates = all(run_counts) and sum(run_counts) >= MIN_RANDOM_SWITCHES * len(value)
    return alternates and _shannon_entropy(value) >= MIN_RANDOM_BITS


def _candidates(text: str) -> Iterator[tuple]:
    covered = bytearray(len(text))
    for kind_index, kind in enumerate(KINDS):
        for match in re.finditer(kind.pattern, text, re.ASCII):
            (start, end), value = match.span(), match[match.lastindex or 0]
            if (
                len(value) < kind.min_length
                or kind.generated
                and not _looks_generated(value)
            ):
                continue
            if kind in BASE_KINDS or not all(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                looks_live = not PLACEHOLDER.fullmatch(value)
                digest = hashlib.blake2b(value.encode(), digest_size=16).digest()
                yield start, kind_index, end, end - len(value), digest, looks_live


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes"):
        candidates = [
            (row, *candidate)
            for row, text in enumerate(batch["bytes"].to_pylist())
            for candidate in _candidates(text.decode(errors="replace"))
        ]
        if candidates:
            rows, *columns = zip(*candidates)
            result = batch.drop_columns("bytes").take(list(rows))
            for field, values in zip(_CANDIDATE, columns):
                result = result.append_column(field, pa.array(values, field.type))
            yield result


def _materialize_candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    ownership_cols = [col(owner).alias("owner"), col(repository).alias("repository")]
    texts = repartition_if_small(
        docs.select(
            row_key().alias("key"), *ownership_cols, text_bytes().alias("bytes")
        )
    )
    schema = StructType([*texts.drop("bytes").schema, *from_arrow_schema(_CANDIDATE)])
    return stored(texts.mapInArrow(_scan, schema), "secret-candidates")


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Return ``(digest, owners, repositories)`` counts, pre-aggregating before each shuffle."""
    ownership = candidates.select("digest", "owner", "repository").distinct()
    by_owner = ownership.groupBy("digest", "owner").count()
    return by_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of findings sorted by start and kind (empty if there are none).

    Each finding has ``kind``, the match's ``start`` and ``end``, ``value_start`` (where the secret
    itself begins), the counts of distinct ``owners`` and ``repositories`` with the same value, and
    a ``verdict``: ``example`` if both counts reach their thresholds, else ``placeholder`` if the
    whole value is a placeholder, else ``live``. Duplicates within a repository count once.

    If ``docs`` is a filtered or deduplicated subset, also pass the full ``corpus``. Its owners and
    repositories are counted too, so a widely copied example is not mistaken for a live secret.
    """
    candidates = all_candidates = _materialize_candidates(docs, owner, repository)
    if corpus is not None:
        all_candidates = candidates.unionByName(
            _materialize_candidates(corpus, owner, repository)
        )
    with_counts = skew_join(
        candidates,
        stored(_aggregate_ownership(all_candidates), "secret-owners"),
        ["digest"],
    )
    verdict = expr(
        f"""CASE WHEN owners >= {min_example_owners} AND repositories >= {min_example_repositories}
                 THEN 'example' WHEN looks_live THEN 'live' ELSE 'placeholder' END"""
    )
    finding = struct(
        "start", "kind", "end", "value_start", "owners", "repositories", "verdict"
    )
    kind_names = lit([kind.name for kind in KINDS])
    named_findings = transform(
        sort_array(collect_set(finding)),
        lambda x: x.withField("kind", kind_names[x["kind"]]),
    )
    findings = (
        with_counts.withColumn("verdict", verdict)
        .where(f"kind < {len(BASE_KINDS)} OR verdict = 'live'")
        .groupBy("key")
        .agg(named_findings.alias("secrets"))
    )
    annotated = attach_results(docs, row_key(), stored(findings, "secret-findings"))
    return annotated.withColumn("secrets", coalesce("secrets", array()))


def _mask_text(text: bytes, secrets: list[dict], mask: str) -> str:
    decoded = text.decode(errors="replace")
    parts = []
    cursor = 0
    for start, end in sorted(
        (secret["value_start"], secret["end"]) for secret in secrets
    ):
        if start >= cursor:
            parts += decoded[cursor:start], mask
        cursor = max(cursor, end)
    return "".join([*parts, decoded[cursor:]])


def redact_secrets(
    verdicts: Iterable[str] = ("live",), mask: str = "[SECRET]"
) -> Column:
    """Return the text of ``find_secrets`` rows, masking secrets with one of the given verdicts.

    Overlapping values share one mask. Texts with nothing to mask, including nulls, are returned
    unchanged and are not sent to the Python worker.
    """

    def mask_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [text and _mask_text(text, secrets, mask) for text, secrets in rows],
            pa.string(),
        )

    secrets_to_mask = F.filter(
        "secrets", lambda secret: secret["verdict"].isin(*verdicts)
    )
    text_to_mask = when(size(secrets_to_mask) > 0, text_bytes())
    return coalesce(
        arrow_udf(mask_batch, "string")(text_to_mask, secrets_to_mask), "text"
    )
