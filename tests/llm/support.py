"""Synthetic documents and pure Python reference implementations of the operators."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql.functions import create_map, lit
from xxhash import xxh64_intdigest

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th he an ing er on st wh ly ou".split(),
    "de": "sch ung keit ein ü ä pf tz ber ich".split(),
    "fr": "eau é è oi que ç aux ier ê ment".split(),
}
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "key bytes count group size copies shard slot kept draw language secrets removed ids digest "
    "start home vertex label words target weight expected row_number _shard _range _hot_key a.b"
).split()


def prose(seed, words=80, lang="en"):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_rows(texts, lang="en", source="web", first_id=0):
    numbered = enumerate(texts, first_id)
    return [
        (n, text, lang, source, None if text is None else len(text))
        for n, text in numbered
    ]


def documents(spark, rows):
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def edge_case_rows():
    """Return rows covering nulls, empty and long texts, and duplicate texts, rows and ids."""
    duplicate_row = (-7, prose("repeated"), "en", "web", 1)
    return [
        (-1, None, None, None, None),
        (-2, "", "en", "", 0),
        (-3, " \t\r\n\x0b\x0c", "", "web", 6),
        (-4, prose("long", 30_000), "en", None, -1),
        (-5, "a" * 70_000, None, "web", None),
        (-6, "Ünï cödé 漢字 🙂\x00  İẞ \x1c x", "de", "wéb", 5),
        duplicate_row,
        duplicate_row,
        (-8, prose("one"), "en", "web", 2),
        (-8, prose("other"), "en", "books", 3),
        (None, prose("no id"), "en", "web", 4),
        (None, None, None, None, None),
        (2**63 - 1, prose("one"), "en", "web", 2),
    ]


def with_clashing_columns(docs):
    extra_columns = {name: lit("untouched") for name in CLASHING_NAMES}
    return docs.withColumns(extra_columns | {"tags": create_map(lit(1), lit(2))})


def collect_records(df, *output_columns):
    """Collect rows as dicts, asserting that only ``output_columns`` were overwritten."""
    assert len(set(df.columns)) == len(df.columns)
    rows = [row.asDict(recursive=True) for row in df.collect()]
    if "tags" in df.columns:
        passthrough_columns = set(CLASHING_NAMES).difference(output_columns)
        assert {row[name] for row in rows for name in passthrough_columns} <= {
            "untouched"
        }
    return rows


def shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    return {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    }


def brute_force_jaccard_join(rows, size=5, threshold=0.75):
    """Return ``(doc_id, n_shingles, n_links, component_id)`` per row by comparing all pairs."""
    sets = [shingle_set(row[1], size) for row in rows]
    edges = brute_force_similar_pairs(sets, threshold)
    components = [{n} for n in range(len(rows))]
    for i, j in edges:
        merged = components[i] | components[j]
        for vertex in merged:
            components[vertex] = merged
    degrees = Counter(vertex for edge in edges for vertex in edge)
    ids = [
        [rows[vertex][0] for vertex in component if rows[vertex][0] is not None]
        for component in components
    ]
    component_ids = [min(member_ids, default=None) for member_ids in ids]
    return [
        (row[0], len(sets[n]), degrees[n], component_ids[n])
        for n, row in enumerate(rows)
    ]


def brute_force_remove_repeats(texts, length):
    """Remove repeated substrings and return the removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    results = []
    for text in texts:
        spans = []
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        remaining = b"".join(
            text[low:high] for low, high in zip(offsets[::2], offsets[1::2])
        )
        results.append((tuple(spans), remaining))
    return results


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of little-endian values or UTF-8 strings as a signed integer."""
    state = 42
    for value in values:
        encoded = value.encode() if isinstance(value, str) else value.tobytes()
        state = xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)


def reference_row_key(doc_id, *fields):
    """Return the row key components, assuming the text and metadata fields are all non-null."""
    return np.int64(doc_id), np.int64(spark_hash(*fields, *[np.int32(0)] * len(fields)))
