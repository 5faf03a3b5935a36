"""Tests for locating secrets and classifying them by owner and repository counts."""

import hashlib
import random
import re

from pyspark.sql.functions import concat, lit

from mainstreet.llm import secret_scan
from mainstreet.llm.queries import document_secrets
from mainstreet.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    documents,
    edge_case_rows,
    collect_records,
    make_document_rows,
)

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "Q7ZP3M9XW2KD5TRB"
HEX_TOKEN = "0f3a9c41be7d2586a1c4e9b7"
RANDOM_TOKEN = "qX7vB2mZ9kLp4RtW8nYc3Hd"


def collect_findings(docs, *fields, **options):
    rows = find_secrets(docs, **options).collect()
    return {
        row.doc_id: [tuple(secret[field] for field in fields) for secret in row.secrets]
        for row in rows
    }


def test_spans_use_code_point_offsets_and_short_matches_are_dropped(spark):
    cases = {
        f"🙂 {ACCESS_KEY} {ACCESS_KEY[:-1]}": [("access", 2, 22)],
        f"{HEX_TOKEN} {HEX_TOKEN[:-1]} {HEX_TOKEN.upper()}": [("hex", 0, 24)],
        f'API_Key\' : "{HEX_TOKEN}"': [("assign", 0, 36), ("hex", 12, 36)],
        "passwd=12345 secret=123456": [("assign", 13, 26)],
        "token=token: abcdefgh": [],
        "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh": [],
        f"see {RANDOM_TOKEN} and AbstractSingletonProxyFactory2Bean": [
            ("random", 4, 27)
        ],
        f"token={RANDOM_TOKEN}": [("assign", 0, 29)],
        f"-----BEGIN PRIVATE KEY-----\n{RANDOM_TOKEN * 2}\n-----END": [
            ("private_key", 0, 75)
        ],
    }
    findings = collect_findings(
        documents(spark, make_document_rows(cases)), "kind", "start", "end"
    )
    assert findings == dict(enumerate(cases.values()))


def test_ownership_separates_examples_from_live_credentials(spark, hot_key_paths):
    example_rows = [
        (n, f"{ACCESS_KEY} {RANDOM_TOKEN}", "en", f"owner{n % 5}", n) for n in range(10)
    ]
    single_owner_rows = [
        (100 + n, f"{HEX_TOKEN} {HEX_TOKEN}", "en", "team", n % 12) for n in range(40)
    ]
    docs = documents(
        spark,
        [
            *example_rows,
            *single_owner_rows,
            (200, "password=changeme", "en", None, None),
        ],
    )
    findings = collect_findings(
        docs, "verdict", "owners", "repositories", repository="n_chars"
    )
    assert findings[0] == [("example", 5, 10)]
    assert findings[100] == [("live", 1, 12)] * 2
    assert findings[200] == [("placeholder", 1, 1)]
    findings_below_threshold = collect_findings(
        docs.filter("doc_id != 9"), "kind", "verdict"
    )
    assert findings_below_threshold[0] == [("access", "live"), ("random", "live")]


def test_only_live_values_are_masked(spark):
    cases = {
        f'é token = "{HEX_TOKEN}" {ACCESS_KEY}.': 'é token = "[SECRET]" [SECRET].',
        "password=changeme api_key=YOUR_API_KEY": "password=changeme api_key=YOUR_API_KEY",
        "password=hunter2_for_your_db passwd=aaaaab": "password=[SECRET] passwd=[SECRET]",
        ACCESS_KEY: "[SECRET]",
        "": "",
        None: None,
    }
    masked_df = find_secrets(documents(spark, make_document_rows(cases))).select(
        "text", redact_secrets()
    )
    assert dict(masked_df.collect()) == cases


def test_report_lists_base_and_additional_spans(spark, tmp_path):
    rows = make_document_rows([f"{RANDOM_TOKEN} secret:{HEX_TOKEN}", None])
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    first, second = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    base_spans = "assign:24:55,hex:31:55"
    assert first[:5] == (0, 1, 0, 1, hashlib.sha256(base_spans.encode()).hexdigest())
    assert first.spans == f"random:0:23,{base_spans}"
    assert second[:6] == (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    docs_with_secrets = odd_docs.withColumn(
        "text", concat("text", lit(f" {ACCESS_KEY}"))
    )
    rows = collect_records(find_secrets(docs_with_secrets), "secrets")
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        end_offsets = [
            secret["end"] for secret in row["secrets"] if secret["kind"] == "access"
        ]
        assert end_offsets == ([len(row["text"])] if row["text"] else [])
    assert find_secrets(no_docs).isEmpty()


def test_base_findings_and_ownership_counts_match_reference(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "KINDS", secret_scan.BASE_KINDS)
    assign_pattern = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    kinds = [
        ("assign", assign_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    fragments = [
        "Token",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "é",
        "AKIA",
        ACCESS_KEY[4:],
        HEX_TOKEN[:12],
        "abcdef",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    findings = [
        (n, match.start(), kind, match.end(), text[match.start(1) : match.end()])
        for n, text in enumerate(texts)
        for kind, pattern, min_length in kinds
        for match in re.finditer(pattern, text.lower() if kind == "assign" else text)
        if len(match[1]) >= min_length
    ]
    doc_ids_by_value = {
        value: {finding[0] for finding in findings if finding[4] == value}
        for *_, value in findings
    }
    counts = {
        value: (len({n % 3 for n in ids}), len(ids))
        for value, ids in doc_ids_by_value.items()
    }
    expected = {(*span, *counts[value]) for *span, value in findings}
    docs = documents(
        spark, [(n, text, "en", str(n % 3), 0) for n, text in enumerate(texts)]
    )
    actual = collect_findings(docs, "start", "kind", "end", "owners", "repositories")
    assert {
        (doc_id, *finding) for doc_id in actual for finding in actual[doc_id]
    } == expected
    assert {kind for _, _, kind, *_ in expected} == {"assign", "access", "hex"}
