"""Tests for the corpus queries against their reference SQL, and for the end-to-end pipeline."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from mainstreet.llm import bpe, language, queries, queries_sql
from tests.llm.support import (
    documents,
    apply_random_edits,
    edge_case_rows,
    prose,
    make_document_rows,
    with_clashing_columns,
)
from tests.support import row_multiset


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.similar_documents])
def test_query_matches_its_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert row_multiset(result_df) == row_multiset(expected.fetchall())


def test_shards_report_sizes_and_checksums(spark, sample_dir, sample_texts):
    result_df = queries.document_shards(spark, sample_dir).drop("shard", "slot")
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts.items()
    ]
    assert row_multiset(result_df) == row_multiset(expected)


def test_detected_page_language_matches_url(spark, sample_dir, sample_texts):
    rows = queries.text_languages(spark, sample_dir).collect()
    urls = dict(
        queries.read_table(spark, sample_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    matches = [
        f"/{row.language}/" in urls[row.page_id] for row in rows if row.doc_id is None
    ]
    assert len(rows) == len(sample_texts) + len(urls)
    assert sum(matches) > 0.98 * len(urls)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The password is a fake test value.
    text_with_secret = f"{prose('leak')} password=9f8Kq2Lm7x"
    original = prose("original", 200)
    texts = [
        original,
        apply_random_edits(original, 1, 0),
        original,
        "12 34 56",
        text_with_secret,
        *map(prose, range(20)),
    ]
    docs = documents(
        spark,
        make_document_rows(texts)
        + [(*row[:3], "web", row[4]) for row in edge_case_rows()],
    )
    with_clashing_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), bpe.Vocabulary.load()
    ).collect()
    decoded = {row.doc_id: row.decoded.decode() for row in rows}
    assert decoded.keys() & range(-3, 25) == {0, *range(4, 25)}
    assert decoded[0] == original
    assert decoded[4] == f"{prose('leak')} password=[SECRET]"
    assert set(Counter(row.decoded for row in rows).values()) == {1, 2}
    assert all(row.decodes_to_text for row in rows)


def test_common_example_credential_stays_unmasked_after_deduplication(spark, tmp_path):
    # Both tokens are fake test values.
    example_rows = [(n, "token=Zq81mK0pLw", "en", f"site{n}", 16) for n in range(12)]
    rows = [*example_rows, (99, "token=Hb47xT2vNc", "en", "site0", 16)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    masked_df = corpus_pipeline.mask_secrets(
        spark, documents(spark, rows[-2:]), str(tmp_path)
    )
    assert row_multiset(masked_df) == row_multiset(
        [example_rows[-1], (99, "token=[SECRET]", "en", "site0", 14)]
    )


def test_language_filter_keeps_all_documents_in_unlabeled_corpus(
    spark, tmp_path, caplog
):
    docs = documents(
        spark, make_document_rows([*map(prose, range(30)), "12 34"], lang=None)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert row_multiset(
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    ) == row_multiset(docs)
    assert "all are kept" in caplog.text
    model = language.fit_text_model(
        documents(spark, make_document_rows([prose("model", 2_000)]))
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs, str(tmp_path), model
    )
    assert row_multiset(filtered_df.select("lang")) == row_multiset([("en",)] * 30)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, tmp_path, name, stage
):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = stage(spark, odd_docs, str(tmp_path))
    assert name == "bpe_encoding" or result_df.dtypes == no_docs.dtypes
    input_keys = Counter((row[0], row[3]) for row in edge_case_rows())
    dropped_keys = input_keys - row_multiset(result_df.select("doc_id", "source"))
    blank_doc_ids = [-1, -2, -3, None]
    expected_dropped_ids = {
        "language_id": [*blank_doc_ids, -5],
        "jaccard_join": [-7, 2**63 - 1],
        "source_mixing": blank_doc_ids,
    }
    assert Counter(doc_id for doc_id, _ in dropped_keys.elements()) == Counter(
        expected_dropped_ids.get(name, [])
    )
    assert stage(spark, no_docs, str(tmp_path)).collect() == []
