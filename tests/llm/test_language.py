"""Test that each metadata signal resolves ambiguous text without overriding a clear prediction."""

import numpy as np
import pytest

from mainstreet.llm.language import (
    fit_text_model,
    identify_languages,
    extract_page_features,
    trigrams,
)
from mainstreet.llm.queries import read_table
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_rows,
    prose,
    collect_records,
    make_document_rows,
)
from tests.support import make_df

# A word that is equally frequent in all the synthetic languages.
AMBIGUOUS_TEXT = "okj"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        row
        for lang in SYLLABLES
        for row in make_document_rows(
            [f"{prose(n, 60, lang)} {AMBIGUOUS_TEXT}" for n in range(20)], lang
        )
    ]
    return fit_text_model(documents(spark, rows))


def test_combines_text_tag_and_host_signals(spark, model, hot_key_paths):
    sites = {
        "fr": "www.journal.example",
        "de": "www.zeitung.example",
        "en": "www.news.example",
    }
    corpus = [
        (prose(n, 30, lang), lang, host)
        for lang, host in sites.items()
        for n in range(40)
    ]
    cases = {
        (AMBIGUOUS_TEXT, "DE-at", None): ("de", True),
        (AMBIGUOUS_TEXT, None, "www.journal.example"): ("fr", True),
        (AMBIGUOUS_TEXT, "", "new.zeitung.example"): ("de", True),
        (AMBIGUOUS_TEXT, None, "unseen.fr"): ("fr", True),
        (prose("clear", 30, "en"), "de", "www.journal.fr"): ("en", True),
        ("Совсем другой язык, которого модель не знает", "en", "www.news.example"): (
            "und",
            False,
        ),
        ("123 456", "de", None): ("de", False),
    }
    rows = [
        (n, *row)
        for n, row in enumerate([*cases, (AMBIGUOUS_TEXT, None, None), *corpus])
    ]
    docs = make_df(spark, "doc_id long, text string, tag string, site string", rows)
    predictions = (
        identify_languages(docs, model, "tag", "site", min_confidence=0.6)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.language, row.kept) for row in predictions[: len(cases)]] == list(
        cases.values()
    )
    assert not predictions[len(cases)].kept


def test_sites_under_two_label_public_suffix_are_separate_domains(spark, model):
    sites = {"fr": "a.co.uk", "de": "b.co.uk"}
    rows = [
        (prose(n, 30, lang), f"www.{site}")
        for lang, site in sites.items()
        for n in range(40)
    ]
    rows += [(AMBIGUOUS_TEXT, f"new.{site}") for site in sites.values()]
    docs = make_df(spark, "text string, site string", rows).selectExpr(
        "*", "0L AS doc_id"
    )
    predictions_df = identify_languages(docs, model, host="site").filter(
        f"text = '{AMBIGUOUS_TEXT}'"
    )
    assert {row.language: row.site[4:] for row in predictions_df.collect()} == sites


def test_held_out_accuracy_from_text_alone(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out_df = docs.filter("doc_id % 2 = 1")
    model = fit_text_model(docs.filter("doc_id % 2 = 0"))
    predictions_df = identify_languages(held_out_df, model, accepted=["de"])
    accuracies = predictions_df.selectExpr(
        "avg(int(language = lang))", "avg(int(kept = (lang = 'de')))"
    ).first()
    assert min(accuracies) > 0.98


def test_held_out_scoring_prevents_label_leakage(spark):
    # Synthetic label noise: duplicates of a Russian text labelled as English.
    russian_text = "Совсем другой язык, которого модель не знает"
    texts = [*(prose(n, 60, "en") for n in range(40)), *[russian_text] * 10]
    docs = documents(spark, make_document_rows(texts, "en"))
    in_sample_model = fit_text_model(docs)
    assert (
        identify_languages(docs, in_sample_model, "lang").filter("NOT kept").isEmpty()
    )
    rejected_df = identify_languages(
        docs, in_sample_model, "lang", held_out=True
    ).filter("NOT kept")
    assert (
        rejected_df.select("text", "language").collect() == [(russian_text, "und")] * 10
    )


def test_page_extraction_handles_long_pages_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    html = "<p>word</p><!-- c -->" * 100_000
    (page,) = extract_page_features(
        make_df(spark, schema, [(1, None, f"{html}end")])
    ).collect()
    assert page.text.split() == ["word"] * 100_000 + ["end"]
    assert extract_page_features(make_df(spark, schema, [])).isEmpty()


def test_extracts_page_text_declared_language_and_host(spark):
    html = """<HTML class=a LANG='de-AT'><script>x="</p>"</script><nav>menu</nav><p>Text&amp;<!--"""
    rows = [
        (1, "https://me@WWW.Site.at.:80/x?y=//z", html),
        (2, "none", "<p"),
        (3, None, None),
    ]
    pages_df = extract_page_features(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    actual = [
        (row.text and row.text.strip(), row.declared, row.host)
        for row in pages_df.collect()
    ]
    assert actual == [
        ("Text", "de-AT", "WWW.Site.at"),
        ("<p", "", ""),
        (None, None, None),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    rows = collect_records(
        identify_languages(odd_docs, model, "lang", "source"), "language", "kept"
    )
    assert len(rows) == len(edge_case_rows())
    assert {row["doc_id"] for row in rows if row["kept"]} == {
        -4,
        -7,
        -8,
        None,
        2**63 - 1,
    }
    assert all(0 < row["confidence"] <= 1 for row in rows)
    assert fit_text_model(odd_docs).languages == ("de", "en", "und")
    assert (
        identify_languages(odd_docs, fit_text_model(no_docs), "lang")
        .filter("kept")
        .isEmpty()
    )
    assert identify_languages(no_docs, model).isEmpty()


def test_posteriors_match_numpy_reference(spark, model):
    hosts = ["a.x.de", "b.x.de", "c.y.de", "d.z.org"]
    tags = ["de", "en", None]
    texts = [
        prose(n, 1, lang) if n % 3 else AMBIGUOUS_TEXT
        for lang in SYLLABLES
        for n in range(8)
    ]
    rows = [(n, text, tags[n % 3], hosts[n % 4]) for n, text in enumerate(texts)]
    log_likelihoods = np.array(
        [model.log_probabilities[:, trigrams(t.encode())].sum(axis=1) for t in texts]
    )
    text_probs = np.exp(log_likelihoods / 3) / np.exp(log_likelihoods / 3).sum(
        axis=1, keepdims=True
    )
    languages = np.array(model.languages)

    def compute_posterior(doc_id, tag, host):
        prior = (1 + text_probs.sum(axis=0)) * np.where(
            languages == host[-3:].lstrip("."), 20, 1
        )
        for num_labels in (1, 2, 3):
            suffix = ".".join(host.split(".")[-num_labels:])
            other_ids = [
                row[0] for row in rows if row[3].endswith(suffix) and row[0] != doc_id
            ]
            prior = 10 * prior / prior.sum() + text_probs[other_ids].sum(axis=0)
        if tag:
            pseudocounts = 10 * np.where(languages == tag, 0.8, 0.2 / 3)
            prior *= pseudocounts + text_probs[[row[2] == tag for row in rows]].sum(
                axis=0
            )
            prior /= 10 + text_probs[[row[2] is not None for row in rows]].sum(axis=0)
        return prior * text_probs[doc_id] / (prior @ text_probs[doc_id])

    docs = make_df(spark, "doc_id long, text string, tag string, site string", rows)
    for row in identify_languages(docs, model, "tag", "site").collect():
        posterior = compute_posterior(row.doc_id, row.tag, row.site)
        assert row.language == languages[posterior.argmax()]
        assert row.confidence == pytest.approx(posterior.max(), abs=1e-4)
