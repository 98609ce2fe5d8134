"""Nulls, empty tables, repeated rows and clashing columns. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerflow.llm import (
    exact_dedup, html_text, packing, quality_rules, secrets, sentencepieces, simhash, toxicity, url_rules, warc,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, verdict string"
ROWS = [(2**60 + 1, "one two three four " * 30, "en", "a", 1, "x", None, "v"), (None, None, None, None, None, None, None, None),
        (3, "", "en", "a", 0, "x", "k", "v"), (3, "", "en", "a", 0, "x", "k", "v"), (4, " \n\t", None, "b", 3, None, "k", "v"),
        (5, "wörd " * 60_000, "de", "b", 3, None, "k", "v")]
PAGES = "page_id long, url string, html string, host string, template string, text string, digest string"
SITES = [(2**60 + 1, "http://a.b/c", "<p>Hello</p>" * 20, "h", "t", "x", "d"), (None, None, None, None, None, None, None),
         (3, "", "", "h", "t", "x", "d"), (4, "no scheme", "<", "h", "t", "x", "d"), (4, "no scheme", "<", "h", "t", "x", "d")]


def encode(docs):
    return sentencepieces.encode_texts(docs)


def pack(docs):
    return packing.pack_texts(docs).where("piece = 0")


def score(docs):
    return toxicity.score_texts(docs, {0: -1.0, 7: 0.5})


def judge(docs):
    return quality_rules.judge_quality(quality_rules.text_counts(docs))


@pytest.mark.parametrize("job", [encode, pack, score, judge, exact_dedup.find_copies, simhash.near_groups, secrets.remove_secrets])
def test_documents_keep_their_rows(spark, job):
    docs = spark.createDataFrame(ROWS, DOCS).coalesce(1)
    ids = lambda df: sorted((r.doc_id is not None, r.doc_id or 0) for r in df.select("doc_id").collect())
    assert ids(job(docs)) == ids(docs)
    assert job(docs.limit(0)).count() == 0


@pytest.mark.parametrize("job, kept", [(exact_dedup.drop_copies, 4), (simhash.keep_one_each, 3), (quality_rules.keep_good, 0)])
def test_filters_return_the_same_columns(spark, job, kept):
    docs = spark.createDataFrame(ROWS, DOCS).coalesce(1)
    got = job(docs)
    assert got.columns == docs.columns and got.count() == kept
    assert job(docs.limit(0)).count() == 0


def archive(pages):
    import tempfile

    records = warc.read_archives(warc.write_archives(pages, tempfile.mkdtemp(prefix="ledgerflow-warc-")))
    return records.selectExpr("cast(nullif(substring_index(record_id, ':', -1), '') AS long) AS page_id")


def judge_urls(pages):
    return url_rules.judge_urls(pages, url_rules.rule_table(pages.sparkSession))


@pytest.mark.parametrize("job", [html_text.extract_text, archive, judge_urls])
def test_pages_keep_their_rows(spark, job):
    pages = spark.createDataFrame(SITES, PAGES).coalesce(1)
    ids = lambda df: sorted((r.page_id is not None, r.page_id or 0) for r in df.select("page_id").collect())
    assert ids(job(pages)) == ids(pages)
    assert job(pages.limit(0)).count() == 0


def test_training_without_labels_gives_no_weights(spark):
    assert toxicity.train(spark.createDataFrame([], "doc_id long, text string, label int")) == {}
