"""Tests for the quality classifier and its score smoothing by host and path."""

import pytest
from pyspark.sql.functions import col

from starloom.llm.quality import score_quality, extract_host_and_path
from starloom.llm.queries import document_quality
from starloom.sources.literals import create_arrow_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_labels_df,
    generate_text,
)


def scores_by_site(spark, label_counts: dict[str, tuple[int, int]]) -> dict:
    """Score one unlabelled page per site, given its (good, bad) label counts. All pages have the same text."""
    pages = [
        (site, label)
        for site, (n_good, n_bad) in label_counts.items()
        for label in [None] + [1] * n_good + [0] * n_bad
    ]
    rows = [
        (doc_id, f"https://{site}/{doc_id}", generate_text(1, 30))
        for doc_id, (site, _) in enumerate(pages)
    ]
    docs = create_arrow_dataframe(spark, rows, "doc_id long, url string, text string")
    labels_df = make_labels_df(
        spark, {doc_id: label for doc_id, (_, label) in enumerate(pages)}
    )
    scores = collect_by_doc_id(
        score_quality(docs, labels_df, *extract_host_and_path(col("url")))
    )
    return {
        site: scores[doc_id]
        for doc_id, (site, label) in enumerate(pages)
        if label is None
    }


def test_sparse_paths_shrink_toward_host_and_sparse_hosts_toward_corpus(spark):
    label_counts = {
        f"good{host}.example/{path}": (45, 5) for host in range(4) for path in "abc"
    }
    label_counts |= {
        f"bad{host}.example/{path}": (5, 45) for host in range(4) for path in "abc"
    }
    label_counts |= {
        "good0.example/spam": (2, 78),
        "good1.example/new": (0, 0),
        "bad1.example/new": (0, 0),
    }
    scores = scores_by_site(
        spark, label_counts | {"once.example/a": (1, 0), "new.example/a": (0, 0)}
    )
    expected_order = [
        "good0.example/spam",
        "bad1.example/new",
        "new.example/a",
        "once.example/a",
        "good2.example/a",
    ]
    assert sorted(expected_order, key=lambda site: scores[site].score) == expected_order
    assert (
        scores["good1.example/new"].score > 0.75
        and scores["once.example/a"].score < 0.87
    )
    assert (
        scores["good0.example/spam"].path_quality
        < 0.1
        < 0.6
        < scores["good0.example/spam"].host_quality
    )
    assert scores["new.example/a"].score == pytest.approx(
        scores["new.example/a"].text_score
    )


def test_sampling_noise_between_sites_does_not_affect_scores(spark):
    label_counts = {
        f"site{host}.example/{path}": (8 + (host + path) % 2, 3)
        for host in range(6)
        for path in range(3)
    }
    assert all(
        row.score == pytest.approx(row.text_score, abs=1e-4)
        for row in scores_by_site(spark, label_counts).values()
    )


def test_extracts_host_and_path_from_urls(spark):
    urls = ["https://WWW.A.example/en/1?x=/y/", "http://b.example/1", "no url"]
    urls_df = create_arrow_dataframe(spark, zip(urls), "url string")
    assert collect_sorted_rows(urls_df.select(*extract_host_and_path(col("url")))) == [
        (None, None),
        ("a.example", "en"),
        ("b.example", None),
    ]


def test_handles_edge_case_rows(spark, odd_docs, as_if_large):
    labels_df = make_labels_df(
        spark, {-7: 1, 5: 1, 6: 0, 8: 0, 0: 0, 3: None, None: 1, 99: 1}
    )
    scores = collect_by_doc_id(
        score_quality(odd_docs, labels_df.union(labels_df), col("source"), col("lang"))
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    assert (
        scores[4].text_score
        == scores[-7].text_score
        > 0.5
        > scores[1].text_score
        == scores[0].text_score
    )


def test_handles_empty_labels_and_documents(spark, odd_docs, no_docs):
    args = make_labels_df(spark, {}), col("source"), col("lang")
    assert all(
        row.score == pytest.approx(0.5)
        for row in score_quality(odd_docs, *args).collect()
    )
    assert score_quality(no_docs, *args).collect() == []


def test_query_accuracy_on_held_out_documents(spark, data_dirs):
    labels_df = spark.read.parquet(f"{data_dirs['large']}/labels.parquet")
    rows = (
        document_quality(spark, data_dirs["large"])
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.keep == row.quality for row in rows) > 0.98 * len(rows)
