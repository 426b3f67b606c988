"""Tests for document classifier accuracy on held-out labels and the effect of site priors."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents_df, normalize_rows, make_edge_case_rows
from tests.support import rows_of
from wardsift.llm.corpus import read_documents, read_table
from wardsift.llm.quality.classifier import Classifier, TermStats, fit_classifiers
from wardsift.llm.quality.features import SHAPE_FEATURES
from wardsift.llm.quality.labelled import train_and_classify
from wardsift.llm.quality.sites import (
    extract_host,
    classify_documents,
    extract_path_prefix,
)
from wardsift.model.declarations import BIGINT, INT, TEXT, columns
from wardsift.runtime.local import create_local_dataframe

LABELS = columns(doc_id=BIGINT, quality=INT, toxic=INT)
GOOD, DOUBTFUL, BAD = "aaaa", "aaAA", "AAAA"


def make_uppercase_classifier():
    """Build a classifier that scores GOOD as 6, DOUBTFUL as 0 and BAD as -6."""
    term_stats = TermStats({}, rejected_share=0.5)
    shape_weights = [-12.0 * (name == "upper_case_share") for name in SHAPE_FEATURES]
    return {
        "good": Classifier(
            term_stats, np.array(shape_weights + term_stats.strongest(set())), bias=6.0
        )
    }


def classify_pages(spark, pages):
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    documents_df = create_local_dataframe(
        spark, rows, columns(doc_id=BIGINT, url=TEXT, text=TEXT)
    )
    url = F.col("url")
    classified_df = classify_documents(
        documents_df,
        make_uppercase_classifier(),
        extract_host(url),
        extract_path_prefix(url),
    )
    return classified_df.orderBy("doc_id").collect()


def test_classifies_held_out_documents_accurately(spark, sample_tables):
    folder = str(sample_tables / "sf0.1")
    labels_df = read_table(spark, folder, "labels")
    is_held_out = F.abs(F.hash("doc_id") % 4) == 0
    classified_df = train_and_classify(
        read_documents(spark, folder), labels_df.filter(~is_held_out)
    )
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    held_out_df = classified_df.join(labels_df.filter(is_held_out), "doc_id")
    keep_rates = dict(
        rows_of(held_out_df.groupBy(category).agg(F.avg(F.col("kept").cast("int"))))
    )
    assert (
        keep_rates["clean"] > 0.99
        and keep_rates["junk"] < 0.02
        and keep_rates["toxic"] < 0.1
    ), keep_rates


def test_site_prior_decides_borderline_pages_with_shrinkage_for_sparse_sites(
    spark, as_if_large
):
    good_ratios = {
        "fine.test/news": 0.95,
        "fine.test/forum": 0.1,
        "fine.test/docs": 0.95,
    }
    good_ratios |= {"fine.test/help": 0.95, "spam.test/a": 0.05, "spam.test/b": 0.05}
    pages = [
        (f"https://www.{site}/{i}", GOOD if i < 100 * ratio else BAD)
        for site, ratio in good_ratios.items()
        for i in range(100)
    ]
    pages.append(("https://tiny.test/a/1", BAD))
    sites = [
        "fine.test/news",
        "fine.test/new",
        "new.test/a",
        "tiny.test/a",
        "fine.test/forum",
    ]
    probe_pages = [
        (f"http://{site}/probe", DOUBTFUL) for site in [*sites, "spam.test/a"]
    ]
    *borderline_pages, good_page = classify_pages(
        spark, [*pages, *probe_pages, ("http://spam.test/a/", GOOD)]
    )[-7:]

    priors = [page.good_prior for page in borderline_pages]
    assert priors == sorted(priors, reverse=True)
    assert (
        priors[0] > 0.9
        and priors[2] == pytest.approx(0.51, abs=0.02)
        and priors[3] > 0.2
    )
    assert [page.kept for page in borderline_pages] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert good_page.kept, "strong evidence outweighs a bad site"


def test_site_priors_ignore_sampling_noise(spark):
    rng = random.Random(1)
    urls = [f"https://site{i % 40}.test/{i % 3}/page" for i in range(2000)]
    results = classify_pages(
        spark, [(url, GOOD if rng.random() < 0.7 else BAD) for url in urls]
    )
    assert [page.good_prior for page in results] == pytest.approx(
        [0.7] * len(urls), abs=0.07
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(-1, 1, 0), (-1, 1, None), (None, 0, 1), (77, 0, 1), (-2, None, None)]],
)
def test_keeps_all_non_blank_documents_without_negative_examples(spark, labels):
    classified_df = train_and_classify(
        make_documents_df(spark, make_edge_case_rows()),
        create_local_dataframe(spark, labels, LABELS),
    )
    expected = [
        (doc_id, bool(text.strip()))
        for doc_id, text in normalize_rows(make_edge_case_rows())
    ]
    assert rows_of(classified_df, "doc_id", "kept") == expected


def test_empty_input_returns_no_rows(spark):
    labels_df = create_local_dataframe(spark, [(1, 0, 1)], LABELS)
    assert train_and_classify(make_documents_df(spark, []), labels_df).collect() == []


def test_training_set_is_capped_at_max_labelled(spark):
    documents_df = make_documents_df(spark, [(doc_id, BAD) for doc_id in range(50)])
    labels_df = create_local_dataframe(
        spark, [(doc_id, 0, 0) for doc_id in range(500)], LABELS
    )
    classifiers = fit_classifiers(
        documents_df, labels_df, {"good": F.col("quality") == 1}, max_labelled=8
    )
    assert classifiers["good"].cues.rejected_share == 8.5 / 10
