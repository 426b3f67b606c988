"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import random
from itertools import pairwise

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text
from tests.support import rows_of
from wardsift.llm.tokens.encoding import TOKEN_ID_DTYPE
from wardsift.model.declarations import BIGINT, INT, TEXT, columns
from wardsift.runtime.local import create_local_dataframe

JUNK, COPY, QUOTING, ORIGINAL, REFLOWED, LEAKING = range(200, 206)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")

    def generate_article():
        return "\n".join(generate_text(rng, rng.randint(2, 90)) for _ in range(4))

    def generate_spam():
        return generate_article().upper().replace(" ", "!!! ")

    rows = [
        (doc_id, generate_spam() if doc_id % 4 == 1 else generate_article())
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 != 1), 0) for doc_id in range(100)]
    benchmark_text = generate_text(rng, 20)
    long_line = generate_text(rng, 300)
    rows += [
        (JUNK, generate_spam()),
        (COPY, rows[0][1]),
        (QUOTING, f"{generate_text(rng, 20)}\n{rows[2][1]}"),
    ]
    rows += [(ORIGINAL, long_line), (REFLOWED, long_line.replace(" ", "\n", 1))]
    rows += [
        (LEAKING, f"{generate_article()} {benchmark_text}"),
        *make_edge_case_rows(long_words=400),
    ]
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": create_local_dataframe(
            spark, labels, columns(doc_id=BIGINT, quality=INT, toxic=INT)
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, benchmark_text)], columns(item_id=BIGINT, text=TEXT)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus, tmp_path, plain_ids):
    results = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, results[-1], corpus).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    assert all(result.dtypes == results[0].dtypes for result in results)

    stage_texts = [dict(rows_of(result, "doc_id", "text")) for result in results]
    assert [
        before.keys() - after.keys() for before, after in pairwise(stage_texts)
    ] == [
        {None, -(2**63), -4, -3, JUNK, *range(1, 120, 4)},
        {COPY},
        {REFLOWED},
        {LEAKING},
    ]
    modified_texts = {
        doc_id: text
        for doc_id, text in stage_texts[-1].items()
        if text != stage_texts[0][doc_id]
    }
    assert modified_texts == {QUOTING: stage_texts[0][QUOTING].partition("\n")[0]}
    assert results[-1].filter("n_chars = length(text)").count() == len(stage_texts[-1])

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE)
        )
    assert token_ids_by_doc == {
        doc_id: plain_ids(text) for doc_id, text in stage_texts[-1].items()
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, corpus, stage):
    assert stage(spark, make_documents_df(spark, []), corpus).collect() == []
