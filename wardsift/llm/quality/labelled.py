"""Supervised quality filter for a partially labelled corpus with source and language columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.llm.quality.classifier import fit_classifiers
from wardsift.llm.quality.sites import classify_documents


def train_and_classify(
    documents: DataFrame, labels: DataFrame, examples: DataFrame | None = None
) -> DataFrame:
    """Train classifiers on `labels` (`doc_id`, `quality`, `toxic`) and classify all documents.

    The labels refer to rows of `examples`, which defaults to `documents`. They are used only for
    training; a labelled document is classified like any other. A document is kept if it is likely
    to meet both the `quality` and `harmless` criteria. `source` is used as the host and `lang` as
    the path within that host. See `fit_classifiers` and `classify_documents` for edge cases.
    """
    criteria = {"quality": F.col("quality") == 1, "harmless": F.col("toxic") == 0}
    classifiers = fit_classifiers(
        documents if examples is None else examples, labels, criteria
    )
    return classify_documents(
        documents, classifiers, host=F.col("source"), path=F.col("lang")
    )
