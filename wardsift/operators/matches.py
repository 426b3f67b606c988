"""Evaluate multiple named conditions in a single pass."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_by_conditions(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `label_col`."""
    matched_df = df.filter(reduce(operator.or_, conditions.values()))
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return matched_df.withColumn(label_col, F.explode(labels)).dropna(subset=label_col)
