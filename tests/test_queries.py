"""Tests that every query with reference SQL returns exactly the reference result."""

import importlib
import inspect
import pkgutil
import re

import pytest

from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_matches_sql,
    plan_of,
    settings,
    get_sql_path,
)
from wardsift import plans, streaming


def _queries_with_sql() -> list:
    module_names = [
        module.name
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name.endswith(".queries")
    ]
    return [
        pytest.param(query, id=name)
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and get_sql_path(query).exists()
    ]


@pytest.mark.parametrize("query", _queries_with_sql())
def test_result_matches_sql_on_sample_tables(spark, sample_tables, query):
    data_dir = sample_tables / "sf0.01"
    assert_matches_sql(query(spark, str(data_dir)), query, data_dir)


@pytest.mark.parametrize("query", _queries_with_sql())
def test_result_and_plan_on_edge_cases_with_large_table_settings(
    spark, awkward_tables, query
):
    with settings(spark, LARGE_TABLE_SETTINGS):
        result_df = query(spark, str(awkward_tables))
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|InPandas", plan_of(result_df)
        )
        assert_matches_sql(result_df, query, awkward_tables)
