"""Check that every job with a DuckDB reference query returns the same rows as that query."""

import importlib
import pkgutil

import pytest

import riskloom
from riskloom.catalog import JOBS
from tests.comparison import (
    assert_matches_sql,
    assert_scalable_plan,
    checking_stored_plans,
)
from tests.odd_rows import make_edge_case_rows
from tests.tables import ALL_SCHEMAS, read_table_rows, write_tables

SQL_STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(riskloom.__path__, "riskloom.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}


@pytest.fixture(scope="module")
def odd_dir(spark, tiny_dir, tmp_path_factory):
    tables = {
        name: [*rows, *read_table_rows(tiny_dir, name)]
        for name, rows in make_edge_case_rows().items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="module")
def empty_dir(spark, tiny_dir, tmp_path_factory):
    tables = {
        **dict.fromkeys(ALL_SCHEMAS, []),
        "model_versions": read_table_rows(tiny_dir, "model_versions"),
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_sql_on_edge_case_rows(spark, odd_dir, job):
    with checking_stored_plans():
        result = JOBS[job](spark, odd_dir)
    assert_matches_sql(result, odd_dir, SQL_STATEMENTS[job])
    assert_scalable_plan(result)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(JOBS[job](spark, empty_dir), empty_dir, SQL_STATEMENTS[job])
