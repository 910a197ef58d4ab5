"""Tests that every job returns its documented schema and matches its SQL definition, if any."""

import re
from pathlib import Path

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    write_export,
    run_concurrently,
    get_selected_cases,
    create_skew_test_session,
    fixture_data_dir,
)
from tillhouse.definitions import load_sql_definitions
from tillhouse.jobs import JOBS, STREAMING_JOBS

SQL_DEFINITIONS = load_sql_definitions()
JOB_DOCS = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(
        r"^### (\w+)$.*?^- Returns: `(.+?)`$", JOB_DOCS, re.MULTILINE | re.DOTALL
    )
)

# Streaming jobs are tested separately against the edge-case dataset, in out-of-order batches.
CASES = [
    *((job, "supplied") for job in SQL_DEFINITIONS),
    *((job, "awkward") for job in SQL_DEFINITIONS if job not in STREAMING_JOBS),
    *((job, "empty") for job in JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, tmp_path_factory):
    source_dirs = {
        "supplied": fixture_data_dir("sf0.001"),
        "awkward": awkward,
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }

    def check_case(case):
        job, shop = case
        session = (
            create_skew_test_session(spark) if shop == "awkward" else spark.newSession()
        )
        result = JOBS[job](session, source_dirs[shop])
        assert (
            ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes)
            == DOCUMENTED_COLUMNS[job]
        )
        if job not in SQL_DEFINITIONS:
            return result.count()
        return assert_matches_sql(result, SQL_DEFINITIONS[job], source_dirs[shop])

    return run_concurrently(
        check_case, get_selected_cases(request, test_job_matches_its_definition)
    )


@pytest.mark.parametrize(("job", "shop"), CASES)
def test_job_matches_its_definition(comparisons, job, shop):
    row_count = comparisons[job, shop].result()
    if shop == "empty":
        assert row_count == (5 if job == "database_snapshot" else 0)
    elif shop == "awkward":
        assert row_count > 0


def test_every_definition_belongs_to_a_job():
    assert SQL_DEFINITIONS.keys() <= JOBS.keys() == DOCUMENTED_COLUMNS.keys()


def test_orders_count_once_per_category_when_products_have_many_categories(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    categories_by_product = {
        1: range(40),
        2: range(30, 60),
        3: range(55, 80),
        4: [0, 35],
        5: [90],
        41: range(99),
    }
    pairs = [
        (product, category)
        for product, categories in categories_by_product.items()
        for category in categories
    ]
    tables["categories"] = [(i, f"Category {i}") for i in range(100)]
    tables["category_product"] = [(i, *pair) for i, pair in enumerate(pairs)]
    source = write_export(tmp_path, **tables)
    job = "category_revenue_rollup"
    assert assert_matches_sql(JOBS[job](spark, source), SQL_DEFINITIONS[job], source)
