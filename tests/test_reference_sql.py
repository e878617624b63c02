"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import pytest
from compare import bag, diff, duckdb_rows
from conftest import data_dir

from shelfwise import jobs
from shelfwise.operators.options import first_rows_by_content
from shelfwise.reference_sql import reference_sql
from shelfwise.tables import load

CASES = sorted(n for n in reference_sql() if hasattr(jobs, n))


def test_every_sql_file_has_a_query():
    assert set(reference_sql()) - set(CASES) == {"option_sheet_stream_dedupe"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, name, tables):
    base = data_dir(tables)
    df = getattr(jobs, name)(spark, base)
    cols, expected = duckdb_rows(base, reference_sql()[name])
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    assert bag(got) == bag(expected), diff(got, expected)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_first_rows_by_content(spark, tables):
    base = data_dir(tables)
    got = [tuple(r) for r in first_rows_by_content(load(spark, base, "option_sheet")).collect()]
    _cols, expected = duckdb_rows(base, reference_sql()["option_sheet_stream_dedupe"])
    assert bag(got) == bag(expected), diff(got, expected)
