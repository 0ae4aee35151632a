"""Every query with expected SQL returns exactly the rows DuckDB computes from the same
tables, at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from obsload import jobs
from obsload.sql import available, expected_sql
from tests.conftest import data_dir
from tests.rows import as_multiset, diff, duck_rows, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_sql(spark, name, tables):
    d = data_dir(tables)
    df = getattr(jobs, name)(spark, d)
    cols, expected = duck_rows(expected_sql(name), d)
    assert df.columns == cols
    got = as_multiset(spark_rows(df))
    want = as_multiset(expected)
    assert got == want, diff(got, want)
