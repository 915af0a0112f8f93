"""Check every query that has a SQL equivalent against DuckDB's result for that SQL."""

import pytest

from marketlens.plans.catalog import equivalent_sql, named_queries
from tests.comparing import assert_same_table, run_sql


@pytest.mark.parametrize("name", equivalent_sql())
def test_query_matches_equivalent_sql(spark, odd_data, name):
    expected = run_sql(equivalent_sql()[name], odd_data)
    assert expected.num_rows > 0
    assert_same_table(named_queries()[name](spark, odd_data), expected)
