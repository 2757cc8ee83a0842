"""Every query with reference SQL returns the same rows in Spark as the SQL does in DuckDB, in its order if it has one."""

import re

import pytest

from riskframes.plans import jobs
from riskframes.plans.oracles import ORACLE_SQL
from tests.frames import assert_same_rows, duck, rows


def sorts_its_rows(sql: str) -> bool:
    """Whether the outermost query has an ORDER BY."""
    inner = None
    while inner != sql:
        inner, sql = sql, re.sub(r"\([^()]*\)", "", sql)
    return "ORDER BY" in sql


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    result = getattr(jobs, name)(spark, data_dir)
    columns = result.columns
    actual = rows(result.toPandas(), columns)
    expected = rows(duck(data_dir, ORACLE_SQL[name]), columns)
    assert_same_rows(actual, expected, ordered=sorts_its_rows(ORACLE_SQL[name]))
