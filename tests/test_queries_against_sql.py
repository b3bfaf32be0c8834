import pytest

from callaudit.queries import sql
from callaudit.queries.catalog import all_queries
from tests.helpers import assert_same_rows

TABLES = "built-1,sf0.01"


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, snapshot, name):
    assert_same_rows(
        all_queries()[name](spark, snapshot.folder), snapshot.sql(sql.load_sql(name))
    )
