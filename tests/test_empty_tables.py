import pytest

from tests.support import write_tables
from tidemill.cli import find_queries
from tidemill.sources.tables import SCHEMAS

# Reports with a fixed row count regardless of input. All other queries return no rows for empty tables.
FIXED_ROW_COUNTS = {
    "clustering_comparison": 4,
    "feature_importance": 5,
    "numeric_describe": 16,
    "numeric_describe_approx": 16,
    "order_etl": 7,
    "order_quality_report": 26,
    "sentiment_scoring_stream": 4,
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.mark.parametrize("name", sorted(find_queries()))
def test_query_on_empty_tables(spark, empty, name):
    assert len(find_queries()[name](spark, empty).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
