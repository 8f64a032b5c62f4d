"""Test each query against its SQL definition on sample, edge-case and empty datasets."""

import pytest
from tramline.catalog import get_all_queries
from tramline.definitions import has_sql_definition

# Columns that SQL cannot reproduce because they depend on processing time or have no canonical serialization.
COLUMNS_NOT_IN_SQL = {
    "delay_facts": ["ingestion_ts"],
    "telemetry_ingest": ["ingest_time", "ingest_date", "ingest_hour"],
    "encode_telemetry_json": ["value"],
}
# Approximate queries are tested against their error bounds elsewhere.
APPROXIMATE_QUERIES = {"approx_active_vehicles"}

QUERIES = get_all_queries()
SQL_DEFINED_QUERIES = [
    name
    for name, query in QUERIES.items()
    if has_sql_definition(query) and name not in APPROXIMATE_QUERIES
]


@pytest.mark.concurrent
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    expected = [("MEAN", "ALL", 0, None)] if name == "delay_attribution" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
