"""Writing answers: every request's matching rows, rejected requests and quarantined records apart."""

from __future__ import annotations

import pytest

from marquee.operators.search import matching_rows
from marquee.plans import expected_sql
from marquee.plans.answers import export_answers, write_quarantine
from marquee.schema import STORED_SCHEMA
from tests.compare import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matching_rows_equal_brute_force(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    requests = spark.read.parquet(f"{tables}/search_requests.parquet")
    catalog = spark.read.parquet(f"{tables}/stored_catalog.parquet")
    assert_same_rows(matching_rows(requests, catalog), tables, expected_sql.MATCHING_ROWS_SQL)


def test_export_writes_matches_and_rejections(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    requests = spark.read.parquet(f"{tables}/search_requests.parquet")
    catalog = spark.read.parquet(f"{tables}/stored_catalog.parquet")
    export_answers(requests, catalog, f"{scratch}/answers")
    schema = "request_id BIGINT, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
    written = spark.read.schema(schema).json(f"{scratch}/answers/matches")
    assert written.count() == matching_rows(requests, catalog).count()
    raw = spark.read.text(f"{scratch}/answers/matches").first().value
    assert '"gross":' in raw and '"genre":' in raw
    rejected = spark.read.json(f"{scratch}/answers/rejected")
    assert {r.status for r in rejected.select("status").distinct().collect()} <= {400}


def test_quarantine_written_apart(spark, data_dir, scratch):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/listing_rows.parquet")
    write_quarantine(rows, f"{scratch}/quarantine")
    back = spark.read.parquet(f"{scratch}/quarantine")
    assert back.columns == ["drop_id", "row_no", "movies", "reason"]
    assert {r.reason for r in back.select("reason").distinct().collect()} <= {"header", "bad_id"}
