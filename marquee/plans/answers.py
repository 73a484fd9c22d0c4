"""Writing the answers of a request log: matching rows as JSON and rejected requests apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.audit import quarantine_listing_rows
from marquee.operators.search import matching_rows, validate_requests
from marquee.sources.jsonl import json_export


def quarantine_requests(requests: DataFrame) -> DataFrame:
    """Rejected requests with status 400 and the reason."""
    checked = validate_requests(requests).where(~F.col("valid"))
    return checked.select("request_id", "route", F.lit(400).alias("status"), "reason")


def export_answers(requests: DataFrame, catalog: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write each valid request's matching catalog rows as JSON lines and rejected requests apart.

    ``out_dir/matches`` holds one JSON object per (request, matching row),
    NULL fields included; ``out_dir/rejected`` holds the rejected requests.
    """
    json_export(matching_rows(requests, catalog), f"{out_dir}/matches", mode)
    json_export(quarantine_requests(requests), f"{out_dir}/rejected", mode)


def write_quarantine(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the listing records that cleaning drops, with the reason, apart from the catalog."""
    quarantine_listing_rows(rows).write.mode(mode).parquet(path)
