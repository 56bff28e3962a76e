"""Streaming validation of insert requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablesync.jobs.arranging import compact
from tablesync.jobs.editing import append_missing_rows
from tablesync.operators.requests import get_invalid_requests, parse_requests
from tablesync.sources.scratch import Scratch
from tablesync.sources.table import Table
from tablesync.spec import TableSpec
from tablesync.streaming.sinks import MicroBatch, StreamOptions, for_each_batch


def stage_requests(
    requests: DataFrame,
    staging: Table,
    quarantine: Table,
    spec: TableSpec,
    options: StreamOptions,
) -> StreamingQuery:
    """Append valid requests to ``staging`` as typed rows and invalid ones to ``quarantine``.

    Both tables are deduplicated on ``request_id``, so redeliveries and restarts are safe.
    """

    def route_requests(batch: MicroBatch) -> None:
        with Scratch(staging.spark) as scratch:
            parsed_df = scratch.keep(parse_requests(batch.rows, spec))
            valid_df = parsed_df.where("reason IS NULL").select(
                "request_id", *spec.columns
            )
            for table, df in (
                (staging, valid_df),
                (quarantine, get_invalid_requests(parsed_df)),
            ):
                append_missing_rows(table, df, ["request_id"])
                compact(table, ["request_id"])

    return for_each_batch(requests, route_requests, options)
