"""Derive metadata records and plain-text conversion records from a crawl's WARC responses.

Runs in a single pass with no shuffle. Python parses the HTTP message; Spark builds the records.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    to_json,
    upper,
    when,
)

from tablesync.llm.batches import batch_udf
from tablesync.llm.warc import (
    HEADERS_SCHEMA,
    header,
    build_record,
    record_id,
    sha1_digest,
)
from tablesync.llm.web_content import Response, read_response

_RESPONSE_SCHEMA = f"""struct<
    problem: string, status: int, headers: {HEADERS_SCHEMA}, media_type: string,
    text: string, title: string, metas: {HEADERS_SCHEMA},
    links: array<struct<tag: string, url: string, text: string>>
>"""
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(records: DataFrame, date: str | None = None) -> DataFrame:
    """Return the records derived from every ``response`` record, as ``headers`` and ``block``.

    Each response produces a ``metadata`` record: JSON with all its WARC and HTTP headers in order,
    its digests, whether its block matches the declared SHA-1 digest, and its title, meta tags and
    links. A response with an HTML or text body also produces a ``conversion`` record with the full
    text in UTF-8, which the metadata record references in ``WARC-Concurrent-To``. Both reference the
    response's id, URI, date and digests in ``WARC-Refers-To`` headers.

    Ids are derived from the response id and ``date`` defaults to the response date, so reruns are
    byte-identical and duplicate responses produce duplicate records. A response without an id gets
    one derived from its content. If its block is null or not HTTP, the metadata reports the problem.
    Records of other types or with null headers are skipped, and other columns are ignored.
    """

    def read_responses(blocks: pa.Array) -> list[Response]:
        return list(map(read_response, blocks.to_pylist()))

    headers = col("headers")
    responses = records.where(lower(header(headers, "WARC-Type")) == "response").select(
        "headers",
        header(headers, "WARC-Record-ID").alias("id"),
        header(headers, "WARC-Target-URI").alias("uri"),
        header(headers, "WARC-Date").alias("date"),
        header(headers, "WARC-Block-Digest").alias("block_digest"),
        header(headers, "WARC-Payload-Digest").alias("payload_digest"),
        sha1_digest(col("block")).alias("actual_digest"),
        batch_udf(records.sparkSession, read_responses, _RESPONSE_SCHEMA)(
            "block"
        ).alias("response"),
    )
    fallback_id = record_id(concat_ws(" ", to_json(headers), "actual_digest"))
    responses = responses.withColumn("id", coalesce("id", fallback_id)).withColumns(
        {
            "metadata_id": record_id(concat("id", lit("#metadata"))),
            "conversion_id": when(
                isnotnull("response.text"), record_id(concat("id", lit("#conversion")))
            ),
            "description": to_json(_build_metadata()).cast("binary"),
        }
    )

    provenance = {
        "WARC-Date": coalesce(lit(date), "date", lit(_UNKNOWN_DATE)),
        "WARC-Target-URI": col("uri"),
        "WARC-Refers-To": col("id"),
        "WARC-Refers-To-Target-URI": col("uri"),
        "WARC-Refers-To-Date": col("date"),
        "WARC-Refers-To-Block-Digest": coalesce("block_digest", "actual_digest"),
        "WARC-Refers-To-Payload-Digest": col("payload_digest"),
    }
    conversion_headers = {"Content-Type": lit("text/plain; charset=utf-8")}
    metadata_headers = {
        "WARC-Concurrent-To": col("conversion_id"),
        "Content-Type": lit("application/json"),
    }
    metadata_json = col("description")
    text = col("response.text").cast("binary")
    metadata = build_record(
        "metadata", col("metadata_id"), provenance | metadata_headers, metadata_json
    )
    conversion = build_record(
        "conversion", col("conversion_id"), provenance | conversion_headers, text
    )
    return responses.select(inline(array(metadata, conversion))).where(
        isnotnull("block")
    )


def _build_metadata() -> Column:
    response = col("response")
    declared_digest = upper("block_digest")
    digest_matches = when(
        declared_digest.rlike("^SHA1:[A-Z2-7]{32}$"),
        declared_digest == upper("actual_digest"),
    )

    def select_fields(*names: str) -> Column:
        return struct(*(response[name].alias(name) for name in names))

    return struct(
        struct(
            "headers", "block_digest", "payload_digest", digest_matches.alias("intact")
        ).alias("warc"),
        select_fields("status", "headers", "media_type", "problem").alias("http"),
        when(
            response.links.isNotNull(), select_fields("title", "metas", "links")
        ).alias("html"),
    )
