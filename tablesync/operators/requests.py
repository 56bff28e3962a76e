"""Parse the JSON payloads of raw insert requests into typed rows and validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exists, inline, isnull, when

from tablesync.functions import json_fields
from tablesync.functions.rows import first_matching_label
from tablesync.operators.constraints import get_first_violated_rule
from tablesync.operators.skew import lookup
from tablesync.schemas import INSERT_REQUESTS
from tablesync.sources.typed import get_default_value
from tablesync.spec import Field, TableSpec

UNREADABLE = "unreadable"
KEY_EXISTS = "key_exists"
KEY_REPEATED = "key_repeated"

REJECTION_COLUMNS = ("request_id", "submitted_by", "reason", "payload")


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    return requests_df.select(*INSERT_REQUESTS.columns).distinct()


def parse_requests(requests_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse each request into the table's columns, with a ``reason`` if it fails row-level checks.

    A payload is readable if it is a single JSON object whose declared fields are null or correctly
    typed. Missing fields get their default, using the submitter as the current user and the
    receipt time as the current time; explicit nulls stay null.
    """
    tokens = {
        name: json_fields.get_token(col("_tokens"), name) for name in spec.columns
    }

    def parse_field(field: Field) -> Column:
        token = tokens[field.name]
        parsed_value = json_fields.token_value(token, field.type)
        if field.default is None:
            return parsed_value
        default = get_default_value(field, col("received_at"), col("submitted_by"))
        return when(token.isNull(), default).otherwise(parsed_value)

    cast_failures = (
        isnull(name) & (token != json_fields.NULL_TOKEN)
        for name, token in tokens.items()
    )
    # Codegen would put chained ORs in the same method as the values, making it too large to JIT.
    has_type_mismatch = exists(array(*cast_failures), lambda failed: failed)
    reason = when(isnull("_tokens") | has_type_mismatch, UNREADABLE).otherwise(
        get_first_violated_rule(spec)
    )
    return (
        _deduplicate_requests(requests_df)
        .withColumn(
            "_tokens", json_fields.extract_named_tokens(col("payload"), spec.columns)
        )
        .withColumns({field.name: parse_field(field) for field in spec.fields})
        .withColumn("reason", reason)
        .select(*REJECTION_COLUMNS, *spec.columns)
    )


def get_invalid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the rejection details reported to submitters for requests that have a ``reason``."""
    return parsed_df.where("reason IS NOT NULL").select(*REJECTION_COLUMNS)


def rejected_requests(
    parsed_df: DataFrame, existing_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return invalid requests and those whose key conflicts with a row or an earlier valid request.

    ``parsed_df`` is read several times, so it should be materialized ``parse_requests`` output.
    """
    valid_df = parsed_df.where("reason IS NULL")
    earliest_df = valid_df.groupBy(*spec.keys).agg(F.min("request_id").alias("_winner"))
    accepted_df = earliest_df.join(
        existing_df.select(*spec.keys), list(spec.keys), "left_anti"
    )
    conflict_conditions = {
        KEY_EXISTS: isnull("_winner"),
        KEY_REPEATED: col("request_id") > col("_winner"),
    }
    checked_df = lookup(valid_df, accepted_df, spec.keys).withColumn(
        "reason", first_matching_label(conflict_conditions)
    )
    return get_invalid_requests(parsed_df).union(get_invalid_requests(checked_df))


def profile_payload_schema(requests_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Profile top-level fields by account and JSON type, with counts and first/last seen times."""
    return (
        _deduplicate_requests(requests_df)
        .select(
            "submitted_by",
            "received_at",
            inline(json_fields.extract_all_tokens(col("payload"))),
        )
        .groupBy(
            "submitted_by",
            col("name").alias("field_name"),
            json_fields.token_type(col("token")).alias("json_type"),
            col("name").isin(spec.columns).alias("declared"),
        )
        .agg(
            count("*").alias("n_requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
