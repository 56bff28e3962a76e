"""Tests for schema enforcement, column defaults and CSV round trips."""

import random
from collections import Counter
from contextlib import nullcontext
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tablesync import Field, Generated, SchemaMismatch, TableSpec
from tablesync.functions.wallclock import ntz_literal
from tablesync.schemas import RUN_LOG, SYNC_CONTROL
from tablesync.sources.csv_files import read_csv, write_csv
from tablesync.sources.typed import apply_defaults, conform_to_schema
from tests.support import at, collect_row_counts, create_df, run

NOTES_SPEC = TableSpec(
    "notes", (Field("id", "bigint"), Field("text", "string")), keys=("id",)
)


def test_columns_are_matched_by_name_and_cast(spark):
    source_df = spark.sql("SELECT 'a' AS TEXT, true AS extra, 7 AS Id")
    assert conform_to_schema(source_df, NOTES_SPEC).first().asDict() == {
        "id": 7,
        "text": "a",
    }
    with pytest.raises(SchemaMismatch, match="text"):
        conform_to_schema(source_df.drop("text"), NOTES_SPEC)


@pytest.mark.parametrize(
    ("stored", "declared", "is_lossless"),
    [
        ("bigint", "decimal(19,0)", True),
        ("decimal(18,0)", "bigint", True),
        ("float", "double", True),
        ("bigint", "decimal(18,0)", False),
        ("decimal(19,0)", "bigint", False),
        ("decimal(5,1)", "decimal(38,0)", False),
        ("bigint", "double", False),
        ("bigint", "int", False),
        ("string", "bigint", False),
        ("timestamp", "timestamp_ntz", False),
    ],
)
def test_only_lossless_widening_is_accepted(spark, stored, declared, is_lossless):
    spec = TableSpec("t", (Field("id", declared),), ("id",))
    with (
        nullcontext()
        if is_lossless
        else pytest.raises(SchemaMismatch, match="declared types")
    ):
        conform_to_schema(spark.sql(f"SELECT CAST(NULL AS {stored}) AS id"), spec)


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    partial_df = spark.sql(
        "SELECT 1 AS sync_run_id, 't' AS table_name, NULL AS rows_updated"
    )
    filled_df = apply_defaults(partial_df, SYNC_CONTROL, now=ntz_literal(at("10:00")))
    assert filled_df.first() == (
        1,
        "t",
        at("10:00"),
        None,
        None,
        None,
        0,
        None,
        0,
        "RUNNING",
        None,
    )


def test_generated_defaults_come_from_the_session(spark):
    row = apply_defaults(spark.sql("SELECT 1 AS pipeline_run_id"), RUN_LOG).first()
    assert row.last_updated_by == spark.sql("SELECT current_user()").first()[0]
    assert row.last_update_date is not None


def test_spec_is_parsed_from_dict_and_validated():
    spec_dict = {
        "name": "t",
        "fields": [
            {"name": "id", "type": "bigint", "required": True},
            {"name": "at", "type": "timestamp_ntz", "generated": "current_time"},
        ],
        "keys": ["id"],
        "stamp": "at",
    }
    assert TableSpec.from_dict(spec_dict).field("at").default is Generated.CURRENT_TIME
    for invalid_override in ({"keys": []}, {"keys": ["other"]}, {"stamp": "id"}):
        with pytest.raises(ValueError):
            TableSpec.from_dict(spec_dict | invalid_override)


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    # Generate random strings from characters that commonly break CSV parsers.
    rng = random.Random(0)
    alphabet = [
        '"',
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "\x00",
        "#",
        "a",
        "🛑",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(3000)]
    texts += [None, "", "NULL", "null", '""', "\\N", "x" * 200_000]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime.max,
    ]
    rows = [
        run(rng.choice([None, 0, -(2**63)]), text, timezone_offset=rng.choice(texts))
        | {"pipeline_end_dt": rng.choice(timestamps)}
        for text in texts
    ]
    original_df = create_df(spark, rows)
    for name, column_order in (
        ("forward", RUN_LOG.columns),
        ("backward", RUN_LOG.columns[::-1]),
    ):
        uppercase_df = original_df.select(
            *(col(column).alias(column.upper()) for column in column_order)
        )
        write_csv(uppercase_df, str(tmp_path / name), rows_per_file=1000)
        assert collect_row_counts(
            read_csv(spark, str(tmp_path / name), RUN_LOG)
        ) == collect_row_counts(original_df)


def test_reads_csv_with_crlf_line_endings_and_extra_columns(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b"Extra,TEXT,id\r\nx,a,1\r\ny,,2\r\n")
    assert collect_row_counts(
        read_csv(spark, str(tmp_path), NOTES_SPEC, "\r\n")
    ) == Counter([(1, "a"), (2, None)])


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (["id\n1\n"], "lacks declared columns"),
        (["id,text\nseven,a\n"], "FAILED_READ_FILE"),
        (["id,text\n1,2\n", "text,id\n3,4\n"], "FAILED_READ_FILE"),
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, files, complaint):
    for index, content in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), NOTES_SPEC).collect()
