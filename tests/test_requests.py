"""Test JSON payload parsing against Python's parser. Malformed payloads are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tablesync.functions import json_fields
from tablesync.operators.requests import parse_requests, profile_payload_schema
from tablesync.schemas import INSERT_REQUESTS, RUN_LOG
from tests.support import at, create_df, request

ID_FIELDS_JSON = (
    '"pipeline_run_id": 1, "pipeline_id": 1, "domain_id": 1, "provider_source_id": 1'
)

DEEPLY_NESTED_JSON = '[{"a": ' * 2500 + '"]}"' + "}]" * 2500
LONG_NAME = "n" * 100_000

# Each case is (fields appended after the four IDs, column to check, expected value or reason).
CASES = [
    ('"adopter_id": 9223372036854775807', "adopter_id", 2**63 - 1),
    ('"adopter_id": -9223372036854775808', "adopter_id", -(2**63)),
    ('"adopter_id": 9223372036854775808', "reason", "unreadable"),
    ('"adopter_id": 1.0', "reason", "unreadable"),
    ('"adopter_id": 1e3', "reason", "unreadable"),
    ('"adopter_id": "1"', "reason", "unreadable"),
    ('"adopter_id": true', "reason", "unreadable"),
    ('"adopter_id": {"a": 1, "a": 2}, "adopter_id": 4', "adopter_id", 4),
    ('"adopter_\\u0069d": 5', "adopter_id", 5),
    ('"Adopter_Id": "ignored", "nested": {"adopter_id": "too"}', "adopter_id", None),
    (f'"deep": {DEEPLY_NESTED_JSON}, "adopter_id": 6', "adopter_id", 6),
    (f'"adopter_id": {DEEPLY_NESTED_JSON}, "adopter_id": 7', "adopter_id", 7),
    (f'"{LONG_NAME}" : {{"{LONG_NAME}": 1}}, "adopter_id": 8', "adopter_id", 8),
    (f'"version_nm": {DEEPLY_NESTED_JSON}', "reason", "unreadable"),
    (f'"broken": {DEEPLY_NESTED_JSON.replace("}]", "]}", 1)}', "reason", "unreadable"),
    (
        f'"pipeline_exception_desc": "[{LONG_NAME}"',
        "pipeline_exception_desc",
        f"[{LONG_NAME}",
    ),
    ('"domain_id": null', "reason", "not_null"),
    ('"version_nm": 1', "reason", "unreadable"),
    ('"version_nm": ["a"]', "reason", "unreadable"),
    ('"version_nm": ""', "version_nm", ""),
    ('"version_nm": "~$1 \\"\\\\"', "version_nm", '~$1 "\\'),
    ('"calendar_fl": "\\ud83d\\uded1"', "calendar_fl", "🛑"),
    ('"calendar_fl": "Y "', "reason", "max_length"),
    ('"x": 0', "last_updated_by", "0"),
    ('"x": 0', "last_update_date", at("10:00")),
    ('"last_updated_by": null', "last_updated_by", None),
    ('"last_update_date": null', "last_update_date", None),
    (
        '"pipeline_end_dt": "2024-03-10 02:30:00.999999999"',
        "pipeline_end_dt",
        datetime(2024, 3, 10, 2, 30, 0, 999999),
    ),
    *(
        (f'"pipeline_end_dt": "{text}"', "reason", "unreadable")
        for text in (
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01T00:00:00",
            "2024-01-01",
            "2024-01-01 00:00:00.",
            "2024-01-01 00:00:00.0123456789",
            "2024-01-01 00:00:00Z",
            "2024-01-01 00:00:00\\n",
        )
    ),
]


def create_requests_df(spark, payloads, get_submitter=str):
    rows = (
        request(request_id, payload, get_submitter(request_id))
        for request_id, payload in enumerate(payloads)
    )
    return create_df(spark, rows, INSERT_REQUESTS)


@pytest.fixture(scope="module")
def parsed(spark):
    requests_df = create_requests_df(
        spark, [f"{{{ID_FIELDS_JSON}, {case[0]}}}" for case in CASES], lambda _: "0"
    )
    return {
        row.request_id: row for row in parse_requests(requests_df, RUN_LOG).collect()
    }


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[case[0][:60] for case in CASES]
)
def test_field_is_parsed_strictly(parsed, number):
    _, column, expected = CASES[number]
    assert parsed[number][column] == expected
    assert column == "reason" or parsed[number].reason is None


def reference_json_types(payload: str) -> dict[str, str]:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        return {}
    type_names = {
        type(None): "null",
        bool: "boolean",
        float: "number",
        str: "string",
        list: "array",
    }
    fields = value if isinstance(value, dict) else {}
    return {
        name: type_names.get(type(field), "object") for name, field in fields.items()
    }


def test_fuzzed_payload_types_match_python_parser(spark):
    valid_json = '{"a": -1.5e3, "b\\"": "x\\\\", "a": [1,{"c":null,"c":2}], "":true, "d":{}, "e":null}'
    rng = random.Random(0)

    def mutate_payload() -> str:
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *"\"\\{}[],:'01-+.eE \t\n\x00/~"])
            text = text[:position] + replacement + text[position + rng.randint(0, 2) :]
        return text

    payloads = [
        *(mutate_payload() for _ in range(4000)),
        *(mutate_payload() + " " * 2000 for _ in range(1000)),
        *(
            mutate_payload().replace("c", "c" * 2000).replace("d", "d" * 2000)
            for _ in range(1000)
        ),
        f'{{"{LONG_NAME}": 1, "name": {DEEPLY_NESTED_JSON}, "{LONG_NAME}": [2], "value": {{"x": {DEEPLY_NESTED_JSON}}}}}',
        *(
            valid_json + suffix
            for suffix in ("", " \n", " x", ",{}", "]}", ',{"end":null}]}', valid_json)
        ),
        *('{"a": NaN}', '{"a": -Infinity}', "null", "", "1", '"{}"', f"[{valid_json}]"),
        "\ufeff" + valid_json,
        '{"huge": %s, "tiny": 1e-999, "vast": 1e999}' % ("9" * 3000),
        '{"long": "%s"}' % ("\\n" * 300_000),
        '{"long and cut off": "%s' % ('\\"' * 300_000),
        *(valid_json[:length] for length in range(len(valid_json))),
    ]
    profile_rows = profile_payload_schema(
        create_requests_df(spark, payloads), RUN_LOG
    ).collect()
    assert {
        (payloads[int(row.submitted_by)], row.field_name, row.json_type)
        for row in profile_rows
    } == {
        (payload, *field)
        for payload in payloads
        for field in reference_json_types(payload).items()
    }


def test_token_value_rejects_unsupported_types(spark):
    with pytest.raises(ValueError, match="binary"):
        json_fields.token_value(col("token"), "binary")
