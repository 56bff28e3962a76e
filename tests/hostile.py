"""Small synthetic edge-case datasets for all tables, constrained only by their keys.

Values are sampled from small pools to produce many ties, duplicates, nulls and boundary cases.
The data is also skewed: one run and one table account for about a third of all rows.
"""

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from tablesync import schemas
from tablesync.spec import Field, TableSpec
from tests.support import write_parquet

_STEPS_WITH_WORKER = replace(
    schemas.RUN_STEPS, fields=(*schemas.RUN_STEPS.fields, Field("worker_nm", "string"))
)

# Period boundaries used by the plans, a leap day, and an hour in New York's DST gap.
_BASE_TIMESTAMPS = [
    datetime(2024, 2, 12),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 10, 8),
    datetime(2024, 3, 17),
    datetime(2024, 3, 17, 23),
    datetime(2024, 3, 18),
]
_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, -1e-6, 1e-6, 0.9, 1.1, 60, 90, 150, 1800, 3600)
]
_EXTREME_TIMES = [
    datetime.min,
    datetime(1899, 12, 31, 23, 59, 59, 500000),
    datetime(1900, 1, 1),
]
_TEXTS = [
    None,
    None,
    "",
    "a",
    "A",
    "a ",
    "NULL",
    "é",
    "e\u0301",
    "\uffff",
    "🛑",
    'x,"y"\\\r\nz',
]
_ERRORS = [None, "", " Lock\t 12 on 'T1' won't É", "lock 7 on 'x\ny' go", "a\rb", "''"]
_STATUSES = ["SUCCESS"] * 8 + ["FAILED"] * 4 + ["RUNNING", "success", None]
_TABLES = ["run_log"] * 4 + ["run_steps", "RUN_LOG", "run_log ", "", "idle", "idle"]
_TASKS = [
    ("run_log", 1, "started", "a"),
    ("run_steps", 20, "suspended", None),
    ("RUN_LOG", 0, "started", ""),
    ("idle", 2**31 - 1, "Started", None),
    ("never ran", None, "started", None),
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, probability: float = 0.9):
        return value if self.random.random() < probability else None

    def time(self, base_times=tuple(_BASE_TIMESTAMPS)) -> datetime:
        return self.pick(base_times) + self.pick(_OFFSETS)

    def stamp(self, base_times=tuple(_BASE_TIMESTAMPS)) -> datetime | None:
        return self.maybe(
            self.maybe(self.time(base_times), 0.95) or self.pick(_EXTREME_TIMES)
        )

    def counters(self) -> dict:
        return {name: self.pick([None, -1, 0, 0, 1, 1, 2]) for name in schemas.COUNTERS}

    def key(self) -> int:
        return self.pick(
            [7, self.random.randint(-5, 160), self.random.randint(-5, 160)]
        )

    def job(self) -> str:
        return f"job {self.random.randint(0, 60)}"

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def run(self, key: int | None) -> dict:
        row = {field.name: self.pick(_TEXTS) for field in schemas.RUN_LOG.fields}
        return row | {
            "pipeline_run_id": key,
            "pipeline_id": self.pick([1, 1, 2, 3]),
            "domain_id": self.pick([1, 2]),
            "provider_source_id": self.pick([1, 2]),
            "adopter_id": self.pick([None, 0, 2**63 - 1]),
            "calendar_fl": self.pick([None, "", "Y", "🛑"] * 4 + ["Y "]),
            "pipeline_start_dt": self.stamp(),
            "pipeline_end_dt": self.stamp(),
            "last_update_date": self.stamp(),
            "orchestration_pipeline_nm": self.maybe(self.job()),
            "parent_orchestration_pipeline_nm": self.maybe(self.job(), 0.6),
            "orchestration_pipeline_run_cd": self.maybe(
                f"c{self.random.randint(0, 90)}"
            ),
            "parent_orchestration_pipeline_run_cd": self.maybe(
                f"c{self.key() % 90}", 0.95
            ),
        }

    def edited(self, row: dict) -> dict:
        """Return the row either unchanged or with one column value regenerated."""
        column = self.pick([*schemas.RUN_LOG.value_columns, *["last_update_date"] * 8])
        return self.pick([row, row | {column: self.run(None)[column]}])

    def unkeyed_copy(self, runs: list[dict]) -> list[dict]:
        rows = [self.edited(row) for row in self.random.choices(runs, k=130)]
        rows += [self.run(self.pick([None, 0, 7, self.key()])) for _ in range(70)]
        rows += [self.run(key) | {"domain_id": None} for key in (900, 901)]
        return self.redelivered(rows)

    def feed(self) -> list[dict]:
        latest, rows = {}, []
        for change_id in range(-10, 400):
            key = self.key()
            latest[key] = self.edited(latest[key]) if key in latest else self.run(key)
            rows.append(
                {"change_id": change_id, "committed_at": self.time(), **latest[key]}
            )
        return self.redelivered(rows)

    def events(self) -> list[dict]:
        operations = ["INSERT", "UPDATE", "UPDATE", "DELETE", "DELETE", "delete", None]
        envelopes = (
            {
                "event_id": event_id,
                "committed_at": self.time(),
                "operation": self.pick(operations),
            }
            for event_id in range(-10, 400)
        )
        return self.redelivered(
            [envelope | self.run(self.key()) for envelope in envelopes]
        )

    def request(self, request_id: int) -> dict:
        fields = {
            k: v
            for k, v in self.run(self.key() + 100).items()
            if self.maybe(True, 0.95)
        }
        edge_value = self.pick(
            [None, 1.0, 2**63, "1", True, [], {"a": 1}, "2023-02-29 00:00:00"]
        )
        fields |= (
            self.maybe({self.pick([*fields, "Domain_Id", ""]): edge_value}, 0.3) or {}
        )
        payload = json.dumps(fields, default=str, ensure_ascii=self.pick([True, False]))
        return {
            "request_id": request_id,
            "received_at": self.time(),
            "submitted_by": self.pick(["a", "a", "B", "x" * 101]),
            "payload": self.pick(
                [payload] * 12 + [None, "", payload[:-1], f"[{payload}]"]
            ),
        }

    def steps(self) -> list[dict]:
        keys = sorted({(self.key(), self.random.randint(1, 3)) for _ in range(250)})
        keys += [(7, step_no) for step_no in range(4, 90)]
        return [
            {
                "pipeline_run_id": key,
                "step_no": step_no,
                "step_nm": self.pick(_TEXTS),
                "modified_at": self.stamp(),
                "worker_nm": self.pick(_TEXTS),
            }
            for key, step_no in keys
        ]

    def attempt(self, run_id: int) -> dict:
        table = self.pick(_TABLES)
        low = self.stamp(_BASE_TIMESTAMPS[:5])
        high = self.stamp(_BASE_TIMESTAMPS[:5])
        if table == "idle":
            low = high = self.maybe(_BASE_TIMESTAMPS[0], 0.95)
        return self.counters() | {
            "sync_run_id": run_id,
            "table_name": table,
            "sync_start_timestamp": self.stamp(),
            "sync_end_timestamp": self.stamp(),
            "watermark_from": low,
            "watermark_to": high,
            "sync_status": self.pick(_STATUSES),
            "error_message": self.pick(_ERRORS),
        }

    def entry(self, entry_id: int) -> dict:
        return self.attempt(self.key() + 220) | {
            "entry_id": entry_id,
            "written_at": self.time(_BASE_TIMESTAMPS[3:4]),
            "sync_status": self.pick(
                ["RUNNING", "RUNNING", "SUCCESS", "FAILED", "failed"]
            ),
        }


def generate_edge_case_tables(seed: int) -> dict[TableSpec, list[dict]]:
    generator = _RowGenerator(seed)
    runs = [generator.run(key) for key in range(-3, 140)]
    return {
        schemas.RUN_LOG: runs,
        schemas.RUN_LOG_REPLICA: generator.unkeyed_copy(runs),
        schemas.RUN_LOG_LEGACY: generator.unkeyed_copy(runs),
        schemas.RUN_LOG_CHANGES: generator.feed(),
        schemas.INSERT_REQUESTS: generator.redelivered(
            [generator.request(i) for i in range(200)]
        ),
        _STEPS_WITH_WORKER: generator.steps(),
        schemas.RUN_STEPS_REPLICA: generator.steps(),
        schemas.SYNC_CONTROL: [
            generator.attempt(i) for i in generator.random.sample(range(-20, 300), 300)
        ],
        schemas.SYNC_JOURNAL: generator.redelivered(
            [generator.entry(i) for i in range(400)]
        ),
        schemas.SYNC_TASKS: [
            dict(zip(schemas.SYNC_TASKS.columns, task)) for task in _TASKS
        ],
        schemas.RUN_LOG_EVENTS: generator.events(),
    }


def write_hostile_tables(folder: Path, seed: int = 1) -> Path:
    for spec, rows in generate_edge_case_tables(seed).items():
        write_parquet(rows, folder / f"{spec.name}.parquet", spec)
    return folder


def write_empty_tables(folder: Path) -> Path:
    for spec in generate_edge_case_tables(0):
        write_parquet([], folder / f"{spec.name}.parquet", spec)
    return folder
