"""Merge receipts: records of what a sync merged, committed atomically with the replica's rows.

After a merge commits but before it is logged in the control table, the job may crash or another
run may start. A run that finds a receipt for its own watermark reuses that merge's result instead
of repeating it, so every change is merged and counted exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import dropwhile

from tablesync.jobs.control import OpenRun
from tablesync.jobs.merging import MergeResult
from tablesync.schemas import COUNTERS
from tablesync.sources.table import TableState

# Metadata keys: possibly unlogged merges in the replica's notes, and the receipt in a commit label.
UNLOGGED_MERGES_KEY = "unlogged_merges"
_RECEIPT_KEY = "receipt"


@dataclass(frozen=True)
class MergeReceipt:
    """Record of a single merge. ``era`` is the control table's epoch at the time of the merge."""

    era: list
    sync_run_id: int
    watermark_from: datetime
    result: MergeResult

    @property
    def watermark_to(self) -> datetime:
        return max(self.watermark_from, self.result.latest_stamp or self.watermark_from)

    def noted(self) -> dict:
        return {
            "era": self.era,
            "sync_run_id": self.sync_run_id,
            "watermarks": [
                self.watermark_from.isoformat(),
                self.watermark_to.isoformat(),
            ],
            "counters": [getattr(self.result, name) for name in COUNTERS],
        }

    @classmethod
    def from_note(cls, note: Mapping) -> MergeReceipt:
        start, end = map(datetime.fromisoformat, note["watermarks"])
        return cls(
            note["era"], note["sync_run_id"], start, MergeResult(*note["counters"], end)
        )

    @classmethod
    def from_label(cls, label: Mapping) -> MergeReceipt | None:
        return cls.from_note(label[_RECEIPT_KEY]) if _RECEIPT_KEY in label else None

    def signature(self, previous_receipts: Sequence[MergeReceipt]) -> tuple[dict, dict]:
        """Return the commit's notes and label. Notes omit lookback-only merges (empty range)."""
        receipts = [
            r for r in (*previous_receipts, self) if r.watermark_to > r.watermark_from
        ]
        return {UNLOGGED_MERGES_KEY: [r.noted() for r in receipts]}, {
            _RECEIPT_KEY: self.noted()
        }


def unlogged_merges(replica_state: TableState, attempt: OpenRun) -> list[MergeReceipt]:
    """Return the merge receipts from the attempt's watermark onward, in commit order."""
    receipts = map(
        MergeReceipt.from_note, replica_state.notes.get(UNLOGGED_MERGES_KEY, ())
    )
    epoch_receipts = (receipt for receipt in receipts if receipt.era == attempt.era)
    return list(
        dropwhile(
            lambda r: r.watermark_from != attempt.run.watermark_from, epoch_receipts
        )
    )
