"""Streaming monitor that matches worker slots against the call log."""

import json

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.calls import IS_TERMINAL_STATUS
from snapledger.operators.workers import DEADLINE_EXPR, with_slot_outcome
from snapledger.schemas import SLOT_KEY
from snapledger.session import freeze
from snapledger.storage.files import Remover
from snapledger.storage.tables import BatchTable
from snapledger.streaming.job import StreamJob

_SLOT_SCHEMA = "db_name string, scheduler_session_id bigint, partition_id bigint, method string, create_ts timestamp"
_IS_SLOT = "log_id IS NULL"

# Sentinel watermarks in epoch microseconds, for a stream that has no rows yet and for one that has ended.
_NOT_STARTED = -(2**62)
_ENDED = 2**62


class WorkerMonitor(StreamJob):
    """Emits each slot exactly once: END or FAILURE from its first terminal event, or TIMEOUT after its deadline.

    Each stream must be in event-time order, but either may run ahead of the other. A slot is finalized once the
    call log advances past its terminal event or its deadline. The state kept between batches holds only pending
    slots and the terminal events that could still match a slot.
    """

    def __init__(self, spark: SparkSession, root: str, remove: Remover | None = None):
        super().__init__(spark, root, remove)
        self._outcomes = BatchTable(
            spark,
            f"{root}/outcomes",
            f"{_SLOT_SCHEMA}, outcome string, closed_ts timestamp",
        )
        self._carried = BatchTable(
            spark, f"{root}/carried", f"{_SLOT_SCHEMA}, log_id bigint, status string"
        )

    def transform(self, slots: DataFrame, calls: DataFrame) -> DataFrame:
        call_events = calls.select(*SLOT_KEY, "create_ts", "log_id", "status")
        return call_events.unionByName(
            slots.select(*SLOT_KEY, "create_ts"), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch as an even-numbered step, reserving the next odd step for :meth:`finish`."""
        self._advance(2 * batch_id, batch_df)

    def finish(self) -> None:
        """Finalize all pending slots once both streams have ended."""
        last_batch = self._carried.last()
        if last_batch is not None:
            self._advance(last_batch.number | 1, None)

    def result(self) -> DataFrame:
        return self._outcomes.read()

    def _advance(self, step: int, batch_df: DataFrame | None) -> None:
        if self._carried.has_reached(step):
            return
        last_batch = self._carried.last()
        events = self._carried.read([last_batch] if last_batch else [])
        slot_watermark, log_watermark = (
            json.loads(self._carried.note(last_batch))
            if last_batch
            else (_NOT_STARTED, _NOT_STARTED)
        )
        if batch_df is not None:
            events = events.unionByName(batch_df)
            slot_watermark, log_watermark = batch_df.selectExpr(
                f"greatest(max(unix_micros(create_ts)) FILTER (WHERE {_IS_SLOT}), {slot_watermark})",
                f"greatest(max(unix_micros(create_ts)) FILTER (WHERE NOT {_IS_SLOT}), {log_watermark})",
            ).first()

        terminal_events = events.filter(IS_TERMINAL_STATUS)
        slots = freeze(
            with_slot_outcome(
                events.filter(_IS_SLOT).select(*SLOT_KEY, "create_ts"), terminal_events
            ).selectExpr(
                *SLOT_KEY,
                "create_ts",
                "coalesce(outcome, 'TIMEOUT') AS outcome",
                f"coalesce(closed_ts, {DEADLINE_EXPR}) AS closed_ts",
            )
        )
        is_final = (
            f"unix_micros(closed_ts) < {_ENDED if batch_df is None else log_watermark}"
        )
        if not self._outcomes.has_reached(step):
            self._outcomes.append(slots.filter(is_final), step)
        pending_slots = slots.filter(f"NOT {is_final}").select(*SLOT_KEY, "create_ts")
        retained_events = terminal_events.filter(
            f"unix_micros(create_ts) >= {min(slot_watermark, log_watermark)}"
        )
        self._carried.append(
            retained_events.unionByName(pending_slots, allowMissingColumns=True),
            step,
            note=json.dumps([slot_watermark, log_watermark]),
        )
        self._carried.retire(self.remove, keep=1)
