"""Buffer streaming rows until the event-time watermark passes their deadlines.

Buffered rows are never looked up individually, so they need no key of their own. They are grouped
into buffers, each a hash bucket of one input partition of one micro-batch, with a single timer for
its earliest deadline. No column value can skew a task, state is accessed once per buffer, and
emitted rows leave no state behind.
"""

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from careframe.functions.columns import filled
from careframe.functions.dates import epoch_micros
from careframe.streaming.event_time import micros_to_scaled_instant

# Spark first runs the processor in a helper process that has no access to the application's files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFERS_PER_PARTITION = 32

# Rows are passed as JSON because pandas would lose precision in integer columns that contain nulls.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def emit_when_due(df: DataFrame, arrival: str, deadline: str) -> DataFrame:
    """Emit each row once, as soon as the watermark on ``arrival`` is later than its ``deadline``.

    Both columns are timestamps without time zone, compared at microsecond precision against a
    watermark that starts in 1970. Rows with a null deadline only advance the watermark, and rows
    with a null arrival are dropped. Late rows are never dropped: a row that is already overdue on
    arrival is emitted in the same batch.
    """
    timed_df = df.where(filled(arrival)).select(
        micros_to_scaled_instant(epoch_micros(arrival)).alias("clock"),
        epoch_micros(deadline).alias("due"),
        F.when(
            filled(deadline), F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS)
        ).alias("row"),
    )
    bucket = F.pmod(F.xxhash64("row"), F.lit(_BUFFERS_PER_PARTITION))
    buffer_key = F.xxhash64(F.current_timestamp(), F.spark_partition_id(), bucket)
    # Use explode: a filter would be pushed below the watermark, so dropped rows would not advance it.
    pending_buffer_key = F.explode(F.when(filled("due"), F.array(buffer_key)))
    return (
        timed_df.withWatermark("clock", "0 seconds")
        # Project away the watermark column so that late rows are not dropped.
        .select(pending_buffer_key.alias("parcel"), "due", "row")
        .groupBy("parcel")
        .transformWithStateInPandas(_RowBuffer(), "row string", "Update", "EventTime")
        .select(
            F.inline(
                F.array(F.from_json("row", df.schema, _MICROSECOND_TIMESTAMP_OPTIONS))
            )
        )
    )


class _RowBuffer(StatefulProcessor):
    """Buffers rows until they are due. Deadlines, timers and the watermark are in microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._waiting = handle.getListState("waiting", "frame binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        self._hold(pdf[["due", "row"]] for pdf in rows)
        return iter(())

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        buffered = pd.concat(
            pa.ipc.deserialize_pandas(data) for (data,) in self._waiting.get()
        )
        self._waiting.clear()
        is_due = buffered["due"] < timerValues.getCurrentWatermarkInMs()
        if not is_due.all():
            self._hold([buffered[~is_due]])
        yield buffered.loc[is_due, ["row"]]

    def _hold(self, pdfs: Iterable[pd.DataFrame]) -> None:
        deadlines = []
        for pdf in pdfs:
            serialized = pa.ipc.serialize_pandas(pdf, nthreads=1, preserve_index=False)
            self._waiting.appendValue((serialized.to_pybytes(),))
            deadlines.append(int(pdf["due"].min()))
        self._timers.registerTimer(min(deadlines) + 1)
