"""Alarms for partitions whose archive stays behind its target, from both offset ledgers as streams."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tarmac.streaming.batches import run_available, to_batch_folders

LEDGER_SCHEMA = "topic string, partitions int, offset long, ts timestamp"
ALARM_SCHEMA = "topic string, partition int, opened_at timestamp, from_offset long, until_offset long"
#: What is kept of a partition: its offsets, when its gap opened, whether that was reported, and rows still to come.
STATE_SCHEMA = "committed long, target long, opened long, reported boolean, waiting string"


class Partition:
    """The offsets of one partition as its ledger rows take effect, in order of time in microseconds."""

    def __init__(self, patience: int, committed: int = 0, target: int | None = None, opened: int | None = None,
                 reported: bool = False, waiting: str = "[]"):
        self.patience, self.committed, self.target = patience, committed, target
        self.opened, self.reported, self.waiting = opened, reported, json.loads(waiting)

    def state(self) -> tuple:
        return self.committed, self.target, self.opened, self.reported, json.dumps(self.waiting)

    def due(self) -> int | None:
        """When the open gap is to be reported."""
        return self.opened + self.patience if self.opened is not None and not self.reported else None

    def next_moment(self) -> int | None:
        return min([at for at, *_ in self.waiting] + [self.due()] * (self.due() is not None), default=None)

    def alarms(self, rows: list[tuple[int, str, int]], until: int) -> Iterator[tuple[int, int, int]]:
        """Take in new rows (time, ledger, offset), and go on to the time ``until``, of which all rows are known."""
        self.waiting = sorted([*map(list, rows), *self.waiting])
        while (now := self.next_moment()) is not None and now <= until:
            effective = [row for row in self.waiting if row[0] == now]
            self.waiting = self.waiting[len(effective):]
            for ledger in ("committed", "target"):
                offsets = [offset for _, kind, offset in effective if kind == ledger]
                if offsets:
                    setattr(self, ledger, max(offsets))
            if self.target is None or self.target <= self.committed:
                self.opened, self.reported = None, False
            elif self.opened is None:
                self.opened = now
            if self.due() is not None and self.due() <= now:
                self.reported = True
                yield self.opened, self.committed, self.target


def open_gaps(committed: DataFrame, target: DataFrame, out_dir: str, checkpoint: str, patience_seconds: int = 600,
              late_seconds: int = 0) -> StreamingQuery:
    """Write one alarm for each gap that is still open ``patience_seconds`` after it opened.

    A gap is open while a partition's newest target is above its newest committed offset, 0 before the first. Rows
    with equal ``ts`` take effect together, the highest offset counts. Rows may be ``late_seconds`` out of order;
    those without a ``ts`` are ignored. Time is that of the latest row of any partition, so an alarm doesn't wait
    for its own partition. Rows without a topic only tell the time.
    """
    def ledger(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where(F.col("ts").isNotNull()).select("topic", F.col("partitions").alias("partition"), "offset", "ts",
                                                          F.unix_micros("ts").alias("at"), F.lit(kind).alias("ledger"))

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        partition = Partition(patience_seconds * 1_000_000, *(state.get if state.exists else ()))
        rows = [] if state.hasTimedOut else [row for batch in batches for row in zip(
            batch["at"].tolist(), batch["ledger"].tolist(), batch["offset"].tolist())]
        watermark = state.getCurrentWatermarkMs()
        alarms = list(partition.alarms(rows, watermark * 1000))
        state.update(partition.state())
        if partition.next_moment() is not None:
            state.setTimeoutTimestamp(max(watermark + 1, -(-partition.next_moment() // 1000)))
        if alarms:
            opened, low, high = zip(*alarms)
            yield pd.DataFrame({"topic": key[0], "partition": key[1], "opened": opened, "from_offset": low, "until_offset": high})

    rows = ledger(committed, "committed").unionByName(ledger(target, "target")).withWatermark("ts", f"{late_seconds} seconds")
    alarms = rows.groupBy("topic", "partition").applyInPandasWithState(
        follow, "topic string, partition int, opened long, from_offset long, until_offset long", STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)
    alarms = alarms.select("topic", "partition", F.timestamp_micros("opened").alias("opened_at"), "from_offset", "until_offset")
    return run_available(alarms.writeStream.outputMode("append").foreachBatch(to_batch_folders(out_dir)), checkpoint)
