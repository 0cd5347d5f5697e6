"""Lines gathered into deliveries in stream state: a delivery leaves when it is large or old enough, whichever comes first."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

#: The state store that timers need.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Gathering(StatefulProcessor):
    """One lane's open delivery: its lines, when it began, its bytes with line ends, and how many deliveries came before."""

    def __init__(self, most_bytes: int, most_seconds: float) -> None:
        self.most_bytes, self.most_millis = most_bytes, int(1000 * most_seconds)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.lines = handle.getListState("lines", "line string")
        self.open = handle.getValueState("open", "began long, size long, number long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        began, size, number = self.open.get() if self.open.exists() else (None, 0, 0)
        new = []
        for line in (line for some in rows for line in some["line"]):
            if began is None:
                began = now
                self.handle.registerTimer(began + self.most_millis)
            new.append(line)
            size += len(line.encode()) + 1
            if size >= self.most_bytes:
                self.handle.deleteTimer(began + self.most_millis)
                yield self._leave(key, number, new)
                began, size, number, new = None, 0, number + 1, []
        if new:
            self.lines.appendList([(line,) for line in new])
        self.open.update((began, size, number))

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        _, _, number = self.open.get()
        self.open.update((None, 0, number + 1))
        yield self._leave(key, number, [])

    def _leave(self, key: tuple, number: int, new: list[str]) -> pd.DataFrame:
        lines = [row[0] for row in self.lines.get()] + new if self.lines.exists() else new
        self.lines.clear()
        return pd.DataFrame({"delivery": f"{key[0]}-{number}", "line": lines})

    def close(self) -> None:
        pass


def gathered(lines: DataFrame, most_bytes: int, most_seconds: float, lanes: int) -> DataFrame:
    """delivery and line of a stream of lines, as soon as their delivery leaves.

    Lines are dealt out to `lanes`, which gather independently. A delivery leaves with the line that brings it to
    `most_bytes`, or `most_seconds` after its first line.
    """
    dealt = lines.select("line", F.pmod(F.xxhash64("line"), F.lit(lanes)).alias("lane"))
    return dealt.groupBy("lane").transformWithStateInPandas(
        Gathering(most_bytes, most_seconds), "delivery string, line string", "append", "ProcessingTime")
