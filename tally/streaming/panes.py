"""Live team leaderboard: every update of the total per team and hourly window.

Arrival time (``publish_time``) is the only clock.  Each update, a pane, holds the
total of all messages that arrived before its ``pane_time``:

* EARLY, a few minutes after the first message no pane has told yet, while the
  window is open;
* ON_TIME, once, at the window's end;
* LATE, some minutes after the first untold message that arrived later, and at
  the latest when the window stops accepting messages.

Totals and untold messages are kept in Spark's keyed state, and an event-time
timer wakes each team and window when its next pane is due.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tally.functions.time import duration_micros
from tally.operators.messages import DEFAULT_ALLOWED_LATENESS, with_lateness_bound
from tally.streaming.runner import add_clock

_STATE = "total bigint, seq int, last bigint, late boolean, times array<bigint>, scores array<bigint>"
_NEVER = -(1 << 62)

# Spark also loads the processor in a Python process beside its driver, which gets
# no shipped packages, so the classes travel with the query.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class WindowTotal:
    """The panes of one team and window; all times are in microseconds.

    A message that is read after a pane which should have held it counts in the
    next one, as if it had arrived at the time of that pane."""

    def __init__(self, end: int, close: int, early: int, late: int, state: tuple | None = None):
        self.end, self.close, self.early_after, self.late_after = end, close, early, late
        total, seq, last, is_late, times, scores = state or (0, 0, _NEVER, False, [], [])
        self.total, self.seq, self.last, self.late = total, seq, last, is_late
        self.untold = list(zip(times, scores))

    def state(self) -> tuple:
        return (self.total, self.seq, self.last, self.late, [t for t, _ in self.untold], [s for _, s in self.untold])

    def add(self, messages: list[tuple[int, int]]) -> None:
        self.untold = sorted(self.untold + messages)

    def due(self) -> int | None:
        """When the next pane is due, if one is."""
        first = max(self.untold[0][0], self.last) if self.untold else None
        if first is not None and first + self.early_after < self.end:
            return first + self.early_after
        if self.last < self.end and (self.seq or first is not None and first < self.end):
            return self.end
        return None if first is None else min(first + self.late_after, self.close)

    def panes(self, now: int) -> Iterator[tuple[int, str, int, int]]:
        """The panes (number, timing, time, total) due until ``now``."""
        while (at := self.due()) is not None and at <= now:
            told = [m for m in self.untold if m[0] < at]
            self.untold = self.untold[len(told):]
            self.total += sum(score for _, score in told)
            self.late |= any(time >= self.end for time, _ in told)
            self.seq, self.last = self.seq + 1, at
            yield self.seq, "EARLY" if at < self.end else "LATE" if self.late else "ON_TIME", at, self.total


class PaneProcessor(StatefulProcessor):
    """Keeps a ``WindowTotal`` per team and window in the state store."""

    def __init__(self, window: int, lateness: int, early: int, late: int):
        self.window, self.lateness, self.cadence = window, lateness, (early, late)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("window_total", _STATE)

    def _advance(self, key, messages: list[tuple[int, int]], now_ms: int) -> Iterator[Row]:
        team, start = key
        if start is None:
            return
        end = start + self.window
        window = WindowTotal(end, end + self.lateness, *self.cadence, self.kept.get())
        window.add(messages)
        for seq, timing, at, total in window.panes(now_ms * 1000):
            yield Row(team=team, start=start, pane_seq=seq, timing=timing, at=at, total_score=total)
        self.kept.update(window.state())
        if (due := window.due()) is not None:
            self.handle.registerTimer(-(-due // 1000))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        messages = [(row.arrived, row.score) for row in rows]
        yield from self._advance(key, messages, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._advance(key, [], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def team_panes(events: DataFrame, clock: DataFrame, delay: str, window: str = "60 minutes",
               lateness: str = DEFAULT_ALLOWED_LATENESS, early_every: str = "5 minutes",
               late_every: str = "10 minutes") -> DataFrame:
    """All panes of a stream of valid events (``team, score, ts, publish_time``).

    ``clock`` is a stream of arrival times without messages (``time``), which
    lets time go on when no messages come.  Arrivals may be out of order by
    ``delay`` without any pane missing them.
    """
    counted = with_lateness_bound(events, window, lateness).where("counted")
    rows = counted.select("team", F.unix_micros("window_start").alias("start"), F.col("score").cast("long").alias("score"),
                          "publish_time")
    # Only the watermark needs the time column: without it in the grouped rows,
    # Spark drops none of them for their age.
    timed = add_clock(rows, clock, "publish_time").withWatermark("publish_time", delay).select(
        "team", "start", "score", F.unix_micros("publish_time").alias("arrived"))
    processor = PaneProcessor(*map(duration_micros, (window, lateness, early_every, late_every)))
    panes = timed.groupBy("team", "start").transformWithState(
        processor, "team string, start long, pane_seq int, timing string, at long, total_score long", "Append", "EventTime")
    return panes.select("team", F.timestamp_micros("start").alias("window_start"), "pane_seq", "timing",
                        F.timestamp_micros("at").alias("pane_time"), "total_score")


def latest_panes(panes: DataFrame) -> DataFrame:
    """The last pane of each team and window, which holds its full total."""
    last = panes.groupBy("team", "window_start").agg(F.max_by(F.struct("total_score", "timing"), "pane_seq").alias("p"))
    return last.select("team", "window_start", "p.total_score", "p.timing")
