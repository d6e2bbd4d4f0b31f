"""Threshold crossings of running team totals, kept across micro-batches.

``applyInPandasWithState`` holds each key's running total and crossing count;
inside a micro-batch a key's rows are applied in arrival order (their table
position), so the result equals the batch job's on the same input.  The
windowed variant keys by (team, window) and drops a window's state once
arrivals pass its end plus the allowed lateness.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tally.functions.time import duration_micros, window_start

STATE_SCHEMA = "total long, crossings int, seen_ids array<string>, seen_pub array<long>"


def _trunc_div(a: int, t: int) -> int:
    """Integer division truncating toward zero (Python's ``//`` floors)."""
    return -((-a) // t) if a < 0 else a // t


def _crossings(rows: pd.DataFrame, total: int, crossings: int, threshold: int):
    out = []
    for score in rows["score"].tolist():
        old, total = total, total + int(score)
        if _trunc_div(old, threshold) < _trunc_div(total, threshold):
            crossings += 1
            out.append((crossings, total))
    return out, total, crossings


def _fresh_rows(batches, state, wm: int):
    """This key's new messages in arrival order, each message once.

    A redelivery repeats its message's publish time, and originals arrive in
    publish order, so a row older than the watermark is a copy of a message
    already applied.  Copies within reach of the watermark are recognised by
    the ids kept in state; within the batch the earliest position wins.
    """
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf.sort_values(["pos_file", "pos_row"], kind="stable")
    pdf = pdf[pdf["publish_ms"] >= wm].drop_duplicates("msg_id", keep="first")
    if state.exists:
        pdf = pdf[~pdf["msg_id"].isin(set(state.get[2]))]
    return pdf


def _seen(state, rows: pd.DataFrame, wm: int) -> tuple[list, list]:
    ids, pubs = (list(state.get[2]), list(state.get[3])) if state.exists else ([], [])
    ids += rows["msg_id"].tolist()
    pubs += [int(p) for p in rows["publish_ms"]]
    kept = [(i, p) for i, p in zip(ids, pubs) if p >= wm]
    return [i for i, _ in kept], [p for _, p in kept]


def milestone_function(threshold: int):
    def fn(key, batches, state):
        total, crossings = state.get[:2] if state.exists else (0, 0)
        wm = state.getCurrentWatermarkMs()
        rows = _fresh_rows(batches, state, wm)
        out, total, crossings = _crossings(rows, total, crossings, threshold)
        state.update((total, crossings, *_seen(state, rows, wm)))
        if out:
            yield pd.DataFrame([(key[0], c, t) for c, t in out],
                               columns=["team", "crossing_seq", "total_score"])
    return fn


def _arrival_cols(events: DataFrame) -> list:
    return ["msg_id", F.col("pos.file").alias("pos_file"), F.col("pos.row").alias("pos_row"),
            (F.unix_micros("publish_time") / 1000).cast("long").alias("publish_ms")]


def team_milestones_stream(events: DataFrame, threshold: int = 5000) -> DataFrame:
    """``team, crossing_seq, total_score`` from a stream of valid events with
    ``msg_id, team, score, pos`` (arrival position) and a watermark on
    ``publish_time``; redeliveries are recognised inside the state function so
    that a message keeps the position of its first copy."""
    keyed = events.select("team", F.col("score").cast("long").alias("score"), "publish_time",
                          *_arrival_cols(events))
    return keyed.groupBy("team").applyInPandasWithState(
        milestone_function(threshold), "team string, crossing_seq int, total_score bigint",
        STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def windowed_milestone_function(threshold: int, window_ms: int, lateness_ms: int):
    def fn(key, batches, state):
        team, wstart = key
        expiry = int(pd.Timestamp(wstart).value // 1_000_000) + window_ms + lateness_ms
        if state.hasTimedOut:
            state.remove()
            return
        total, crossings = state.get[:2] if state.exists else (0, 0)
        wm = state.getCurrentWatermarkMs()
        rows = _fresh_rows(batches, state, wm)
        rows = rows[rows["publish_ms"] < expiry]
        out, total, crossings = _crossings(rows, total, crossings, threshold)
        if wm >= expiry:
            if state.exists:
                state.remove()
        else:
            state.update((total, crossings, *_seen(state, rows, wm)))
            state.setTimeoutTimestamp(expiry)
        if out:
            yield pd.DataFrame([(team, wstart, c, t) for c, t in out],
                               columns=["team", "window_start", "crossing_seq", "total_score"])
    return fn


def windowed_team_milestones_stream(events: DataFrame, threshold: int = 5000,
                                    window: str = "60 minutes",
                                    lateness: str = "120 minutes") -> DataFrame:
    """Crossings of running totals that restart per team and window.  The
    stream must carry a watermark on ``publish_time``."""
    keyed = (events
             .select("team", window_start(F.col("ts"), window).alias("window_start"),
                     F.col("score").cast("long").alias("score"),
                     "publish_time", *_arrival_cols(events)))
    fn = windowed_milestone_function(threshold, duration_micros(window) // 1000,
                                     duration_micros(lateness) // 1000)
    return keyed.groupBy("team", "window_start").applyInPandasWithState(
        fn, "team string, window_start timestamp, crossing_seq int, total_score bigint",
        STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
