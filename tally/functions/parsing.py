"""Parsing of event lines ``user,team,score,epoch_ms[,ignored...]``.

Lines are split on every comma with no quoting.  Each field is trimmed of
characters U+0000 to U+0020.  A line is valid with at least four fields, a
decimal 32-bit score and a decimal 64-bit time (ASCII digits with an optional
sign; leading zeros allowed).  Fields after the fourth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import trim_c0

# Zone in which the game's readable times and local-time parameters are given.
EVENT_ZONE = "America/Los_Angeles"

_DECIMAL = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def decimal_int(field: Column, type_name: str) -> Column:
    """The field as an integer of ``type_name``, or null unless it is a plain
    decimal (ASCII digits, optional sign) that fits."""
    return F.when(field.rlike(_DECIMAL), field.try_cast(type_name))


def _field(parts: Column, i: int) -> Column:
    return trim_c0(F.get(parts, i))


def parse_event_line(line: Column) -> Column:
    """Struct ``(n_fields, user_name, team, score, ts_ms)`` of a line.

    ``score`` and ``ts_ms`` are null when the field is not a valid number;
    a line is valid when ``n_fields >= 4`` and both are set.
    """
    parts = split_fields(line)
    return F.struct(
        F.size(parts).alias("n_fields"),
        _field(parts, 0).alias("user_name"),
        _field(parts, 1).alias("team"),
        decimal_int(_field(parts, 2), "int").alias("score"),
        decimal_int(_field(parts, 3), "bigint").alias("ts_ms"),
    )


def event_reject_reason(parsed: Column) -> Column:
    """First failing test of a parsed line, or null for a valid line."""
    return (F.when(parsed["n_fields"] < 4, F.lit("too_few_fields"))
            .when(parsed["score"].isNull(), F.lit("bad_score"))
            .when(parsed["ts_ms"].isNull(), F.lit("bad_time")))
