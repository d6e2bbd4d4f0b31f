"""Column-expression building blocks shared by the operators.

Everything here returns a ``pyspark.sql.Column`` made of built-in functions,
so the expressions stay inside whole-stage code generation.
"""

from tally.functions.text import (
    WORD_PATTERN, ASCII_WORD_PATTERN, trim_c0, is_blank, utf16_length,
    words, full_match, format_pair, decode_utf8,
)
from tally.functions.parsing import (
    EVENT_ZONE, split_fields, parse_event_line, decimal_int, event_reject_reason,
)
from tally.functions.time import (
    window_start, local_minute_millis, format_local, local_date, utc_date,
    millis_between,
)
