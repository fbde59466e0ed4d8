"""Text helpers for keys and stored error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value of a 'key=' query parameter runs to the next '&', quote,
# white space or the end of the text.
_KEY_PARAM = r"""key=[^&'"\s]*"""


def redact_key_params(text) -> Column:
    """Replace the value of every 'key=' parameter with '***'; null stays null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, _KEY_PARAM, "key=***")


def location_code(location="location") -> Column:
    """Integer value of a key written in plain decimal digits, else null."""
    loc = F.col(location) if isinstance(location, str) else location
    return F.when(loc.rlike(r"\A[0-9]+\z"), loc.try_cast("bigint"))


def key_text(code: Column) -> Column:
    """An integer key as decimal text with no sign, padding or spaces."""
    return code.cast("string")
