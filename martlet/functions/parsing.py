"""Parsing the text fields of landed change rows.

Every rule is a regular expression on the trimmed text followed by a
``try_cast``, so an impossible value (``2025-02-30``, an overflowing count)
becomes NULL instead of failing the job, and validity is "the text was
present but did not parse".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.schemas import MAX_TEXT, PRICE

ISO = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?$"
DOTTED = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"
COUNT = r"^([+-]?\d+)(\.0+)?$"
PRICE_TEXT = r"^[+-]?\d+([.,]\d{1,2})?$"


WHITE_SPACE = " \t\n\v\f\r\u00a0"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.trim(text, F.lit(WHITE_SPACE))


def clean_text(col: str | Column) -> Column:
    """Trimmed text, with an empty result as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    t = trimmed(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def parse_datetime(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.f]``, the same with ``T``, or ``DD.MM.YYYY HH:MM``; else NULL."""
    iso = F.concat(F.regexp_extract(text, ISO, 1), F.lit(" "), F.regexp_extract(text, ISO, 2),
                   F.regexp_extract(text, ISO, 3))
    dotted = F.concat(F.regexp_extract(text, DOTTED, 3), F.lit("-"), F.regexp_extract(text, DOTTED, 2),
                      F.lit("-"), F.regexp_extract(text, DOTTED, 1), F.lit(" "),
                      F.regexp_extract(text, DOTTED, 4), F.lit(":"), F.regexp_extract(text, DOTTED, 5),
                      F.lit(":00"))
    norm = F.when(text.rlike(ISO), iso).when(text.rlike(DOTTED), dotted)
    return norm.try_cast("timestamp_ntz")


def parse_count(text: Column) -> Column:
    """An integer, optionally with a fraction of zeros (``3.0``), within int range; else NULL."""
    return F.when(text.rlike(COUNT), F.regexp_extract(text, COUNT, 1)).try_cast("int")


def parse_price(text: Column) -> Column:
    """A decimal with at most two fraction digits, ``.`` or ``,`` separated, fitting decimal(10,2)."""
    return F.when(text.rlike(PRICE_TEXT), F.regexp_replace(text, ",", ".")).try_cast(PRICE)


def too_long(text: Column) -> Column:
    return F.coalesce(F.length(text) > MAX_TEXT, F.lit(False))
