"""Scalar Column expressions.

All of these are built-in Spark expressions (JVM-side, whole-stage
codegen) except :func:`text_key`, which needs Unicode NFKC normalization
and full case folding that Spark SQL lacks; it is an Arrow-batched pandas
UDF over one string column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Stock texts that count as "in stock"; every other value, other casings
# and NULL included, counts as out of stock.
IN_STOCK_WORDS = ["Available", "available", "Limited Supply", "Limited supply", "Last Few Items"]

# The site id this feed writes to in the shared catalog.
FEED_SITE = 5

# The root label some category paths carry in front of the top level.
HOME_PREFIX = "Home Page/"

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_stock_flag(stock: str | Column) -> Column:
    """1 when the stock text is exactly one of the in-stock words, else 0."""
    return F.when(col_(stock).isin(IN_STOCK_WORDS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def path_levels_null(path: str | Column) -> list[Column]:
    """First three '/' segments of a path; missing levels are NULL."""
    parts = F.split(col_(path), "/", -1)
    return [F.get(parts, i) for i in range(3)]


def path_levels_blank(path: str | Column) -> list[Column]:
    """First three '/' segments of a path; missing levels are ''; NULL path gives NULL."""
    return [F.split_part(col_(path), F.lit("/"), F.lit(n)) for n in (1, 2, 3)]


def strip_home_prefix(path: str | Column) -> Column:
    """If the path starts with 'Home Page' in any case, delete every exact 'Home Page/'."""
    p = col_(path)
    return F.when(p.ilike("Home Page%"), F.replace(p, F.lit(HOME_PREFIX), F.lit(""))).otherwise(p)


def strip_one_home_prefix(path: str | Column) -> Column:
    """The path without one leading 'Home Page/' in any case."""
    p = col_(path)
    return F.when(F.lower(F.substring(p, 1, len(HOME_PREFIX))) == HOME_PREFIX.lower(),
                  F.substring(p, len(HOME_PREFIX) + 1, 1 << 30)).otherwise(p)


def top_menu(path: str | Column) -> Column:
    """First segment of a path after removing one leading 'Home Page/' in any case."""
    return F.split_part(strip_one_home_prefix(path), F.lit("/"), F.lit(1))


def match_key(name: str | Column, upc: str | Column) -> Column:
    """Name, one space, UPC; a NULL part reads as empty."""
    return F.concat(F.coalesce(col_(name), F.lit("")), F.lit(" "), F.coalesce(col_(upc), F.lit("")))


def sku_number(sku: str | Column) -> Column:
    """A SKU read as a whole number (leading zeros allowed); NULL when not all ASCII digits."""
    s = col_(sku)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def minute_stamp(ts: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm' text."""
    return F.date_format(col_(ts), MINUTE_FORMAT)


def parse_minute(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm' text back to a timestamp without zone."""
    return F.try_to_timestamp(col_(text), F.lit(MINUTE_FORMAT)).cast("timestamp_ntz")


def page_cursor(next_page: str | Column) -> Column:
    """Text after the first 'maxId=' up to the first following '&apiKey', or to the end.

    NULL when the link has no 'maxId='.
    """
    np_ = col_(next_page)
    start = F.instr(np_, "maxId=")
    tail = F.substr(np_, start + F.lit(6))
    cut = F.instr(tail, "&apiKey")
    return F.when(start > 0, F.when(cut > 0, F.substr(tail, F.lit(1), cut - F.lit(1))).otherwise(tail))


def drop_api_key(next_page: str | Column) -> Column:
    """Remove the apiKey query parameter (name and value) from a link, keeping the rest in order."""
    s = col_(next_page)
    # a parameter after '?' or '&'; keep the separator that precedes the next parameter
    s = F.regexp_replace(s, r"([?&])apiKey=[^&#]*&", "$1")
    return F.regexp_replace(s, r"[?&]apiKey=[^&#]*", "")


@pandas_udf(StringType())
def _text_key_udf(values: pd.Series) -> pd.Series:
    def fold(v):
        if v is None or (isinstance(v, float) and pd.isna(v)):
            return None
        return " ".join(unicodedata.normalize("NFKC", v).split()).casefold()

    return values.map(fold)


def text_key(text: str | Column) -> Column:
    """NFKC-normalized, edge-trimmed, inner white space collapsed, case-folded text.

    Used to compare brand names and product names that are spelled
    differently only in width, spacing or case.
    """
    return _text_key_udf(col_(text))


def trimmed(text: str | Column) -> Column:
    """The text without white space of any kind at its edges."""
    return F.regexp_replace(col_(text), r"(?U)^\s+|\s+\z", "")


def trimmed_or_null(text: str | Column) -> Column:
    """Edge white space trimmed; empty results become NULL."""
    t = trimmed(text)
    return F.when(F.length(t) > 0, t)


def wall_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without zone, read as wall clock.

    Built from the date and the time of day, so it does not depend on the
    session time zone (casting to a zoned timestamp would, around
    daylight-saving changes).
    """
    t = col_(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    tod = ((F.hour(t) * 60 + F.minute(t)) * 60 + F.second(t)).cast("bigint") * 1_000_000 + \
        F.date_format(t, "SSSSSS").cast("bigint")
    return days * 86_400_000_000 + tod
