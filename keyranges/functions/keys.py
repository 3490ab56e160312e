"""Column expressions about string keys.

All of them are built-in Spark expressions (JVM side, code-generated) except
the Unicode normalization helpers, which Spark SQL has no function for and
which therefore run as Arrow-batched pandas UDFs over distinct values only.

Strings compare by Spark's default binary collation, which is UTF-8 byte
order and therefore Unicode code point order. Lengths and substrings count
code points.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

#: Keys are cut to this many code points before planning.
MAX_KEY_DEPTH = 64

#: Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_range(key: Column | str, lo, hi) -> Column:
    """True when ``lo <= key < hi``; a null ``hi`` opens the top.

    ``lo`` and ``hi`` may be Python strings (literals), None, or columns. A null
    key is in no range.
    """
    k = col_of(key)
    lo_c = F.lit(lo) if isinstance(lo, str) else lo
    cond = k.isNotNull() if lo_c is None else (k >= lo_c)
    if hi is None:
        return cond
    if isinstance(hi, str):
        return cond & (k < F.lit(hi))
    return cond & (hi.isNull() | (k < hi))


def cut_key(key: Column | str, max_depth: int = MAX_KEY_DEPTH) -> Column:
    """The first ``max_depth`` code points of a key."""
    return F.substring(col_of(key), 1, max_depth)


def common_prefix_len(a: Column | str, b: Column | str) -> Column:
    """Length in code points of the longest common prefix of two strings.

    Meant for aggregated bounds (a handful of rows), not for every data row.
    """
    a, b = col_of(a), col_of(b)
    n = F.least(F.length(a), F.length(b))
    same = F.filter(F.sequence(F.lit(0), n),
                    lambda i: F.substring(a, 1, i) == F.substring(b, 1, i))
    return (F.size(same) - 1).cast("int")


def common_prefix(a: Column | str, b: Column | str) -> Column:
    """Longest common prefix of two strings; '' when either is null."""
    a, b = col_of(a), col_of(b)
    return F.coalesce(F.substring(a, 1, common_prefix_len(a, b)), F.lit(""))


def int_text_value(key: Column | str) -> Column:
    """The 32-bit integer a key is the canonical decimal text of, else null.

    Canonical text is what an integer prints as: an optional '-', digits, no
    leading zero, no '+', no spaces. '07', '+3', ' 4', '5.0' and '-0' are not.
    """
    k = col_of(key)
    n = k.try_cast("int")
    return F.when(n.cast("string") == k, n)


def numbered_key_match(key: Column | str, lowest: int, highest: int) -> Column:
    """True when the key is the canonical decimal text of a number in the domain.

    A small domain becomes an ``IN`` list, which Parquet filter pushdown
    understands; a wide one uses the integer test.
    """
    k = col_of(key)
    if highest < lowest:
        return F.lit(False)
    if highest - lowest < 1024:
        return k.isin([str(v) for v in range(lowest, highest + 1)])
    n = int_text_value(k)
    return n.isNotNull() & n.between(lowest, highest)


def utf8_bytes(c: Column | str) -> Column:
    """UTF-8 byte length of a string, 0 when null."""
    return F.coalesce(F.octet_length(col_of(c)), F.lit(0)).cast("bigint")


def is_white_space(ch: Column) -> Column:
    return ch.isin(list(WHITE_SPACE))


def has_edge_space(c: Column | str) -> Column:
    """First or last code point is Unicode White_Space."""
    k = col_of(c)
    return (F.length(k) > 0) & (is_white_space(F.substring(k, 1, 1))
                                | is_white_space(F.substring(k, -1, 1)))


def has_control(c: Column | str) -> Column:
    """Contains a C0 or C1 control character (U+0000-U+001F, U+007F-U+009F)."""
    return col_of(c).rlike("[\\x{0}-\\x{1F}\\x{7F}-\\x{9F}]")


def has_non_ascii(c: Column | str) -> Column:
    return col_of(c).rlike("[^\\x{0}-\\x{7F}]")


def has_astral(c: Column | str) -> Column:
    """Contains a code point above U+FFFF."""
    return col_of(c).rlike("[\\x{10000}-\\x{10FFFF}]")


def _strip_white_space(s: str) -> str:
    return s.strip(WHITE_SPACE)


@F.pandas_udf(BooleanType())
def is_not_nfc(s: pd.Series) -> pd.Series:
    """True when a string differs from its Unicode NFC form."""
    return s.map(lambda v: None if v is None else not unicodedata.is_normalized("NFC", v))


@F.pandas_udf(StringType())
def folded_key(s: pd.Series) -> pd.Series:
    """NFC, then leading and trailing White_Space removed, then lower case."""
    return s.map(lambda v: None if v is None
                 else _strip_white_space(unicodedata.normalize("NFC", v)).lower())


def hour_start(ts: Column | str) -> Column:
    """The start of the hour of a TIMESTAMP_NTZ value, with no time zone involved."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_start(ts: Column | str) -> Column:
    """Midnight of the Monday starting the week of a TIMESTAMP_NTZ value."""
    d = col_of(ts).cast("date")
    monday = F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))
    return monday.cast("timestamp_ntz")
