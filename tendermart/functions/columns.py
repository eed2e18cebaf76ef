"""Column expressions shared by every source shape.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. The one exception is Unicode NFC composition, which Spark
does not offer; it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tendermart.model import AMOUNT_TYPE

# Python helpers of this module run inside executor tasks; ship them with
# the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as Python's str.strip() sees it: Unicode white space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f\x85]"
_RUN_RE = rf"(?U){_WS}+"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as a character set, for `btrim`, which trims a set
# of characters without a regular expression: tab to carriage return, the
# four information separators, space, next line, no-break space, ogham
# space, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
_WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
             "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def clean_text(c: Column | str) -> Column:
    """Trim outer white space; empty text becomes null. Inner text is kept."""
    return F.nullif(F.btrim(col_(c).cast("string"), F.lit(_WS_CHARS)), F.lit(""))


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse inner runs of white space to one space; empty is null."""
    return F.nullif(F.regexp_replace(F.btrim(col_(c), F.lit(_WS_CHARS)), _RUN_RE, " "), F.lit(""))


# --- ids ---------------------------------------------------------------------


def child_prefix(prefix: Column | str, kind: str) -> Column:
    """Item and award prefixes: the process prefix without trailing hyphens,
    then '-ITEM-' or '-AWARD-'."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(F.regexp_replace(p, "-+$", ""), F.lit(f"-{kind}-"))


def stable_id(prefix: Column | str, *parts: Column | str, width: int = 12) -> Column:
    """Prefixed id from the first `width` upper-case hex digits of SHA-256 over
    the parts joined by '|' (null parts as empty text)."""
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    joined = F.array_join(F.array(*[col_(x).cast("string") for x in parts]), "|", "")
    return F.concat(p, F.upper(F.substring(F.sha2(joined, 256), 1, width)))


def entity_id(*parts: Column | str) -> Column:
    """Surrogate entity id: a 64-bit hash of the creating tier and probe key."""
    return F.xxhash64(*[col_(x) for x in parts])


# --- Unicode -----------------------------------------------------------------


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def may_need_composing(c: Column | str) -> Column:
    """Whether text holds characters from U+0300 on; without them it is NFC as it stands."""
    return F.coalesce(col_(c).rlike(r"[^\x{0}-\x{2FF}]"), F.lit(False))


def normalise_name(c: Column | str) -> Column:
    """NFC, outer white space removed, inner runs collapsed; blank is null.
    Case, accents and punctuation are kept. Python gets only names that may need composing."""
    text = col_(c)
    return collapse_ws(F.coalesce(_nfc(F.when(may_need_composing(text), text)), text))


def _fold_table() -> tuple[str, str]:
    """All characters that decompose to one other character plus combining
    marks, generated from the Unicode database (planes 0 to 2)."""
    src, dst = [], []
    for ch in map(chr, range(0x80, 0x30000)):
        base = [x for x in unicodedata.normalize("NFD", ch) if not unicodedata.category(x).startswith("M")]
        if len(base) == 1 and base[0] != ch:
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


def strip_accents(c: Column | str) -> Column:
    """Remove accents: composed letters map to their base letter and any
    remaining combining mark (decomposed input) is dropped."""
    return F.regexp_replace(F.translate(col_(c), _FOLD_FROM, _FOLD_TO), r"\p{M}", "")


def fold_accents(c: Column | str) -> Column:
    """Search form of a name: accents removed, lower case, white space
    collapsed; null gives ''."""
    return F.coalesce(collapse_ws(F.lower(strip_accents(col_(c)))), F.lit(""))


# --- amounts -----------------------------------------------------------------

_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_amount(c: Column | str, drop_commas: bool = True) -> Column:
    """Text to decimal(38,6); null when blank or not a plain decimal number.
    The relational form removes thousands commas first."""
    t = clean_text(c)
    if drop_commas:
        t = F.regexp_replace(t, ",", "")
    # What does not match becomes empty text, which is no number; the text is worked out once.
    return F.regexp_extract(t, _NUMBER_RE, 0).try_cast(AMOUNT_TYPE)


def variant_amount(v: Column | str) -> Column:
    """A JSON amount held as variant to decimal(38,6): any JSON number, with an
    exponent or not, or text that is a plain decimal number."""
    v = col_(v)
    number = F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    plain = clean_text(F.try_variant_get(v, "$", "string")).rlike(_NUMBER_RE)
    return F.when(number | plain, F.try_variant_get(v, "$", AMOUNT_TYPE))


def amount_text(c: Column | str) -> Column:
    """Plain text of a decimal with six places, as used in issue rows."""
    return col_(c).cast(AMOUNT_TYPE).cast("string")


# --- times -------------------------------------------------------------------

_REL_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_REL_TIME = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2}(\.\d+)?)?$"


def parse_relational_time(c: Column | str) -> Column:
    """Relational date text in four formats, read as UTC instants:
    date and time with a fraction (cut to microseconds), date and time,
    ISO date, and day/month/year. Anything else, or an impossible date,
    gives null.

    Day/month/year is put into ISO order. Spark's own parser, which is much faster than a
    pattern, then reads what has one of the other three shapes; it would take more than these."""
    t = F.regexp_replace(collapse_ws(c), _REL_DMY, "$3-$2-$1")
    return F.try_to_timestamp(F.regexp_extract(t, _REL_TIME, 0))


_ISO_RE = (
    r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|z|[+-]\d{2}:?\d{2})?)?$"
)


def parse_iso_time(c: Column | str) -> Column:
    """ISO 8601 date-time with 'Z' or a +-HH:MM offset, optional fraction, to a
    UTC instant. No zone reads as UTC; a date alone is UTC midnight. The
    shape is checked first; Spark's own instant parser then rejects
    impossible dates and cuts fractions to microseconds."""
    t = clean_text(c)
    return F.when(t.rlike(_ISO_RE), F.try_to_timestamp(t))


_DMY_TIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AaPp][Mm]$"


def parse_listing_time(c: Column | str) -> Column:
    """Day-first listing date with an optional 12-hour time, as UTC.
    A space before AM/PM is required."""
    t = collapse_ws(c)
    return F.when(
        t.rlike(_DMY_TIME), F.try_to_timestamp(F.upper(t), F.lit("d/M/yyyy h:m:s a"))
    ).when(t.rlike(_REL_DMY), F.try_to_timestamp(t, F.lit("d/M/yyyy")))


def time_text(c: Column | str) -> Column:
    """ISO text of a UTC instant, as used in issue rows."""
    return F.date_format(col_(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
