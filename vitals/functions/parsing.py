"""Column expressions that read the raw attribute texts of a health export.

Every attribute arrives as text, exactly as written in the XML.  These helpers
decide whether a text is a usable number, instant or date and convert it, all as
JVM-side expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


# Characters a finite decimal number may contain, surrounding white space included.
_NUMBER_CHARS = "0123456789+-.eE \t\n\r\f"


def to_number(c: Column | str) -> Column:
    """The number a text denotes, or NULL when it is not a finite decimal number.

    Surrounding white space is ignored.  Spark's own cast also accepts ``NaN``,
    ``Infinity``, type suffixes such as ``5d`` and hexadecimal forms, and turns
    overflowing exponents into infinity; a character check and a finiteness
    check reject those, as well as separators such as ``1,5``.  A character
    check is used instead of a regular expression because it is several times
    cheaper per row.
    """
    c = _col(c)
    d = c.try_cast("double")
    only_number_chars = F.length(F.translate(c, _NUMBER_CHARS, "")) == 0
    ok = only_number_chars & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf")))
    return F.when(ok, d)


def is_number(c: Column | str) -> Column:
    """True when the text is a finite decimal number, false otherwise (NULL is false)."""
    return to_number(c).isNotNull()


def to_instant(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[ ]+HHMM`` as an instant; NULL when it names no real time.

    The two fixed patterns are tried in turn (with and without the space before
    the offset); the formatter rejects impossible dates and times and any text
    before or after the pattern, so no regular expression is needed per row.
    """
    c = _col(c)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss Z")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ssZ")),
    )


def is_time(c: Column | str) -> Column:
    return to_instant(c).isNotNull()


def to_real_date(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` as a date; NULL for other shapes or impossible dates."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
