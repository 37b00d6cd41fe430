"""Decimal rounding that acts on the exact binary value of a double.

Reports round like Python's ``round``: the stored double is taken at its exact
binary value and ties go to the even neighbour, so 2.675 (stored just below)
gives 2.67 and 0.125 (an exact tie) gives 0.12.  Java's decimal formatter rounds
the same way, so ``format_number`` does the work on the JVM; commas are
stripped and the text is read back as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_exact(c: Column | str, digits: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(F.format_number(c, digits), ",", "")
    return F.when(c.isNotNull(), text.cast("double"))
