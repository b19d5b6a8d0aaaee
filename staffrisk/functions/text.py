"""Normalisation of raw codes and categories.

Raw exports pad codes with spaces (also no-break space U+00A0 and ideographic
space U+3000) and mix letter case. These expressions stay inside Spark's
generated code; no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends: ASCII white space, U+00A0 and U+3000.
_WS = " \t\n\x0b\f\r\u00a0\u3000"

# Canonical spellings of the education levels, matched without regard to case.
EDUCATION_LEVELS = ("HighSchool", "Associate", "Bachelor", "Master", "PhD", "Other")


def strip_ws(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(_WS))


def _null_if_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def normalise_code(c) -> Column:
    """Strip, upper-case; an empty result becomes null."""
    return _null_if_empty(F.upper(strip_ws(c)))


def normalise_label(c) -> Column:
    """Strip, lower-case; an empty result becomes null."""
    return _null_if_empty(F.lower(strip_ws(c)))


def normalise_gender(c) -> Column:
    g = normalise_code(c)
    return F.when(g.isin("F", "M"), g)


def normalise_education(c) -> Column:
    e = F.lower(strip_ws(c))
    out = F.lit(None).cast("string")
    for level in reversed(EDUCATION_LEVELS):
        out = F.when(e == F.lit(level.lower()), F.lit(level)).otherwise(out)
    return out


def parse_rating(c) -> Column:
    """Integer grade 1..5 from texts such as '4', ' 4 ' or '4.0'; anything else null."""
    x = strip_ws(c).try_cast("double")
    return F.when(x.isin(1.0, 2.0, 3.0, 4.0, 5.0), x.cast("int"))
