"""Column expressions that clean text fields of raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing value in raw order tables, matched exactly.
MISSING_TOKENS = ("", "null")

# Letters and white space that surround a number with its unit ("12.4 km", "20mins").
UNIT_PATTERN = r"[\p{L}\s]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL where the text equals one of ``tokens`` exactly, else the text itself."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def id_list(c, sep: str = ",") -> Column:
    """Split a text list of ids into ``array<int>``, pieces trimmed of spaces.

    NULL stays NULL. Order and repeats are kept. A piece that is not a number
    becomes a NULL element instead of failing the whole job. Apply
    :func:`null_tokens` first, since splitting an empty text gives one empty
    piece.
    """
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.transform(F.split(c, sep), lambda x: F.trim(x).try_cast("int")),
    )


def strip_units(c) -> Column:
    """The text with letters and white space removed ("12.4 km" -> "12.4")."""
    return F.regexp_replace(_col(c), UNIT_PATTERN, "")


def number_with_unit(c, type_: str) -> Column:
    """Read the number in a text such as "12.4km" or "20 minutes" as ``type_``.

    NULL when the text is NULL or is not a number once the units are gone.
    """
    stripped = strip_units(c)
    return F.when(stripped != "", stripped).try_cast(type_)
