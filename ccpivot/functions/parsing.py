"""Strict parsing of text lines into longs, as column expressions.

All patterns end in ``\\z`` rather than ``$``: Java's ``$`` also matches
before a final line terminator, so ``'5\\r'`` would pass ``^[0-9]+$``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, the whole field.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# A trial log line: seed, one colon, disagreements; ASCII digits only.
TRIAL_LINE = r"^([0-9]+):([0-9]+)\z"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def long_or_null(text: Column, pattern: str = SIGNED_DIGITS) -> Column:
    """The field as a bigint, or NULL when it is not a whole decimal integer within 64 bits.

    The pattern rejects spaces, quotes, decimals and empty fields; ``try_cast``
    rejects values beyond the signed 64-bit range.
    """
    return F.when(text.rlike(pattern), text.try_cast("long"))


def edge_line_ends(line: Column) -> tuple[Column, Column]:
    """The two endpoints of a ``u,v[,...]`` line, each NULL when malformed.

    Fields after the second are ignored, however long; a line with fewer than
    two fields gives NULL ends.
    """
    parts = F.split(strip_one_cr(line), ",", 3)
    return long_or_null(F.get(parts, 0)), long_or_null(F.get(parts, 1))


def trial_line_fields(line: Column) -> tuple[Column, Column]:
    """Seed and disagreements of a ``seed:disagreements`` line, NULL when malformed."""
    body = strip_one_cr(line)
    ok = body.rlike(TRIAL_LINE)
    seed = F.when(ok, F.regexp_extract(body, TRIAL_LINE, 1).try_cast("long"))
    score = F.when(ok, F.regexp_extract(body, TRIAL_LINE, 2).try_cast("long"))
    return seed, score
