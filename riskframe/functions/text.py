"""Identifier and free-text expressions."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

# Word tokens: maximal runs of two or more letters, digits or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def composite_key(doc_type: str | Column, doc_number: str | Column, sep: str = "-") -> Column:
    """``type + '-' + number`` as stored; null if either part is null."""
    return F.concat(col(doc_type).cast("string"), F.lit(sep), col(doc_number).cast("string"))


def zero_pad_id(c: str | Column, width: int = 8) -> Column:
    """Left-pad with zeros to ``width``; a leading sign stays first; never truncates."""
    c = col(c).cast("string")
    signed = c.startswith("+") | c.startswith("-")
    padded_signed = F.concat(F.substring(c, 1, 1), F.lpad(F.substring(c, 2, 1 << 30), width - 1, "0"))
    return (
        F.when(F.length(c) >= width, c)
        .when(signed, padded_signed)
        .otherwise(F.lpad(c, width, "0"))
    )


def geo_prefix(code: str | Column) -> Column:
    """District prefix of a 5- or 6-digit code.

    Above 100000: its first four digits; below: ``'0'`` plus its first three; exactly
    100000 or null gives null.
    """
    code = col(code)
    s = code.cast("bigint").cast("string")
    return (
        F.when(code > 100000, F.substring(s, 1, 4))
        .when(code < 100000, F.concat(F.lit("0"), F.substring(s, 1, 3)))
    )


def clean_text(c: str | Column) -> Column:
    """Delete ``(``, ``)`` and ``-``; turn ``/`` into a space."""
    return F.translate(col(c), "/()-", " ")


def word_tokens(c: str | Column) -> Column:
    """Array of lower-cased word tokens of cleaned text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(clean_text(c)), F.lit(TOKEN_PATTERN), 0)
