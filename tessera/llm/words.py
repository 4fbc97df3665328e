"""Word splitting and small DataFrame helpers shared by the text operators.

Both splitters work on UTF-8 bytes: one ``bytes.translate`` lower-cases A-Z and blanks separators,
and ``split`` does the rest, so a word costs tens of nanoseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera._shipping import ship_by_value

ship_by_value(__name__)

# Letters, digits and every non-ASCII byte form words; all other ASCII characters separate them.
_ALNUM = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: The same rule for Spark's regular expressions, on text whose A-Z are already lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; null and empty give none."""
    return (text or "").encode("utf-8", "replace").translate(_ALNUM).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space; null and empty give none."""
    return (text or "").encode("utf-8", "replace").lower().split()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving other alphabets as they are."""
    return F.translate(text, _UPPER, _LOWER)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not use (names compare caselessly)."""
    used = {c.lower() for c in df.columns}
    while stem.lower() in used:
        stem += "_"
    return stem


def in_fold(key: Column, parts: int, part: int) -> Column:
    """True where crc32 of the key's text, modulo ``parts``, is ``part``; a null key is in no fold."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))
