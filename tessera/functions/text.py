"""Text cleaning expressions.

Title case follows word boundaries rather than spaces: a word is a maximal run of letters,
digits and apostrophes, so ``MIAMI-DADE`` becomes ``Miami-Dade`` and ``O'NEIL`` becomes
``O'neil``. Spark's ``initcap`` only breaks on spaces, so the text is split into words and
single separator characters, each piece is capitalised, and the pieces are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._util import as_col

# A character that is not part of a word (letters, combining marks, digits, apostrophe).
_NOT_WORD = r"[^\p{L}\p{M}\p{N}']"
# Split before and after every separator character, and after apostrophes that open a word.
_WORD_SPLIT = rf"(?<={_NOT_WORD})|(?={_NOT_WORD})|(?<=(?:^|{_NOT_WORD})'{{1,9}})"
# Leading or trailing Unicode white space, tabs included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_unicode(col) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` alone leaves tabs)."""
    return F.regexp_replace(as_col(col), _EDGE_SPACE, "")


def squash_spaces(col) -> Column:
    """Make every run of white space one space and trim the ends."""
    return trim_unicode(F.regexp_replace(as_col(col), r"(?U)\s+", " "))


def title_case(col) -> Column:
    """Lower-case every letter except the first character of each word, which is upper-cased.

    Apostrophes in front of a word don't count, so ``'TWAS`` becomes ``'Twas``. A first character without a single upper-case form, such as ``ß``, stays as it is.
    """
    pieces = F.split(F.lower(as_col(col)), _WORD_SPLIT)
    first = lambda p: F.substring(p, 1, 1)
    raised = lambda p: F.when(F.length(F.upper(first(p))) == 1, F.upper(first(p))).otherwise(first(p))
    capitalised = F.transform(pieces, lambda p: F.concat(raised(p), F.substring(p, 2, 1 << 30)))
    return F.array_join(capitalised, "")


def clean_text(col) -> Column:
    """Trim, then title-case. Null stays null; all-blank text becomes the empty string."""
    return title_case(trim_unicode(col))


def lower_trim(col) -> Column:
    """Lower-case and trim Unicode white space."""
    return F.lower(trim_unicode(col))


def strip_uri_prefix(col) -> Column:
    """Keep the text after the last colon of a URI such as ``media:track:abc`` (whole text if none)."""
    return F.substring_index(as_col(col), ":", -1)


def clean_list_string(col) -> Column:
    """Turn list text such as ``['A', 'B']`` into ``A,B``; apostrophes and quotes are removed."""
    c = F.regexp_replace(as_col(col), r"^\s*\[|\]\s*$", "")
    c = F.regexp_replace(c, r"['\"]", "")
    c = F.regexp_replace(c, r"\s*,\s*", ",")
    return trim_unicode(c)


def slug(col, sep: str = "_") -> Column:
    """Key text for URLs: white space runs become ``sep`` (``New York`` gives ``New_York``)."""
    return F.regexp_replace(trim_unicode(col), r"(?U)\s+", sep)


def build_key_url(base: str, *parts) -> Column:
    """``base`` followed by URL-encoded parts joined with ``/``."""
    return F.concat(F.lit(base), F.concat_ws("/", *[F.url_encode(as_col(p)) for p in parts]))
