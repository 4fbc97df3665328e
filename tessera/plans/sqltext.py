"""Building blocks for the plain-SQL statements (DuckDB dialect) that state what some analyses
return. The analyses themselves run on Spark; these statements exist so that a second, independent
engine can recompute the same answers over the same raw tables in tests.
"""

from __future__ import annotations

# Unicode white space as the Spark side trims it: ASCII space and controls, NEL and separators.
_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"
# A character that ends a word for title casing: no letter, mark, digit or apostrophe.
_NOT_WORD = r"[^\p{L}\p{M}\p{N}'']"


def trim_sql(expr: str) -> str:
    """Strip leading and trailing Unicode white space."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def title_sql(expr: str) -> str:
    """Lower-case every letter except the first character of each word, which is upper-cased."""
    return (f"array_to_string(list_transform(range(1, length({expr}) + 1), lambda i: "
            f"CASE WHEN regexp_matches(substr({expr}, 1, i - 1), '(^|{_NOT_WORD})''*$') "
            f"THEN upper(substr({expr}, i, 1)) ELSE lower(substr({expr}, i, 1)) END), '')")


def clean_sql(expr: str) -> str:
    """Trim, then title-case; null stays null."""
    return f"CASE WHEN {expr} IS NULL THEN NULL ELSE {title_sql(trim_sql(expr))} END"


def num_sql(expr: str) -> str:
    """A double with NaN read as null."""
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"
