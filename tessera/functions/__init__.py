"""Column expressions. Every function takes and returns ``pyspark.sql.Column`` and stays JVM-side."""

from tessera.functions.text import (build_key_url, clean_list_string, clean_text, lower_trim, slug,
                                    squash_spaces, strip_uri_prefix, title_case, trim_unicode)
from tessera.functions.numbers import (is_decimal_text, numeric_or_zero, parse_digits,
                                       parse_first_number, parse_grouped_integer, safe_double,
                                       safe_long, year_prefix)
from tessera.functions.dates import parse_date_multi, month_label, parse_iso_timestamp

__all__ = [
    "build_key_url", "slug", "clean_list_string", "clean_text", "lower_trim", "strip_uri_prefix", "title_case", "trim_unicode",
    "squash_spaces", "is_decimal_text", "numeric_or_zero", "parse_digits", "parse_first_number",
    "parse_grouped_integer", "safe_double", "safe_long", "year_prefix", "parse_date_multi",
    "month_label", "parse_iso_timestamp",
    
]
