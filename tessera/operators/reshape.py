"""Column selection, renaming and reshaping that the analyses share.

All of these rewrite the plan only: column lists are worked out from the schema on the driver,
and the row work stays in native expressions (``explode``, ``unpivot``, ``pivot``).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tessera.functions.text import trim_unicode


def select_by_pattern(df: DataFrame, pattern: str | None = None, numeric: bool = False,
                      keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus those whose name matches ``pattern`` (case-sensitive search) and, when
    ``numeric``, whose type is numeric; schema order is kept."""
    rx = re.compile(pattern) if pattern else None
    chosen = [f.name for f in df.schema.fields
              if f.name in keep or ((rx is None or rx.search(f.name))
                                    and (not numeric or isinstance(f.dataType, NumericType)))]
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def conform_columns(df: DataFrame, renames: Mapping[str, str] | None = None,
                    required: Mapping[str, DataType | str] | None = None) -> DataFrame:
    """Rename ``old -> new`` where ``old`` exists, then add each missing required column as a typed null."""
    present = {k: v for k, v in (renames or {}).items() if k in df.columns}
    out = df.withColumnsRenamed(present) if present else df
    missing = {c: F.lit(None).cast(t) for c, t in (required or {}).items() if c not in out.columns}
    return out.withColumns(missing) if missing else out


def snake_name(name: str) -> str:
    """A snake_case name: camel case split, non-alphanumerics to ``_``, a leading digit prefixed ``x``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    if not s:
        s = "x"
    return "x" + s if s[0].isdigit() else s


def unique_names(names: Iterable[str]) -> list[str]:
    """Snake-case names made unique by suffixing repeats ``_2``, ``_3``, … in order."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        base = snake_name(n)
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def clean_names(df: DataFrame) -> DataFrame:
    return df.toDF(*unique_names(df.columns))


def union_by_name(frames: Iterable[DataFrame | None]) -> DataFrame | None:
    """Append tables by column name, filling columns a table lacks with nulls; absent inputs are skipped."""
    present = [f for f in frames if f is not None]
    if not present:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present)


def unnest_prefixed(df: DataFrame, col: str, prefix: str | None = None, sep: str = "_") -> DataFrame:
    """One row per element of an array of structs, its fields named ``<prefix><sep><field>``; rows
    with an empty or null array are dropped."""
    prefix = prefix or col
    element = df.schema[col].dataType.elementType
    rest = [c for c in df.columns if c != col]
    exploded = df.select(*rest, F.explode(col).alias("_e"))
    return exploded.select(*rest, *[F.col(f"_e.`{f.name}`").alias(f"{prefix}{sep}{f.name}") for f in element.fields])


def split_rows(df: DataFrame, col: str, sep: str = ",", trim: bool = True) -> DataFrame:
    """One row per ``sep``-delimited token of ``col`` (null text gives one null row)."""
    token = F.explode_outer(F.split(F.col(col), re.escape(sep)))
    out = df.withColumn(col, token)
    return out.withColumn(col, trim_unicode(col)) if trim else out


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], names_to: str = "name",
            values_to: str = "value", drop_nulls: bool = False) -> DataFrame:
    """Wide to long: one row per id row and value column."""
    long = df.unpivot(list(ids), list(values), names_to, values_to)
    return long.where(F.col(values_to).isNotNull()) if drop_nulls else long


def items_to_record(df: DataFrame, entity: Sequence[str], item: str, value: str,
                    items: Mapping[str, str]) -> DataFrame:
    """One record per entity from item/value rows: ``items`` maps an item label to its output
    column; the first value per item wins (by smallest value text)."""
    keyed = df.where(F.col(item).isin(*items.keys()))
    wide = keyed.groupBy(*entity).pivot(item, list(items.keys())).agg(F.min(value))
    return wide.select(*entity, *[F.col(f"`{k}`").alias(v) for k, v in items.items()])
