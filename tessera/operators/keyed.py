"""Running a table function once per key, on the executors, and collecting every key's rows.

``flat_map_keys`` spreads a key table over tasks and calls ``fn(key) -> iterable of row tuples``
for each key inside ``mapInArrow``; a key whose call raises gives one status row instead of
data rows, so one bad key never fails the job and the failures can be audited. ``table_function`` does
the same for a lateral join, where each row brings its own arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera._shipping import ship_by_value

ship_by_value(__name__)


def flat_map_keys(keys: DataFrame, key: str, fn: Callable[[object], Iterable[tuple]], schema: StructType | str,
                  tasks: int = 64) -> DataFrame:
    """Rows ``(key, ok, error, *fields)``: the rows ``fn`` returns for each key (``ok`` true), or
    one row per failed key with ``ok`` false, the error text, and null fields."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    out_schema = StructType([keys.schema[key]]).add("ok", "boolean").add("error", "string")
    for f in fields.fields:
        out_schema = out_schema.add(f.name, f.dataType, True)
    names = [f.name for f in fields.fields]

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            cols = {n: [] for n in arrow_schema.names}
            for k in batch.column(key).to_pylist():
                try:
                    rows = [tuple(r) for r in fn(k)]
                except Exception as err:
                    rows, failure = [], f"{type(err).__name__}: {err}"
                else:
                    failure = None
                if failure is not None:
                    cols[key].append(k)
                    cols["ok"].append(False)
                    cols["error"].append(failure)
                    for n in names:
                        cols[n].append(None)
                for r in rows:
                    cols[key].append(k)
                    cols["ok"].append(True)
                    cols["error"].append(None)
                    for n, v in zip(names, r):
                        cols[n].append(v)
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return keys.select(key).distinct().repartition(tasks, key).mapInArrow(run, out_schema)


def table_function(fn: Callable[..., Iterable[tuple]], schema: str):
    """``fn`` as a table function for ``df.lateralJoin(function(F.col("x").outer()))``.

    It gives ``ok`` (true) and ``failure`` (null) with the fields of every row that ``fn`` returns. A call
    that raises gives one row with ``ok`` false, the error's text as ``failure`` and null fields.
    """
    empty = (None,) * len(StructType.fromDDL(schema))

    class Call:
        def eval(self, *arguments):
            try:
                rows = [tuple(r) for r in fn(*arguments)]
            except Exception as err:
                yield (False, f"{type(err).__name__}: {err}", *empty)
            else:
                for row in rows:
                    yield (True, None, *row)

    return F.udtf(Call, returnType=f"ok boolean, failure string, {schema}", useArrow=True)
