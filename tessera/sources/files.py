"""Plain file tables: header CSV with an ``NA`` null marker, nested JSON documents, and a result
materialised once in shared storage and reused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.landing import land_once


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             null_value: str = "NA") -> DataFrame:
    """Header CSV; ``NA`` and empty fields are null; quotes are doubled inside quoted fields.

    With ``schema`` the types are declared (no inference pass over the data); without it they are
    inferred, which reads the files twice.
    """
    reader = (spark.read.option("header", True).option("nullValue", null_value).option("quote", '"')
              .option("escape", '"').option("multiLine", True))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def sink_csv(df: DataFrame, path: str, null_value: str = "NA", mode: str = "errorifexists") -> None:
    """Write header CSV files (one per partition) with ``NA`` for null."""
    (df.write.mode(mode).option("header", True).option("nullValue", null_value).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def scan_json_files(spark: SparkSession, folder: str, schema: StructType | str, glob: str = "*.json",
                    multi_line: bool = True) -> DataFrame:
    """Every JSON document in ``folder`` whose file name matches ``glob``, with a declared schema;
    the source file name is kept in ``source_file``."""
    return (spark.read.schema(schema).option("multiLine", multi_line).option("pathGlobFilter", glob)
            .json(folder).withColumn("source_file", F.col("_metadata.file_name")))


def materialize_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` unless a committed copy exists there; return the stored table."""
    return land_once(df, folder)[0]


def scan_csv_by_header(spark: SparkSession, path: str, schema: StructType | str, null_value: str = "NA") -> DataFrame:
    """Header CSV files whose columns may stand in another order in each file.

    Every file's columns are found by its own header line, then cast to ``schema``; a value of another
    type fails the run. ``NA`` is null, and all other text stays as it is, the empty text included.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    cells = F.array(*[F.col(f"_c{i}") for i in range(len(fields))])
    raw = (spark.read.schema(", ".join(f"_c{i} string" for i in range(len(fields)))).option("nullValue", null_value)
           .option("quote", '"').option("escape", '"').option("multiLine", True).csv(path)
           .select(F.col("_metadata.file_path").alias("file"), cells.alias("cells")))
    # Only a header line holds exactly the column names.
    header = F.array_sort("cells") == F.array(*[F.lit(n) for n in sorted(f.name for f in fields)])
    headers = raw.where(header).select("file", F.col("cells").alias("names")).dropDuplicates(["file"])
    return raw.where(~F.coalesce(header, F.lit(False))).join(headers, "file").select(*[
        F.get("cells", (F.array_position("names", f.name) - 1).cast("int")).cast(f.dataType).alias(f.name) for f in fields])
