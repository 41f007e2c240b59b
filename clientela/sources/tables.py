"""Readers for landed exports and writers for stage tables.

Parquet landings are read with the export's explicit schema, so a file with a
drifted type fails loudly instead of silently changing the plan, and column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from . import schemas
from .records import cut_records


def table_path(folder: str, name: str) -> str:
    """Location of a landed table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed export ``name`` from ``folder`` under its explicit schema."""
    return read_parquet(spark, table_path(folder, name), schemas.BY_NAME.get(name))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of all JSON files in ``path``, each one array of records or one record after another.

    Several tasks read one large file, even if it has no line breaks.  Records are flat: their
    values are texts, numbers, truth values or null.  Texts stay as written, and numbers in text
    columns too.  A field that is null or absent gives NULL; a record that can't be read fails the job.
    """
    def quotes(text: Column) -> Column:
        # Of the quotes in a text, those after a backslash don't end it.
        return F.regexp_count(F.regexp_replace(text, r"\\.", F.lit("")), F.lit('"'))

    records = cut_records(spark, path, "}", quotes).where(F.contains("record", F.lit("{")))
    # Times without a zone are read as text first, which keeps all their digits.
    texts = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType) for f in schema])
    body = F.concat(F.regexp_replace("record", r"\A[\s,\[\]\x{FEFF}]+", ""), F.lit("}"))
    parsed = records.select(F.from_json(body, texts, {"mode": "FAILFAST"}).alias("r"))
    return parsed.select(*[F.col("r")[f.name].cast(f.dataType).alias(f.name) for f in schema])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a stage table as Parquet, replacing the previous one."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
