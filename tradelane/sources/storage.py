"""Catalog tables, batch folders and snapshot swaps for the master, views and live tables.

Layouts used by the jobs:

* **Batch-folder tables** (master, quarantine): a catalog table whose location
  holds one sub-folder per ingest batch, read with ``recursiveFileLookup``. A
  batch writes its own folder in overwrite mode, so replaying a batch after a
  failure rewrites the same rows instead of appending them twice.
* **Snapshot tables** (live quotes, serving copy, normalised master): a new
  version is written to a fresh folder and the table is re-pointed with
  ``ALTER TABLE ... SET LOCATION``, so readers see the old or the new rows,
  never a mix, and a plan never overwrites the files it reads.
* **Views**: plain Parquet folders replaced in full, or partitioned by date and
  replaced per date with dynamic partition overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelane.schemas import MASTER_DDL

# Spark's Avro file format, addressed by class name so no short-name registration is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

FORMATS = {"parquet": "parquet", "avro": AVRO_FORMAT, "orc": "orc"}


def storage_format(fmt: str) -> str:
    """The data source name for ``parquet``, ``avro`` or ``orc`` (or a class name)."""
    return FORMATS.get(fmt.lower(), fmt)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_table_if_absent(
    spark: SparkSession, name: str, ddl: str, location: str, fmt: str = "parquet", nested: bool = True
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` at ``location``; an existing table is left untouched."""
    options = "OPTIONS (recursiveFileLookup 'true')" if nested else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING {storage_format(fmt)} "
        f"{options} LOCATION '{location}'"
    )


def create_master_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Ensure the master trade table exists with its declared columns, in Parquet or Avro."""
    create_table_if_absent(spark, name, MASTER_DDL, location, fmt)


def table_schema_rows(spark: SparkSession, name: str) -> DataFrame:
    """A table's columns as rows: col_name, data_type (Spark simple names), position from 0."""
    fields = spark.table(name).schema.fields
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(fields)],
        "col_name string, data_type string, position int",
    )


def table_location(spark: SparkSession, name: str) -> str:
    """The storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == "Location")
    return rows.first()["data_type"]


def table_format(spark: SparkSession, name: str) -> str:
    """The data source of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == "Provider")
    return rows.first()["data_type"]


def write_table_batch(spark: SparkSession, df: DataFrame, name: str, batch_tag: str) -> None:
    """Write one batch into its own folder of a batch-folder table (idempotent per tag)."""
    location = table_location(spark, name)
    columns = spark.table(name).columns
    df.select(*columns).write.format(table_format(spark, name)).mode("overwrite").save(
        f"{location.rstrip('/')}/{batch_tag}"
    )
    spark.catalog.refreshTable(name)


def append_rows(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by name."""
    columns = spark.table(name).columns
    df.select(*columns).write.insertInto(name)
    spark.catalog.refreshTable(name)


def replace_table_snapshot(spark: SparkSession, name: str, rows: DataFrame, version: str | None = None) -> str:
    """Write ``rows`` as a new version folder of ``name`` and switch the table to it.

    The version folder sits beside the current location; passing the same
    ``version`` again (a replayed batch) rewrites the same folder.
    """
    current = table_location(spark, name).rstrip("/")
    base = current.rsplit("/", 1)[0] if "/_v-" in current else current + "_versions"
    target = f"{base}/_v-{version or uuid.uuid4().hex[:12]}"
    columns = spark.table(name).columns
    fmt = table_format(spark, name)
    rows.select(*columns).write.format(fmt).mode("overwrite").save(target)
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of a folder's entries in order, on whatever file system it lies; none if it is missing."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in fs.listStatus(target)) if fs.exists(target) else []


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder a new place on the same file system; nothing may lie there yet."""
    jvm = spark.sparkContext._jvm
    source, to = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(target)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(source, to):
        raise FileExistsError(f"cannot move {path} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote during this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def write_view(df: DataFrame, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Replace a view in full: conform to ``schema``, sort by ``keys``, write Parquet."""
    df.to(schema).orderBy(*keys).write.mode("overwrite").parquet(path)


def read_view(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored view back under its declared schema."""
    return spark.read.schema(schema).parquet(path)


def write_by_date(df: DataFrame, path: str, replace_dates_only: bool = True) -> None:
    """Write rows partitioned by ``date``; with ``replace_dates_only`` only the dates present are replaced."""
    replaced = "dynamic" if replace_dates_only else "static"
    df.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("date").parquet(path)
