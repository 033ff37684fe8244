"""Table readers.

The drive-day panel is stored as Parquet (one file or a folder of files) or
delivered as a folder of daily CSV files.  Parquet reads keep column pruning
and filter pushdown; the CSV scan uses a pinned schema so no inference pass
runs over the data and a file whose header disagrees is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# SMART attribute numbers carried by the drive-day table, in column order.
# Each number N has smart_N_normalized first, then smart_N_raw.
SMART_ATTRIBUTE_IDS = [1, 3, 4, 5, 7, 9, 10, 12, 187, 188, 192, 193, 194, 197, 198, 199, 200, 240, 241, 242]


def _drive_day_schema() -> T.StructType:
    fields = [
        T.StructField("date", T.DateType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("capacity_bytes", T.LongType()),
        T.StructField("failure", T.LongType()),
    ]
    for n in SMART_ATTRIBUTE_IDS:
        fields.append(T.StructField(f"smart_{n}_normalized", T.LongType()))
        fields.append(T.StructField(f"smart_{n}_raw", T.LongType()))
    fields.append(T.StructField("ingest_ts", T.TimestampNTZType()))
    return T.StructType(fields)


DRIVE_DAY_SCHEMA = _drive_day_schema()


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a Parquet table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_drive_days(spark: SparkSession, base_dir: str, pinned: bool = False) -> DataFrame:
    """The raw drive-day readings.

    With ``pinned`` the declared schema is imposed on the Parquet read instead
    of taking the file footer's, so a delivery with a changed type fails at
    read time rather than flowing on.
    """
    reader = spark.read
    if pinned:
        reader = reader.schema(DRIVE_DAY_SCHEMA)
    return reader.parquet(table_path(base_dir, "drive_days"))


def read_drive_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model catalog: model, vendor, capacity_bytes, interface, introduced."""
    return read_table(spark, base_dir, "drive_models")


def read_smart_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SMART attribute dictionary."""
    return read_table(spark, base_dir, "smart_attributes")


def scan_drive_day_csv(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every ``*.csv`` file of a folder as one drive-day table.

    Each file has a header line; an empty field is null.  The schema is
    pinned (the declared drive-day schema by default) and headers are checked
    against it, so files whose columns are in another order are not silently
    misread.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .schema(schema or DRIVE_DAY_SCHEMA)
        .csv(f"{folder.rstrip('/')}/*.csv")
    )
