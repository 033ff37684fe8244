"""Daily CSV deliveries whose files differ in the order and the set of their columns.

Each file is read by its own header and may be compressed by gzip.  All values arrive as text and are then
fitted to the declared types one by one, so that a value that doesn't fit is
noticed and kept, never turned into a null.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewise.operators.snapshot import write_once
from drivewise.session import fresh_path
from drivewise.sources.tables import DRIVE_DAY_SCHEMA

#: What texts of each type look like; a cast alone would also take "2026" for a date.
FORMATS = {
    "bigint": r"^[+-]?[0-9]+$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$",
}
#: Stands for an empty field, apart from a quoted empty text.
EMPTY_FIELD = "\u0001"
BROKEN = "_broken_record"


def layouts(spark: SparkSession, folder: str) -> dict[tuple[str, tuple[str, ...]], list[str]]:
    """The files of a folder, also in its subfolders, by how their lines end and their column names.

    Only names of files and one line of each come to the driver.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.{csv,csv.gz}").text(folder, lineSep="\n")
    starts = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("line"))
    heads = starts.groupBy("path").agg(F.min_by("value", "line").alias("head"))
    found: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for row in heads.orderBy("path").toLocalIterator():
        head = row.head.removeprefix("\ufeff").removesuffix("\r")
        found.setdefault(("\r\n" if row.head.endswith("\r") else "\n", tuple(next(csv.reader([head]), []))), []).append(row.path)
    return found


def read_texts(spark: SparkSession, paths: list[str], newline: str, header: tuple[str, ...], columns: list[str]) -> DataFrame:
    """The rows of files with one header: `columns` as texts, null where the header lacks one, and `BROKEN`."""
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))] + [T.StructField(BROKEN, T.StringType())])
    rows = (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, quote='"', escape='"', nullValue=EMPTY_FIELD, emptyValue="", columnPruning=False)
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN, lineSep=newline)
        .csv(paths)
    )
    place = {name: i for i, name in reversed(list(enumerate(header)))}
    return rows.select(*(F.col(f"c{place[c]}").alias(c) if c in place else F.lit(None).cast("string").alias(c) for c in columns), BROKEN)


def fitted(name: str, kind: str) -> Column:
    """The text as a value of the type, or null if it isn't one."""
    if kind == "string":
        return F.col(name)
    return F.when(F.col(name).rlike(FORMATS[kind]), F.col(name).try_cast(kind))


def read_deliveries(spark: SparkSession, folder: str, schema: T.StructType = DRIVE_DAY_SCHEMA, stored: str | None = None) -> tuple[DataFrame, DataFrame]:
    """All rows of a folder of CSV files, as (readable, unreadable).

    Columns are matched by the names in each file's header; those that a file
    lacks are null, and unknown ones are ignored.  An empty field is null, a
    quoted empty text is an empty text, and texts are kept as they are.

    `unreadable` holds the rows with a missing or surplus field
    (`broken_record`) or a value that doesn't fit its type
    (`unreadable_<column>`), with all values as texts, the `record` if it was
    broken, and the `reason`.

    The files are parsed once, into one table at `stored` (by default a new
    folder) from which both parts are read.
    """
    kinds = {x.name: x.dataType.simpleString() for x in schema}
    texts = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*kinds, BROKEN]]))
    for (newline, header), paths in layouts(spark, folder).items():
        texts = texts.unionByName(read_texts(spark, paths, newline, header, list(kinds)))
    values = texts.select("*", *(fitted(name, kind).alias(f"{name}_value") for name, kind in kinds.items()))
    reason = F.when(F.col(BROKEN).isNotNull(), F.lit("broken_record"))
    for name, kind in kinds.items():
        if kind != "string":
            reason = reason.when(F.col(name).isNotNull() & F.col(f"{name}_value").isNull(), F.lit(f"unreadable_{name}"))
    parsed = values.withColumn("reason", reason).select(
        *(F.col(f"{name}_value").alias(name) for name in kinds),
        F.when(F.col("reason").isNotNull(), F.array(*kinds)).alias("texts"),
        F.col(BROKEN).alias("record"),
        "reason",
    )
    rows = write_once(parsed, stored or fresh_path(spark, "delivered"))
    unreadable = rows.where("reason is not null").select(*(F.col("texts")[i].alias(name) for i, name in enumerate(kinds)), "record", "reason")
    return rows.where("reason is null").select(*kinds), unreadable
