"""Read and write the data lake: raw job board JSON-lines files, partitioned by source and date.

Partitions are either ``<source>/<date>`` or Hive-style ``source=<source>/ds=<date>``. The jobs
write the latter.

A line is a *record* if it holds exactly one valid JSON object, *blank* if it is all whitespace,
and *unreadable* otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    split,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from hiremill.functions.aggregates import row_count
from hiremill.functions.dates import timestamp_ntz_literal
from hiremill.functions.text import is_blank
from hiremill.operators.joins import lookup
from hiremill.operators.sizing import materialize_if_large
from hiremill.scratch import materialize
from hiremill.sources.payloads import with_fields
from hiremill.sources.tables import read_table, create_scratch_warehouse
from hiremill.warehouse.files import Folder
from hiremill.warehouse.store import Warehouse
from hiremill.warehouse.tables import UNREADABLE_LINES, empty_dataframe

# Sort columns that define the arrival order of lines.
LANDING_ORDER = ("ds", "object_key", "line_no")

_HIVE_PARTITION_PATTERN = "source=([^/]*)/ds=([^/]*)"
_PLAIN_PARTITION_PATTERN = r"([^/]*)/(\d{4}-\d\d-\d\d)"

# Spark's partition folder name for a null source or date.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FILE_SCHEMA = "value STRING, source STRING, ds DATE"
_SCAN_SCHEMA = """
    object_key STRING, source STRING, ds DATE, landed_at TIMESTAMP_NTZ, line STRING,
    _split STRUCT<file STRING, start BIGINT>, _place BIGINT"""


def classify_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Add ``kind``, the given payload fields and ``vacancy_id`` ('' if missing) to each line."""
    kind = when(col("is_object"), "record").when(is_blank("line"), "blank")
    return (
        with_fields(lines, "line", "id", *fields)
        .withColumns(
            {"kind": kind.otherwise("unreadable"), "vacancy_id": expr("ifnull(id, '')")}
        )
        .drop("is_object", "id")
    )


def records(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the records with the given payload fields and ``vacancy_id`` ('' if missing)."""
    return classify_lines(lines, *fields).filter("kind = 'record'")


def sightings(lines: DataFrame, *fields: str) -> DataFrame:
    """Return the records with a non-empty ``vacancy_id``."""
    return classify_lines(lines, *fields).filter("vacancy_id <> ''")


def filter_landed_before(lines: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep the lines of files that had fully landed before the start of ``cutoff_date``."""
    file_stats = lines.groupBy("object_key").agg(
        F.max("landed_at").alias("last"), row_count("_lines")
    )
    landed_files = materialize_if_large(
        file_stats.filter(col("last") < timestamp_ntz_literal(cutoff_date)).drop("last")
    )
    return lookup(lines, landed_files, "object_key", how="inner", counts="_lines").drop(
        "_lines"
    )


def write_lines(
    lines: DataFrame, folder: str, order_by: list[str], *extra_partition_cols: str
) -> None:
    """Write ``line`` to a new folder as UTF-8, partitioned by source, date and any extra columns.

    Large partitions are split across several files, each sorted by the ``order_by`` columns.
    """
    partition_cols = ["source", "ds", *extra_partition_cols]
    sorted_df = lines.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *order_by
    )
    sorted_df.select("line", *partition_cols).write.partitionBy(*partition_cols).text(
        folder, lineSep="\n"
    )


def read_lines(
    spark: SparkSession, folder: str, source: str | None = None, ds: date | None = None
) -> DataFrame:
    """Read a lake folder with the ``lake_lines`` columns, optionally for one source and date."""
    return number_lines(materialize(scan_lines(spark, folder, source, ds)))


def scan_lines(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    ds: date | None = None,
    skip: Collection[date] = (),
) -> DataFrame:
    """Like ``read_lines`` without ``line_no``, which saves a pass over the files.

    Partitions are pruned to the requested source and date, excluding the dates in ``skip``.
    Raise if the folder is missing or contains anything outside the partition layout.
    """
    lake = Folder(spark, folder)
    lake.must_exist()
    partitions = lake.data_names("*/*")
    is_hive_style = any(partition.startswith("source=") for partition in partitions)
    pattern = _HIVE_PARTITION_PATTERN if is_hive_style else _PLAIN_PARTITION_PATTERN
    matches = {partition: re.fullmatch(pattern, partition) for partition in partitions}
    invalid_paths = [
        name for name in (".", *lake.data_names("*")) if lake.is_file(name)
    ]
    if invalid_paths := invalid_paths + [
        partition for partition in partitions if not matches[partition]
    ]:
        raise ValueError(
            f"{folder} holds {invalid_paths[0]}, which is no folder of a source and date"
        )
    selected_dates = (
        {str(ds)} if ds else {match[2] for match in matches.values()}
    ) - set(map(str, skip))
    paths = [
        f"{lake.root}/{partition}"
        for partition in partitions
        if matches[partition][2] in selected_dates
    ]
    if is_hive_style or not paths:
        return scan_paths(spark, folder, paths, source)
    return scan_plain_paths(spark, folder, paths, source)


def scan_plain_paths(
    spark: SparkSession, base_path: str, paths: list[str], source: str | None = None
) -> DataFrame:
    """Scan the lines under ``paths`` in a folder laid out as ``<source>/<date>/<file>``."""
    object_key = Folder(spark, base_path).path_within()
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    segments = split(object_key, "/")
    lines = lines.withColumns({"source": segments[0], "ds": segments[1].cast("date")})
    lines = lines if source is None else lines.filter(col("source") == source)
    return with_scan_positions(_with_file_metadata(lines, object_key))


def scan_paths(
    spark: SparkSession, base_path: str, paths: list[str], source: str | None = None
) -> DataFrame:
    """Scan the lines under ``paths`` in a folder with Hive-style source and date partitions."""
    if not paths:
        return empty_dataframe(spark, _SCAN_SCHEMA)
    lines = (
        spark.read.schema(_FILE_SCHEMA)
        .option("basePath", base_path)
        .text(paths, lineSep="\n")
    )
    if source is not None:
        lines = lines.filter(col("source") == source)
    return with_scan_positions(_with_file_metadata(lines))


def list_files(spark: SparkSession, base_path: str, paths: list[str]) -> DataFrame:
    """List non-empty files under ``paths`` without opening them, keyed the same way as a scan."""
    files = empty_dataframe(spark, _SCAN_SCHEMA)
    if paths:
        path = Folder(spark, base_path).path_within()
        non_empty_files = spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).filter("length > 0")
        files = _with_path_metadata(non_empty_files.withColumn("value", lit("")), path)
    return files.select("object_key", "source", "ds", "landed_at")


def stream_lines(reader: DataStreamReader, lake: Folder) -> DataFrame:
    """Stream the lines of files arriving in a lake folder.

    Apply ``with_scan_positions`` to each micro-batch to record line order. A file outside a source
    and date partition fails its batch.
    """
    path = lake.path_within()
    return _with_path_metadata(
        reader.text(lake.root, lineSep="\n", recursiveFileLookup=True), path
    )


def _with_path_metadata(lines: DataFrame, relative_path: Column) -> DataFrame:
    """Parse source and date from each file's path, so the layout need not be known in advance."""
    path = col("_path")
    hive_pattern = f"(?:^|/){_HIVE_PARTITION_PATTERN}/"
    plain_pattern = f"^{_PLAIN_PARTITION_PATTERN}/"
    layout_error = raise_error(
        concat(path, lit(" is in no folder of a source and date"))
    )

    def extract_partition_value(group_index: int) -> Column:
        raw_value = nullif(
            regexp_extract(path, hive_pattern, group_index),
            lit(_HIVE_DEFAULT_PARTITION),
        )
        decoded_value = try_url_decode(replace(raw_value, lit("+"), lit("%2B")))
        return (
            when(
                path.rlike(plain_pattern),
                regexp_extract(path, plain_pattern, group_index),
            )
            .when(path.rlike(hive_pattern), coalesce(decoded_value, raw_value))
            .otherwise(layout_error)
        )

    lines = lines.withColumn("_path", relative_path)
    lines = lines.withColumns(
        {
            "source": extract_partition_value(1),
            "ds": extract_partition_value(2).cast("date"),
        }
    )
    return _with_file_metadata(
        lines, when(path.rlike(plain_pattern), path).otherwise(_hive_object_key())
    )


def _hive_object_key() -> Column:
    return regexp_extract("_metadata.file_path", ".*/(source=.*)", 1)


def _with_file_metadata(
    lines: DataFrame, object_key: Column | None = None
) -> DataFrame:
    if object_key is None:
        object_key = _hive_object_key()
    return lines.withColumn("object_key", object_key).selectExpr(
        "object_key",
        "ifnull(source, '') AS source",
        "ds",
        "convert_timezone('UTC', _metadata.file_modification_time) AS landed_at",
        "value AS line",
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS _split",
    )


def with_scan_positions(lines: DataFrame) -> DataFrame:
    """Record each line's scan order in ``_place``. Must be applied before any shuffle."""
    return lines.withColumn("_place", monotonically_increasing_id())


def read_postings(
    warehouse: Warehouse, folder: str, source: str | None = None, ds: date | None = None
) -> DataFrame:
    """Read each record's id, title, company and skill count, and quarantine unreadable lines."""
    lines = scan_lines(warehouse.spark, folder, source, ds)
    is_unreadable = ~col("is_object") & ~is_blank("line")
    parsed_df = with_fields(lines, "line", "id", "title", "company", "skill_entries")
    parsed_df = materialize(
        parsed_df.withColumn("line", when(is_unreadable, col("line")))
    )
    with warehouse.release() as release:
        release.append_absent(
            UNREADABLE_LINES, number_lines(parsed_df).filter("line IS NOT NULL")
        )
    return parsed_df.filter("is_object").selectExpr(
        "source", "ds", "id AS vacancy_id", "title", "company", "skill_entries"
    )


def number_lines(materialized_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a materialized scan.

    Scan positions are consecutive within a split, so a per-split offset avoids shuffling the lines.
    """
    file_window = Window.partitionBy("_split.file").orderBy("_split.start")
    split_offsets = (
        materialized_df.groupBy("_split")
        .agg(count("*").alias("lines"), F.max("_place").alias("last_place"))
        .select(
            "_split",
            (F.sum("lines").over(file_window) - col("last_place")).alias("_shift"),
        )
    )
    return (
        lookup(materialized_df, materialize_if_large(split_offsets), "_split")
        .withColumn("line_no", expr("_place + _shift"))
        .drop("_split", "_place", "_shift")
    )


def ndjson_folder_scan_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the lake table to partitioned JSON-lines files and read the postings back."""
    warehouse = create_scratch_warehouse(spark, sf_dir)
    folder = f"{warehouse.root}/export"
    write_lines(
        read_table(spark, sf_dir, "lake_lines"), folder, ["object_key", "line_no"]
    )
    return read_postings(warehouse, folder)
