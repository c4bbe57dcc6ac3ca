"""Read the raw landing folder, which has one subfolder per source, each in its own format.

Files and folders whose names start with a dot or an underscore are markers and are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_replace,
    to_date,
    when,
)

from hiremill.functions.variants import split_json_array
from hiremill.sources.lake import scan_plain_paths
from hiremill.warehouse.files import Folder

_DATE_SEGMENT_PATTERN = r"/(\d{4}-\d\d-\d\d)/"


class Format(Enum):
    """Source format: JSON lines in ``<date>/<file>``, documents at any path, or ``<file>.csv``."""

    LINES = "lines"
    DOCUMENTS = "documents"
    CSV = "csv"


def check_layout(
    spark: SparkSession, folder: str, formats: Mapping[str, Format]
) -> None:
    """Validate the folder layout without opening any files.

    Raise if the root or a source folder is missing, or if a file matches no source's layout.
    """
    path = Folder(spark, folder).path_within()
    has_date_partition = (
        regexp_extract(path, f"^[^/]+{_DATE_SEGMENT_PATTERN}", 1)
        .try_cast("date")
        .isNotNull()
    )
    layout_checks = {
        Format.LINES: has_date_partition,
        Format.DOCUMENTS: lit(True),
        Format.CSV: path.rlike(r"(?i)^[^/]+/[^/]+\.csv(\.gz)?$"),
    }
    matches_layout = lit(False)
    for source, file_format in formats.items():
        Folder(spark, f"{folder}/{source}").must_exist()
        matches_layout |= path.startswith(f"{source}/") & layout_checks[file_format]
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    if invalid_path := files.select(F.min(when(~matches_layout, path))).first()[0]:
        raise ValueError(
            f"{folder} holds {invalid_path}, which fits the layout of no source"
        )


def scan_json(
    spark: SparkSession, folder: str, source: str, file_format: Format
) -> DataFrame:
    """Read a source's JSON strings, one per row, to materialize and pass to ``number_lines``."""
    if file_format is Format.LINES:
        return scan_plain_paths(spark, folder, [f"{folder}/{source}"])
    return _scan_documents(spark, folder, source)


def _scan_documents(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read each folder of documents as if it were one JSON-lines file, ordered by file name.

    An array yields one line per element. Any other document is one line, so a malformed one is
    quarantined whole. ``ds`` is the first date in the path, falling back to the arrival date.
    Each document is read by a single task and must stay well below 2 GB.
    """
    path = Folder(spark, folder).path_within()
    document = ltrim("value", lit("\ufeff"))
    elements = when(document.rlike(r"\A\s*\["), split_json_array(document))
    documents = spark.read.text(
        f"{folder}/{source}", wholetext=True, recursiveFileLookup=True
    )
    lines = documents.select(
        path.alias("path"),
        regexp_replace(path, "/[^/]*$", "").alias("object_key"),
        expr("convert_timezone('UTC', _metadata.file_modification_time) AS landed_at"),
        posexplode(coalesce(elements, array(document))).alias("_place", "line"),
    )
    path_date = regexp_extract("path", _DATE_SEGMENT_PATTERN, 1).try_cast("date")
    return lines.select(
        *("object_key", "landed_at", "line", "_place"),
        lit(source).alias("source"),
        coalesce(path_date, to_date("landed_at")).alias("ds"),
        expr("struct(object_key AS file, path AS start) AS _split"),
    )
