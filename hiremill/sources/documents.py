"""Read and write whole-file JSON documents, each holding a posting or an array of postings.

These files are not splittable, so each is handled by a single task and must stay below 2 GB.
Files are processed in parallel. Use JSON lines (``hiremill.sources.lake``) for bulk data.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    exists,
    from_json,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from hiremill.functions.variants import as_text, may_be_respelled, quote_numbers
from hiremill.session import apply_required_settings
from hiremill.sources.payloads import with_fields
from hiremill.warehouse.files import Folder
from hiremill.warehouse.tables import empty_dataframe

_POSTINGS_SCHEMA = "ARRAY<STRUCT<id VARIANT, job_title VARIANT, name VARIANT>>"


def write_documents(lines: DataFrame, folder: str) -> None:
    """Write each lake file's records, in line order, as one JSON array in a new folder.

    The array is streamed one record per line, never built in memory. A file without records
    produces an empty array.
    """
    file_window = Window.partitionBy("object_key").orderBy("line_no")
    is_record = col("is_object")
    json_fragment = concat_ws(
        "",
        when(lag("line_no").over(file_window).isNull(), "["),
        when(is_record & (count_if(is_record).over(file_window) > 1), ","),
        when(is_record, col("line")),
        when(lead("line_no").over(file_window).isNull(), "]"),
    )
    # Use a fixed partition count: write time for small files depends on file count, not size.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = with_fields(lines, "line").repartition(
        num_partitions, "object_key"
    )
    writer = partitioned_df.select("object_key", json_fragment).write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("object_key").text(folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents under a path into one row per posting: file, position, id and title.

    ``object_key`` is the file's relative path, or its original name for ``write_documents``
    output. The read fails if the path is missing or a document is neither an object nor an array
    of objects; nothing is skipped silently.
    """
    input_folder = Folder(apply_required_settings(spark), folder)
    schema = "value STRING, object_key STRING"
    object_key = input_folder.path_within()
    names = input_folder.data_names("*")
    if not names and not input_folder.is_file("."):
        documents = empty_dataframe(spark, schema)
    elif names and all(name.startswith("object_key=") for name in names):
        documents = spark.read.schema(schema).text(folder, wholetext=True)
    else:
        documents = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        documents = documents.withColumn("object_key", object_key)
    documents = documents.withColumn("postings", _parse(col("value")))
    # Reparse with numbers quoted only if parsing may have changed a number's formatting.
    field_values = concat("postings.id", "postings.job_title", "postings.name")
    postings = when(
        exists(field_values, may_be_respelled), _parse(quote_numbers("value"))
    )
    postings = postings.otherwise(col("postings"))
    titles = (as_text(col("posting.job_title")), as_text(col("posting.name")))
    return documents.select(
        "object_key", posexplode(postings).alias("place", "posting")
    ).select(
        coalesce("object_key", lit("")).alias("object_key"),
        (col("place") + 1).alias("position"),
        as_text(col("posting.id")).alias("vacancy_id"),
        coalesce(*titles).alias("title"),
    )


def _parse(document: Column) -> Column:
    return from_json(document, _POSTINGS_SCHEMA, {"mode": "FAILFAST"})
