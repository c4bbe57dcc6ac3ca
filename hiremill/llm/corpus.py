"""Shared helpers for corpus operators: table readers, tokenization and column pass-through.

A document is a row with an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate ids
and rows are allowed. Operators that return documents preserve all other input columns, regardless
of name; an added column replaces an existing column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    ltrim,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from hiremill.operators.sizing import repartition_for_parallelism
from hiremill.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(folder, table_name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents, repartitioned so that even a single input file uses all cores."""
    return repartition_for_parallelism(read_corpus_table(spark, folder, "documents"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_word(text: Column) -> Column:
    """Check whether the text contains any ``words``. Unlike a regex, trimming avoids decoding it."""
    return ltrim(text, lit(" \t\n\v\f\r")) != ""


def row_key() -> Column:
    """Build a binary key from the id and text hash that sorts by id, nulls last."""

    def to_padded_hex(number: Column) -> Column:
        return lpad(F.hex(number), 16, "0")

    sortable_id = to_padded_hex(col("doc_id").cast("long").bitwiseXOR(-(2**63)))
    id_prefix = coalesce(concat(lit("00"), sortable_id), lit("01"))
    return unhex(concat(id_prefix, to_padded_hex(xxhash64(text_or_empty()))))


def uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic pseudo-random number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*key_cols), 12) + 0.5) / float(2**52)


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting, with deterministic selection and order."""
    sample_key = uniform(*key_cols)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def pack_docs(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``doc`` struct to avoid name collisions with the working ``columns``."""
    aliased_cols = (value.alias(name) for name, value in columns.items())
    return docs.select(struct("*").alias("doc"), *aliased_cols)


def unpack_docs(packed_docs: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the columns packed by ``pack_docs``, adding or replacing ``names`` and ``columns``."""
    doc_fields = packed_docs.schema["doc"].dataType.names
    added_cols = {name: col(name) for name in names} | columns
    output_cols = {name.lower(): col("doc")[name].alias(name) for name in doc_fields}
    output_cols |= {name: value.alias(name) for name, value in added_cols.items()}
    return packed_docs.select(*output_cols.values())


def join_annotations(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Pack the documents with ``pack_docs`` and left join their annotations on the ``row`` key."""
    return pack_docs(docs, row=row_key()).join(doc_annotations, "row", "left")
