"""Detect and drop documents that contain an exact or fuzzy match of a benchmark passage.

The benchmark is indexed in blocks of bounded size. Each block's index is broadcast and matched
against the documents in their existing partitions, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    length,
    lit,
    size,
    sort_array,
)

from hiremill.llm.arrays import batched, values_of
from hiremill.llm.corpus import (
    pack_docs,
    read_corpus_table,
    read_documents,
    unpack_docs,
)
from hiremill.llm.qgram_search import Match, OverlapConfig, PassageIndex
from hiremill.scratch import materialize

# Soft limit: a block includes the item that takes it to this size. Its index uses about 100 MB.
BLOCK_CHARS = 1_000_000

_BATCH_CHARS = 100_000
_LEAKS_SCHEMA = (
    "ARRAY<STRUCT<item_id BIGINT, passages INT, edits INT, start INT, end INT>>"
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``leaks`` array with one entry per benchmark item that has a passage in the document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Each leak holds the ``item_id``, the
    number of matched ``passages``, their minimum edit distance (``edits``), and the character range
    covering them all, from ``start`` to ``end`` (exclusive). Null or empty document and item texts
    never match, and an empty benchmark produces no leaks. Duplicate items count once, and a null id
    is reported as null. Returns one row per input row.
    """
    packed_docs = pack_docs(docs, leaks=array().cast(_LEAKS_SCHEMA))
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark)):
        packed_docs = materialize(packed_docs) if block_idx else packed_docs
        block_leaks = _search_leaks(docs.sparkSession, col("doc.text"), block, overlap)
        packed_docs = packed_docs.withColumn("leaks", concat("leaks", block_leaks))
    return unpack_docs(packed_docs, leaks=sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, leaving the columns unchanged."""
    annotated_docs = find_leaks(pack_docs(docs, text=col("text")), benchmark, overlap)
    return unpack_docs(annotated_docs.filter(size("leaks") == 0))


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """Stream the distinct items in blocks, keeping about one block at a time on the driver."""
    items = benchmark.select("item_id", "text").filter("text <> ''").distinct()
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 0
    partitioned_items = items.repartition(total_chars // BLOCK_CHARS + 1)
    return batched(
        partitioned_items.toLocalIterator(), BLOCK_CHARS, lambda item: len(item.text)
    )


def _search_leaks(
    spark: SparkSession, text: Column, items: list[Row], overlap: OverlapConfig
) -> Column:
    ids, texts = zip(*items)
    broadcast_index = spark.sparkContext.broadcast(
        cloudpickle.dumps((ids, PassageIndex(texts, overlap)))
    )
    leak_type = pa.struct(
        {"item_id": pa.int64(), **dict.fromkeys(Match._fields[1:], pa.int32())}
    )

    @arrow_udf(_LEAKS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, index = cloudpickle.loads(broadcast_index.value)
        for batch in batches:
            chunks = batched(values_of(batch), _BATCH_CHARS, lambda text: len(text) + 1)
            matches_per_doc = (
                matches for chunk in chunks for matches in index.search(chunk)
            )
            leaks = [
                [(item_ids[idx], *rest) for idx, *rest in matches]
                for matches in matches_per_doc
            ]
            yield pa.array(leaks, pa.list_(leak_type))

    return search(coalesce(text, lit("")))


def benchmark_leaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain an 80-character benchmark passage with at most six edits."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    annotated_docs = find_leaks(docs, read_corpus_table(spark, folder, "benchmark"))
    return annotated_docs.selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "leaks"
    )
