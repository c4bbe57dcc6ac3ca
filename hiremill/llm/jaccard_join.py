"""Exact document self-join on the Jaccard similarity of word shingles.

1. Deduplicate identical shingle sets and prune sets with too many unique shingles to match
   any other set.
2. Sort the shingles of each remaining set in a global order, least frequent first.
3. Assign sets that share a prefix shingle to the same block, and self-join each block using a
   prefix tree.
4. Join large blocks in random tiles first, which connects a large cluster of near-duplicates at
   linear cost. Then join any sets outside the block's largest component with the entire block.

Shingles and sets are identified by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from hiremill.llm.arrays import map_rows, run_starts, hash_windows, hash_words
from hiremill.llm.corpus import (
    pack_docs,
    read_documents,
    row_key,
    text_or_empty,
    unpack_docs,
)
from hiremill.llm.prefix_tree import merge_similar_sets
from hiremill.operators.graphs import find_component_roots
from hiremill.operators.joins import lookup
from hiremill.scratch import keeps_only_result, materialize, materialize_with_totals

# Upper bounds on the average size of each part of a block. A tile consists of one or two parts.
PART_SETS = 128
TOKENS_PER_PART = 500_000

_SET_BATCH_SIZE = 128


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Each document is represented by its distinct shingles of ``width`` words, with A to Z
    lowercased; a shorter text is a single shingle. Two documents match if their Jaccard similarity
    is at least ``percent`` percent. A text that is null or has no words never matches. Rows that
    share an id are separate documents. Rows with a null id are included, but ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored.
    """
    return _assign_components(docs, width, percent).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``.

    All columns are preserved. Rows with the same id and text are deduplicated, even if the text is
    null or empty.
    """
    first_keys = (
        _assign_components(docs, width, percent)
        .filter("is_first")
        .select("row")
        .distinct()
    )
    return unpack_docs(
        pack_docs(docs, row=row_key()).dropDuplicates(["row"]).join(first_keys, "row")
    )


@keeps_only_result
def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles have at least one word, and percent lies in 1 to 100"
        )
    texts = docs.select(
        row_key().alias("row"),
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = "row BINARY, doc_id BIGINT, set BIGINT, size INT, spare INT, tokens ARRAY<BIGINT>"
    sketches = map_rows(
        texts, partial(_compute_sketches, width, percent), schema, _SET_BATCH_SIZE
    )
    sketches = materialize(sketches)
    sets = _sort_tokens_by_frequency(
        _find_candidate_sets(texts, sketches, width), percent
    )
    rows = materialize(
        _with_component_labels(
            sketches.drop("tokens"), _find_set_components(sets, percent)
        )
    )
    components = rows.groupBy("label").agg(
        F.min("doc_id").alias("smallest"),
        F.min("row").alias("first"),
        count("*").alias("rows"),
    )
    return lookup(rows, materialize(components), "label", counts="rows").selectExpr(
        "row",
        "doc_id",
        "bigint(size) AS n_shingles",
        "if(size = 0, doc_id, smallest) AS component_id",
        "size = 0 OR row = first AS is_first",
    )


def _shingle_set(text: bytes, width: int) -> np.ndarray:
    hashes = hash_words(text)
    shingles = np.sort(
        hash_windows(hashes, min(width, len(hashes)) or 1).view(np.int64)
    )
    return shingles[run_starts(shingles)]


def _compute_sketches(
    width: int, percent: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each set's bottom-k sketch, of which a matching set's sketch may lack ``spare`` hashes.

    A set has at most ``max_missing`` shingles that a matching set lacks, so their first ``overlap``
    shared shingles are among its first ``max_missing + overlap``. The same holds for the other set.
    """
    for row, doc_id, text in texts:
        shingles = _shingle_set(text, width)
        size = len(shingles)
        max_missing = size * (100 - percent) // 100
        overlap = size // 10 + 1
        min_match_overlap = (size - max_missing) // 10 + 1
        sketch = shingles[: max_missing + overlap].copy()
        spare = len(sketch) - min(min_match_overlap, size - max_missing)
        yield row, doc_id, xxh3_64_intdigest(
            shingles.tobytes()
        ) - 2**63, size, spare, sketch


@keeps_only_result
def _find_candidate_sets(
    texts: DataFrame, sketches: DataFrame, width: int
) -> DataFrame:
    """Return all ``tokens`` of each ``set`` whose sketch overlaps enough with other sketches."""
    unique_token_counts = (
        sketches.select("set", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("set").alias("set"), F.max("set").alias("other"))
        .filter("set = other")
        .groupBy("set")
        .count()
    )
    candidates = (
        sketches.filter("size > 0")
        .groupBy("set")
        .agg(F.min("row").alias("row"), F.max("spare").alias("spare"))
        .join(unique_token_counts, "set", "left")
        .filter("coalesce(count, 0) <= spare")
    )
    candidate_texts = (
        texts.dropDuplicates(["row"])
        .join(materialize(candidates), "row")
        .select("set", "text")
    )

    def build_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((set_id, _shingle_set(text, width)) for set_id, text in rows)

    sets = map_rows(
        candidate_texts, build_sets, "set BIGINT, tokens ARRAY<BIGINT>", _SET_BATCH_SIZE
    )
    return sets.withColumn("size", F.size("tokens"))


@keeps_only_result
def _sort_tokens_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Sort each set's shared tokens into ``path``, rarest first; drop sets with too few to match."""
    tokens = sets.select("set", explode("tokens").alias("token"))
    shared_tokens = materialize(tokens.groupBy("token").count().filter("count > 1"))
    # Encode the count's order of magnitude in the token's high bits so tokens sort by frequency.
    sort_key = expr(
        "shiftleft(least(floor(log2(count)), 31), 58) | shiftrightunsigned(token, 6)"
    )
    return (
        lookup(tokens, shared_tokens, "token", how="inner", counts="count")
        .select("set", sort_key.alias("token"))
        .repartition("set")
        .groupBy("set")
        .agg(sort_array(collect_list("token")).alias("path"))
        .join(sets.select("set", "size"), "set")
        .filter(100 * F.size("path").cast("long") >= percent * col("size").cast("long"))
    )


def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each ``set`` to every ``block`` that may contain a match.

    From the first token that two similar sets share, enough tokens must remain on both paths. This
    restricts a set to its prefix tokens and bounds the size of its matches (``larger``). A token's
    block key is its minimum set id, so the many tokens shared by near-duplicates map to few blocks.
    """
    length = F.size("path").cast("long")
    size = col("size").cast("long")
    prefix = F.slice("path", 1, (length - ceil(percent * size / 100) + 1).cast("int"))
    entries = sets.select(
        "set", "size", length.alias("length"), posexplode(prefix)
    ).selectExpr(
        "set",
        "size",
        "length",
        "col AS token",
        f"(length - pos) * {100 + percent:d} div {percent:d} - size AS larger",
    )
    token_stats = entries.groupBy("token").agg(
        F.min("set").alias("block"),
        count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max("larger").alias("largest"),
    )
    return (
        lookup(
            entries,
            materialize(token_stats.filter("sets > 1")),
            "token",
            how="inner",
            counts="sets",
        )
        .filter("smallest <= larger AND size <= largest")
        .select("block", "set", "length")
        .distinct()
    )


def _find_set_components(sets: DataFrame, percent: int) -> DataFrame:
    """Map each matched set (``node``) to its connected component's ``root``; roots have no row."""
    members = materialize(_assign_blocks(sets, percent))
    blocks, totals = materialize_with_totals(
        _count_parts_per_block(members, "parts").filter("sets > 1"),
        parted=expr("count_if(parts > 1)"),
    )
    members = lookup(members, blocks, "block", how="inner", counts="sets").drop("sets")
    # Hash partitioning with two different salts gives overlapping parts, which connects them.
    salted = members.withColumn("a", explode(expr("sequence(1, least(parts, 2))")))
    tiles = salted.withColumns(
        {"b": _hash_part_id("parts", col("a")), "label": col("set")}
    )
    roots = find_component_roots(_join_tiles(tiles, sets, percent))
    if not totals["parted"]:
        return roots
    tiles = _build_minority_label_tiles(
        materialize(_with_component_labels(members.filter("parts > 1"), roots))
    )
    edges, totals = materialize_with_totals(
        _join_tiles(tiles, sets, percent), links=count("*")
    )
    return find_component_roots(roots.union(edges)) if totals["links"] else roots


def _build_minority_label_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing the sets outside a block's most common ``label`` with all of its sets."""
    top_labels = (
        members.groupBy("block", "label")
        .count()
        .groupBy("block")
        .agg(
            expr("max(struct(count, label)).label AS main"),
            F.sum("count").alias("sets"),
        )
    )
    members = lookup(members, materialize(top_labels), "block", counts="sets").drop(
        "sets"
    )
    blocks = materialize(
        _count_parts_per_block(members.filter("label <> main"), "stray_parts")
    )
    members = lookup(members, blocks, "block", how="inner")
    minority_sets = members.filter("label <> main").withColumn(
        "a", _hash_part_id("stray_parts", lit(0))
    )
    all_sets = members.withColumn("b", _hash_part_id("parts", lit(0)))
    return minority_sets.withColumn(
        "b", explode(expr("sequence(0, parts - 1)"))
    ).unionByName(
        all_sets.withColumn("a", explode(expr("sequence(0, stray_parts - 1)")))
    )


def _count_parts_per_block(members: DataFrame, name: str) -> DataFrame:
    required_parts = ceil(
        greatest(count("*") / PART_SETS, F.sum("length") / TOKENS_PER_PART)
    )
    parts = least(required_parts, count("*")).alias(name)
    return members.groupBy("block").agg(parts, count("*").alias("sets"))


def _hash_part_id(parts: str, salt: Column) -> Column:
    return pmod(xxhash64("set", "block", salt), col(parts))


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(rows, roots.toDF("set", "label"), "set")
    return joined.withColumn("label", coalesce("label", "set"))


def _join_tiles(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return label pairs connected by similar sets within each tile (``block``, ``a``, ``b``)."""

    def find_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile in groupby(rows, itemgetter(0)):
            _, labels, sizes, paths = zip(*tile)
            if len(set(labels)) > 1:
                merged = merge_similar_sets(
                    paths, np.array(sizes), np.array(labels), percent
                )
                yield from {
                    pair for pair in zip(labels, merged.tolist()) if pair[0] != pair[1]
                }

    tile_rows = (
        tiles.select("set", "label", xxhash64("block", "a", "b").alias("tile"))
        .join(sets, "set")
        .select("tile", "label", "size", "path")
        .repartition(
            int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "tile"
        )
        .sortWithinPartitions("tile")
    )
    return map_rows(tile_rows, find_edges, "label BIGINT, linked BIGINT")


def similar_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of their four-word shingles."""
    return cluster_near_duplicates(read_documents(spark, folder), width=4, percent=85)
