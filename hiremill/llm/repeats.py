"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of the given length. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings, so equal windows have equal anchors regardless of position. Consecutive windows
with the same anchor form a *chunk*, identified by the ``piece`` column. Chunks whose anchor occurs
only once cannot repeat and are pruned. The rest are shuffled by anchor, and suffix arrays over
small blocks of chunks find the duplicate windows.

Identical chunks are shuffled once, with a copy count. To avoid skew, a hot anchor shared by many
distinct chunks (typically boilerplate) is not sorted in one task: its chunks are split again using
longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from hiremill.llm.arrays import (
    HASH_MULTIPLIER,
    batched,
    sliding_uint64_view,
    map_rows,
    offsets,
    run_starts,
    values_of,
)
from hiremill.llm.corpus import (
    join_annotations,
    let,
    read_documents,
    row_key,
    unpack_docs,
)
from hiremill.llm.suffix_array import build_lcp_array, build_suffix_array
from hiremill.operators.joins import lookup
from hiremill.scratch import keeps_only_result, materialize, materialize_with_totals

WINDOW_BYTES = 400

# An anchor with more chunks than this is a hot key. This caps a block at a few hundred kilobytes.
PIECES_PER_ANCHOR = 256

_BLOCK_BYTES = 96 << 10
_HASH_BATCH_WINDOWS = 1 << 16
_MIN_ANCHOR_LENGTH = 8

_CHUNK_SCHEMA = """
    string BINARY, start INT, length INT, anchor BIGINT, piece BINARY, copies BIGINT,
    periodic BOOLEAN"""


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, even if they overlap or are in
    the same document. Substrings never cross document boundaries.

    Adds the maximal removed ``spans`` (``start`` and exclusive ``end``) and the remaining bytes,
    ``kept``. A span can split a multi-byte character, so read ``kept`` with
    ``decode_remaining_text``. Null is treated as empty, and texts shorter than the window are left
    intact. The row count is preserved regardless of ids; duplicate rows count as repeats.
    """
    if window < _MIN_ANCHOR_LENGTH:
        raise ValueError(f"a window has at least {_MIN_ANCHOR_LENGTH} bytes")
    anchor_lengths = sorted(
        {max(n, _MIN_ANCHOR_LENGTH) for n in (window // 4, window * 11 // 12, window)}
    )
    strings = docs.filter(octet_length("text") >= window).select(
        row_key().alias("string"),
        col("text").cast("binary").alias("bytes"),
        lit(1).cast("long").alias("copies"),
    )
    spans_by_row = (
        _find_repeated_spans(strings, window, anchor_lengths)
        .groupBy(col("string").alias("row"))
        .agg(collect_set(struct("start", "end")).alias("stretches"))
    )
    removal_result = _remove_spans_column(
        col("doc.text").cast("binary"), col("stretches")
    )
    annotated_docs = join_annotations(docs, spans_by_row).withColumn(
        "cut", removal_result
    )
    return unpack_docs(annotated_docs, spans=col("cut.spans"), kept=col("cut.kept"))


def decode_remaining_text(kept: Column) -> Column:
    """Decode the remaining bytes as UTF-8, replacing partial characters with U+FFFD."""
    return make_valid_utf8(kept.cast("string"))


@keeps_only_result
def _find_repeated_spans(
    strings: DataFrame, window: int, lengths: Sequence[int]
) -> DataFrame:
    """Return spans (``start``, ``end``) that together cover each ``string``'s repeated windows.

    All windows in a chunk overlap, so each chunk produces at most one span.
    """
    anchor_length, *remaining_lengths = lengths
    candidates = _find_candidate_chunks(strings, window, anchor_length)
    is_hot_anchor = (col("sharing") > PIECES_PER_ANCHOR) & lit(bool(remaining_lengths))
    chunks, totals = materialize_with_totals(
        _extract_distinct_chunks(strings, candidates), crowded=count_if(is_hot_anchor)
    )
    chunks_by_anchor = (
        chunks.filter(~is_hot_anchor)
        .select("anchor", "string", "bytes", "copies")
        .repartition(
            int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions")), "anchor"
        )
        .sortWithinPartitions("anchor")
    )
    chunk_spans = map_rows(
        chunks_by_anchor,
        partial(_find_repeats_in_blocks, window),
        "piece BINARY, first INT, last INT",
    )
    if totals["crowded"]:
        hot_anchor_spans = _find_repeated_spans(
            chunks.filter(is_hot_anchor), window, remaining_lengths
        )
        chunk_spans = chunk_spans.union(
            hot_anchor_spans.groupBy("string").agg(F.min("start"), F.max("end"))
        )
    matched_chunks = lookup(candidates, materialize(chunk_spans), "piece", how="inner")
    return matched_chunks.selectExpr(
        "string", "start + first AS start", "start + last AS end"
    )


@keeps_only_result
def _find_candidate_chunks(
    strings: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Locate the chunks whose anchor repeats, with the chunk count per anchor in ``sharing``."""
    split_fn = partial(_split_into_chunks, window, anchor_length)
    chunks = materialize(
        map_rows(strings.select("string", "bytes", "copies"), split_fn, _CHUNK_SCHEMA)
    )
    repeated_anchors = (
        chunks.groupBy("anchor")
        .agg(
            count("*").alias("sharing"),
            expr("any(periodic OR copies > 1) AS self_repeating"),
        )
        .filter("sharing > 1 OR self_repeating")
        .drop("self_repeating")
    )
    return lookup(
        chunks, materialize(repeated_anchors), "anchor", how="inner", counts="sharing"
    )


def _extract_distinct_chunks(strings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct chunk as a ``string`` row, reading its ``bytes`` from one occurrence."""
    chunks_by_string = (
        candidates.groupBy("piece", "anchor", "length", "sharing")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("string", "start")).alias("at"),
        )
        .groupBy("at.string")
        .agg(
            expr(
                "collect_list(struct(piece, anchor, sharing, copies, at.start, length)) cuts"
            )
        )
    )

    def slice_chunks(data: Column) -> Column:
        return transform(
            "cuts",
            lambda chunk: chunk.withField(
                "bytes", data.substr(chunk.start + 1, chunk.length)
            ),
        )

    return (
        strings.select("string", "bytes")
        .dropDuplicates(["string"])
        .join(chunks_by_string, "string")
        .select(inline(let(col("bytes"), slice_chunks)))
        .selectExpr("piece AS string", "bytes", "copies", "anchor", "sharing")
    )


def _split_into_chunks(
    window: int, anchor_length: int, strings: Iterator[tuple]
) -> Iterator[tuple]:
    max_windows = window - anchor_length + 1
    for string_id, data, copies in strings:
        for offset in range(0, len(data) - window + 1, _HASH_BATCH_WINDOWS):
            batch = data[offset : offset + _HASH_BATCH_WINDOWS + window - 1]
            anchors = _sliding_minima(
                _hash_substrings(batch, anchor_length), max_windows
            ).view(np.int64)
            run_offsets = run_starts(anchors)
            bounds = [*run_offsets.tolist(), len(anchors)]
            for anchor, run_start, run_end in zip(
                anchors[run_offsets].tolist(), bounds, bounds[1:]
            ):
                for start in range(run_start, run_end, max_windows):
                    num_windows = min(max_windows, run_end - start)
                    chunk = batch[start : start + num_windows + window - 1]
                    # Two windows in a chunk can match only if the bytes all its windows share recur.
                    is_periodic = (
                        chunk.find(chunk[num_windows - 1 : window], num_windows) >= 0
                    )
                    digest = xxh3_128_digest(chunk)
                    yield string_id, offset + start, len(
                        chunk
                    ), anchor, digest, copies, is_periodic


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, using prefix doubling."""
    hashes = sliding_uint64_view(data) * HASH_MULTIPLIER
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        hashes = hashes[:-step] * HASH_MULTIPLIER ^ hashes[step:]
        covered = covered + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_repeats_in_blocks(window: int, pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the repeated span of each chunk that has one.

    The input must be sorted by anchor. Chunks with the same anchor stay in the same block.
    """
    anchor_groups = (list(group) for _, group in groupby(pieces, itemgetter(0)))
    for block in batched(
        anchor_groups, _BLOCK_BYTES, lambda group: sum(len(row[2]) for row in group)
    ):
        _, chunk_ids, strings, copies = zip(*(row for group in block for row in group))
        chunk_indices, starts = _find_repeated_windows(
            strings, np.array(copies), window
        )
        run_offsets = run_starts(chunk_indices).tolist()
        for run_start, run_end in zip(
            run_offsets, [*run_offsets[1:], len(chunk_indices)]
        ):
            yield chunk_ids[chunk_indices[run_start]], int(starts[run_start]), int(
                starts[run_end - 1]
            ) + window


def _find_repeated_windows(
    strings: Sequence[bytes], copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and start offset of every repeated window, in input order."""
    block = b"".join(strings)
    lengths = np.array([len(string) for string in strings])
    string_indices = np.repeat(np.arange(len(strings)), lengths)
    starts = np.arange(len(block)) - np.repeat(offsets(lengths), lengths)
    weights = np.repeat(copies, lengths) * (
        starts <= np.repeat(lengths - window, lengths)
    )
    suffix_array = build_suffix_array(block, window)
    ranks = np.empty_like(suffix_array)
    ranks[suffix_array] = np.cumsum(
        build_lcp_array(block, suffix_array, window) < window
    )
    repeat_positions = np.flatnonzero(
        (weights > 0) & (np.bincount(ranks, weights) > 1)[ranks]
    )
    return string_indices[repeat_positions], starts[repeat_positions]


def _remove_spans_column(text: Column, stretches: Column) -> Column:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})

    @arrow_udf("spans ARRAY<STRUCT<start INT, end INT>>, kept BINARY")
    def remove_spans_udf(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, values_of(texts), values_of(stretches)), result_type
        )

    return remove_spans_udf(text, stretches)


def _remove_spans(
    text: bytes | None, stretches: list[dict] | None
) -> tuple[list[tuple], bytes]:
    merged_spans: list[tuple[int, int]] = []
    for start, end in sorted(map(itemgetter("start", "end"), stretches or ())):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], end)
        else:
            merged_spans.append((start, end))
    bounds = [0, *(bound for span in merged_spans for bound in span), None]
    return merged_spans, b"".join(
        (text or b"")[a:b] for a, b in zip(bounds[::2], bounds[1::2])
    )


def repeated_strings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 400-byte substrings."""
    num_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeated_substrings(
        read_documents(spark, folder).select("doc_id", "text")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
