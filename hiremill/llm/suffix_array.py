"""Two-stage suffix array construction for a block of bytes (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successor) are comparison-sorted. The order of the
remaining L-type suffixes is induced in one scan over the first-byte buckets. Suffixes are ordered
by their first ``depth`` bytes, zero-padded past the end of the block, so ties are adjacent.
"""

from __future__ import annotations

import numpy as np

from hiremill.llm.arrays import sliding_uint64_view, offsets, run_starts


def build_suffix_array(block: bytes, depth: int) -> np.ndarray:
    """Return the start positions of a non-empty block's suffixes in sorted suffix order."""
    text = np.frombuffer(block, dtype=np.uint8)
    is_s_type = _s_type_mask(text)
    return _induced_sort(
        text, is_s_type, _sort_by_prefix(block, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(block: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous sorted suffix.

    Lengths are capped at ``depth``. If two adjacent suffixes start with the same byte and their
    successors are also adjacent, their LCP is the successors' LCP plus one, so bytes only need to
    be compared at the end of each such chain.
    """
    size = len(block)
    padded = block + bytes(depth + 8)
    text = np.frombuffer(block, dtype=np.uint8)
    previous = np.empty(size, dtype=np.int64)
    previous[suffix_array] = np.roll(suffix_array, 1)
    is_chained = (np.diff(previous) == 1) & (text == text[previous])[:-1]
    ends = np.append(np.flatnonzero(~is_chained), size - 1)
    end_lcps = _common_prefix_lengths(
        sliding_uint64_view(padded), ends, previous[ends], depth
    )
    lcp = (
        np.repeat(ends + end_lcps, np.diff(ends, prepend=-1))[suffix_array]
        - suffix_array
    )
    lcp[0] = 0
    return np.minimum(lcp, depth)


def _common_prefix_lengths(
    words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP lengths of the suffixes at ``a`` and ``b``, comparing 8 bytes at a time."""
    lengths = np.full(len(a), depth)
    pending = np.arange(len(a))
    for offset in range(0, depth, 8):
        xor = words[a[pending] + offset] ^ words[b[pending] + offset]
        has_mismatch = xor != 0
        byte_mismatches = xor[has_mismatch].view(np.uint8).reshape(-1, 8) != 0
        lengths[pending[has_mismatch]] = offset + byte_mismatches.argmax(axis=1)
        pending = pending[~has_mismatch]
        if not len(pending):
            break
    return lengths


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    runs = run_starts(text)
    run_is_s_type = np.append(text[runs[:-1]] < text[runs[1:]], False)
    return np.repeat(run_is_s_type, np.diff(runs, append=len(text)))


def _sort_by_prefix(block: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    padded = block + bytes(depth + 8)
    # Presort by the first eight bytes as integers, so the comparison sort gets nearly sorted input.
    suffixes = suffixes[
        np.argsort(sliding_uint64_view(padded)[suffixes].byteswap(), kind="stable")
    ]
    prefixes = np.ndarray(len(block), dtype=f"V{depth}", buffer=padded, strides=(1,))
    return suffixes[np.argsort(prefixes[suffixes], kind="stable")]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s: np.ndarray
) -> np.ndarray:
    """Place S-type suffixes at their bucket tails, then induce the L-type ones from left to right.

    For each scanned suffix with an L-type predecessor, that predecessor is written to the next
    free slot of its own bucket.
    """
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_starts = offsets(bucket_sizes)
    l_counts = np.bincount(text[~is_s_type], minlength=256)
    suffix_array = np.empty(len(text), dtype=np.int64)
    suffix_array[np.arange(len(sorted_s)) + np.cumsum(l_counts)[text[sorted_s]]] = (
        sorted_s
    )
    next_free = bucket_starts.copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        induced = suffixes[follows_l_type[suffixes]] - 1
        if len(induced):
            induced = induced[np.argsort(text[induced], kind="stable")]
            buckets = text[induced]
            counts = np.bincount(buckets, minlength=256)
            next_free[:] += counts
            suffix_array[
                (next_free - np.cumsum(counts))[buckets] + np.arange(len(induced))
            ] = induced

    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_starts[byte]
        while cursor < next_free[byte]:
            pending = suffix_array[cursor : next_free[byte]]
            cursor = next_free[byte]
            induce_predecessors(pending)
        induce_predecessors(
            suffix_array[cursor : bucket_starts[byte] + bucket_sizes[byte]]
        )
    return suffix_array
