"""Approximate passage matching using a q-gram filter followed by banded alignment.

A passage of n characters that occurs with at most k edits keeps at least n + 1 - (k + 1) q of its
q-grams (Jokinen and Ukkonen, 1991), and they lie on k + 1 neighbouring diagonals. Shared q-grams
are therefore counted in overlapping bands of diagonals, and only bands that reach the bound are
aligned. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hiremill.llm.arrays import (
    HASH_MULTIPLIER,
    code_points,
    offsets,
    ranges,
    run_starts,
)

_SEARCH_BATCH_CHARS = 1 << 17
_HITS_COUNTED_AT_ONCE = 1 << 18
_BANDS_ALIGNED_AT_ONCE = 1 << 13
_CELL_BITS = 36

# Outside the Unicode range, so no character matches the separator between two texts.
_SEPARATOR_CODE = 0x110000
_SPACE_CODE = ord(" ")


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for splitting items into passages and matching them against text.

    A passage is a sliding window of ``length`` characters over an item. A ``stride`` above 1 keeps
    only one window per stride plus the last, so it can miss an excerpt that starts between two.
    An item shorter than ``length`` is a single passage, and one shorter than ``shortest`` is
    ignored because it would match by chance. A match allows ``edit_rate`` edits per character,
    rounded down and capped so that at least one ``q``-gram stays intact.
    """

    length: int = 80
    stride: int = 1
    shortest: int = 30
    edit_rate: float = 0.08
    q: int = 10


class Match(NamedTuple):
    """An item's matches in a text: passage count, minimum edit distance and overall span."""

    item: int
    passages: int
    edits: int
    start: int
    end: int


class PassageIndex:
    """An inverted q-gram index over items. Matching ignores case and collapses whitespace."""

    def __init__(self, items: Sequence[str], config: OverlapConfig):
        if not 0 < config.q <= config.shortest <= config.length or config.stride < 1:
            raise ValueError("need 0 < q <= shortest <= length, and a positive stride")
        self.overlap = config
        self.folding = _build_normalization_table()
        self.chars, raw_positions, item_offsets = self._normalize(
            [item.strip() for item in items], gap=1
        )
        self.item_at = np.searchsorted(item_offsets, raw_positions, side="right") - 1
        self._cut_passages(np.bincount(self.item_at, minlength=len(items)) - 1)
        hashes = _hash_qgrams(self.chars, config.q)
        self.places = np.argsort(hashes, kind="stable")
        self.first_place = run_starts(hashes[self.places])
        self.grams = hashes[self.places[self.first_place]]
        self.place_count = np.diff(self.first_place, append=len(hashes))
        # Prefilter on the top hash bits to reject most of a text's q-grams without a binary search.
        self.shift = np.uint64(64 - (32 * len(self.grams) + 1).bit_length())
        self.known = np.zeros(1 << 64 - int(self.shift), dtype=bool)
        self.known[self.grams >> self.shift] = True

    def _cut_passages(self, sizes: np.ndarray) -> None:
        config = self.overlap
        last_start = np.maximum(sizes - config.length, 0)
        counts = np.where(
            sizes >= config.shortest, -(-last_start // config.stride) + 1, 0
        )
        self.item = np.repeat(np.arange(len(sizes)), counts)
        relative_starts = np.minimum(
            ranges(np.zeros_like(counts), counts) * config.stride, last_start[self.item]
        )
        self.start = offsets(sizes + 1)[self.item] + relative_starts
        self.length = np.minimum(sizes, config.length)[self.item]
        edit_budget = (self.length * config.edit_rate).astype(int)
        self.edits = np.minimum(edit_budget, self.length // config.q - 1)
        self.needed = self.length + 1 - (self.edits + 1) * config.q
        self.last_gram = self.start + self.length - config.q
        self.needed_by_item = np.full(len(sizes), np.iinfo(int).max)
        self.needed_by_item[self.item] = self.needed
        self.bin_width = max(int(self.edits.max(initial=0)), 1)

    def search(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return each text's matches by item, with character offsets into the original text."""
        chars, raw_positions, text_offsets = self._normalize(
            texts, gap=4 * self.bin_width
        )
        content_positions = np.flatnonzero(chars != _SEPARATOR_CODE)
        match_stats: dict[tuple[int, int], tuple[set[int], int, int, int]] = {}
        for passage, edits, start, end in self._alignments(chars, 0, len(chars)):
            start = raw_positions[
                content_positions[np.searchsorted(content_positions, start)]
            ]
            end = (
                raw_positions[
                    content_positions[np.searchsorted(content_positions, end) - 1]
                ]
                + 1
            )
            text_id = np.searchsorted(text_offsets, start, side="right") - 1
            start = start - text_offsets[text_id]
            end = end - text_offsets[text_id]
            item_id = self.item[passage]
            cell_keys = _encode_cell_keys(text_id, item_id)
            order = np.argsort(cell_keys)
            for group in np.split(order, run_starts(cell_keys[order]))[1:]:
                key = int(text_id[group[0]]), int(item_id[group[0]])
                group_edits, group_start, group_end = map(
                    int, (edits[group].min(), start[group].min(), end[group].max())
                )
                passages, min_edits, min_start, max_end = match_stats.get(key) or (
                    set(),
                    group_edits,
                    group_start,
                    group_end,
                )
                passages.update(passage[group].tolist())
                match_stats[key] = (
                    passages,
                    min(min_edits, group_edits),
                    min(min_start, group_start),
                    max(max_end, group_end),
                )
        matches: list[list[Match]] = [[] for _ in texts]
        for (text_id, item_id), (passages, *rest) in sorted(match_stats.items()):
            matches[text_id].append(Match(item_id, len(passages), *rest))
        return matches

    def _normalize(self, texts: Sequence[str], gap: int) -> tuple[np.ndarray, ...]:
        """Return concatenated normalized characters, their original positions and text offsets."""
        sizes = np.array([len(text) for text in texts], dtype=int)
        text_offsets = offsets(sizes + gap)
        chars = self.folding.take(
            code_points("".join(text + " " * gap for text in texts))
        )
        chars[(text_offsets + sizes)[:, None] + np.arange(gap)] = _SEPARATOR_CODE
        keep_mask = chars != _SPACE_CODE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[:1] = True
        raw_positions = np.flatnonzero(keep_mask)
        return chars[raw_positions], raw_positions, text_offsets

    def _alignments(
        self, chars: np.ndarray, start: int, end: int
    ) -> Iterator[np.ndarray]:
        """Yield (passages, edits, starts, ends) for matches in a range, halving it if too large."""
        max_match_length = self.overlap.length + self.bin_width
        can_split = end - start > 4 * max_match_length
        if not can_split or end - start <= _SEARCH_BATCH_CHARS:
            text_positions, gram_ids = self._shared_grams(chars[start:end])
            counts = self.place_count[gram_ids]
            if not can_split or counts.sum() <= _HITS_COUNTED_AT_ONCE:
                index_positions = self.places[
                    ranges(self.first_place[gram_ids], counts)
                ]
                bands = self._dense_bands(
                    index_positions,
                    np.repeat(text_positions + start, counts) - index_positions,
                )
                for batch_start in range(0, bands.shape[1], _BANDS_ALIGNED_AT_ONCE):
                    yield self._align(
                        chars,
                        *bands[:, batch_start : batch_start + _BANDS_ALIGNED_AT_ONCE],
                    )
                return
        middle = (start + end) // 2
        yield from self._alignments(chars, start, middle + max_match_length)
        yield from self._alignments(chars, middle, end)

    def _shared_grams(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash_qgrams(chars, self.overlap.q)
        positions = np.flatnonzero(
            self.known.take((hashes >> self.shift).view(np.int64))
        )
        gram_ids = np.searchsorted(self.grams, hashes[positions])
        is_shared = self.grams.take(gram_ids, mode="clip") == hashes[positions]
        return positions[is_shared], gram_ids[is_shared]

    def _dense_bands(
        self, index_positions: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the passage and first diagonal of each band that meets the q-gram hit threshold.

        Hits are first counted per item as a cheap prefilter. Each hit belongs to a contiguous range
        of passages, so the count within a band changes only at the boundaries of those ranges.
        """
        bins, items = diagonals // self.bin_width, self.item_at[index_positions]
        hits_with_next, hits_with_prev = _count_band_hits(items, bins)
        is_candidate = (
            np.maximum(hits_with_next, hits_with_prev) >= self.needed_by_item[items]
        )
        index_positions, bins = index_positions[is_candidate], bins[is_candidate]
        range_start = np.searchsorted(self.last_gram, index_positions)
        range_end = np.maximum(
            np.searchsorted(self.start, index_positions, side="right"), range_start
        )
        boundaries = [
            _encode_cell_keys(band, passage)
            for band in (bins, bins - 1)
            for passage in (range_start, range_end)
        ]
        cell_keys = np.unique(np.concatenate(boundaries))
        cum_counts = [
            np.searchsorted(np.sort(boundary), cell_keys, side="right")
            for boundary in boundaries
        ]
        first_bin_hits = cum_counts[0] - cum_counts[1]
        second_bin_hits = cum_counts[2] - cum_counts[3]
        bands, passages = np.divmod(cell_keys, 1 << _CELL_BITS)
        dense_cells = np.flatnonzero(first_bin_hits)
        dense_cells = dense_cells[
            (first_bin_hits + second_bin_hits)[dense_cells]
            >= self.needed[passages[dense_cells]]
        ]
        counts = passages[dense_cells + 1] - passages[dense_cells]
        diagonals = np.repeat(bands[dense_cells] * self.bin_width, counts)
        return np.stack([ranges(passages[dense_cells], counts), diagonals])

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Align each passage within its band, padded on both sides by the maximum edit distance.

        Each dynamic programming cell stores edits * width + the starting diagonal of its path.
        Consecutive insertions in the text are handled in power-of-two steps.
        """
        width = 4 * self.bin_width
        lengths = self.length[passages]
        window_start = self.start[passages] + diagonals - self.bin_width
        steps = np.arange(lengths.max() + width)[:, None]
        positions = window_start + steps
        text = np.where(
            (positions >= 0) & (positions < len(chars)),
            chars.take(positions, mode="clip"),
            _SEPARATOR_CODE,
        )
        pattern = self.chars.take(self.start[passages] + steps, mode="clip")
        row = np.tile(np.arange(width, dtype=np.int32)[:, None], len(passages))
        final_row, edit_cost = row.copy(), np.int32(width)
        shifts = [1 << power for power in range((width - 1).bit_length())]
        for i in range(lengths.max()):
            prev_row = row
            row = row + edit_cost * (text[i : i + width] != pattern[i])
            np.minimum(row[:-1], prev_row[1:] + edit_cost, out=row[:-1])
            for shift in shifts:
                np.minimum(
                    row[shift:], row[:-shift] + shift * edit_cost, out=row[shift:]
                )
            np.copyto(final_row, row, where=lengths == i + 1)
        edits, start_diagonal = np.divmod(final_row.min(axis=0), width)
        ends = window_start + lengths + final_row.argmin(axis=0)
        alignments = np.stack(
            [passages, edits, np.maximum(window_start + start_diagonal, 0), ends]
        )
        return alignments[:, edits <= self.edits[passages]]


def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps whitespace to a space.

    Code points from 0x20000 up are neither whitespace nor cased, so they map to themselves.
    """
    table = np.arange(_SEPARATOR_CODE + 1, dtype=np.uint32)
    chars = map(chr, range(0x20000))
    table[:0x20000] = [
        _SPACE_CODE if char.isspace() else ord(char.lower()[0]) for char in chars
    ]
    return table


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    hashes, gram_length = chars * HASH_MULTIPLIER, 1
    while gram_length < q:
        step = min(gram_length, q - gram_length)
        hashes = (hashes[:-step] * HASH_MULTIPLIER ^ hashes[step:]) * HASH_MULTIPLIER
        gram_length = gram_length + step
    return hashes


def _encode_cell_keys(groups: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return (groups << _CELL_BITS) + bins


def _count_band_hits(
    groups: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each hit, count its group's hits in the two-bin bands starting and ending at its bin."""
    cell_keys, inverse, counts = np.unique(
        _encode_cell_keys(groups, bins), return_inverse=True, return_counts=True
    )
    is_adjacent = np.diff(cell_keys) == 1
    hits_with_next = counts.copy()
    hits_with_prev = counts.copy()
    hits_with_next[:-1] += counts[1:] * is_adjacent
    hits_with_prev[1:] += counts[:-1] * is_adjacent
    return hits_with_next[inverse], hits_with_prev[inverse]
