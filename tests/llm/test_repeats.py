"""Tests for suffix arrays and repeated substring removal against brute-force references."""

import hashlib
import os
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremill.llm import repeats
from hiremill.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.compare import assert_same_rows
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    random_prose,
    read_table_rows,
)

byte_blocks = st.lists(st.sampled_from(b"\0aab\xff"), min_size=1, max_size=80).map(
    bytes
)


def reference_remove_repeats(rows, window):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                removal_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(max_examples=300, deadline=None, database=None)
@given(byte_blocks | st.binary(min_size=1, max_size=80), st.integers(1, 90))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(block, depth):
    suffix_array = build_suffix_array(block, depth)
    prefixes = [block[i : i + depth].ljust(depth, b"\0") for i in suffix_array]
    assert sorted(suffix_array) == list(range(len(block))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(block, suffix_array, depth).tolist() == [0, *expected_lcp]


def test_edge_cases_and_skewed_anchors_match_reference(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PIECES_PER_ANCHOR", 4)
    random, window = Random(1), 60
    passage = random_prose(random, 30)
    repeated = random_prose(random, 40)
    long_text = random_prose(random, 30_000)
    window_text = "".join(random.choices("ABCDEFGH", k=window))
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "x" * 60,
            "y" * 61,
            "ab" * 500,
            "\0" * 70,
            "é😀" * 40,
        ),
        *(
            f"1{window_text}2",
            f"3{window_text}4",
            f"5{window_text.lower()[1:]}6",
            f"7{window_text.lower()[1:]}8",
        ),
        *(
            window_text[:30],
            window_text[30:],
            f"{repeated} and again {repeated}",
            long_text,
            long_text[61_000:61_400],
        ),
        *(
            f"{random_prose(random, 9)} {passage} {random_prose(random, 9)}"
            for _ in range(40)
        ),
        *(
            f"{random_prose(random, 9)}{passage[:45]}{random_prose(random, 9)}"
            for _ in range(40)
        ),
        *(apply_random_edits(random, repeated, 3) for _ in range(20)),
        *("".join(random.choices("ab", [20, 1], k=300)) for _ in range(10)),
    ]
    rows = [*enumerate(texts), (None, passage), (3, random_prose(random, 20))]
    rows += [(-7, random_prose(random, 20))] * 2
    result = repeats.remove_repeated_substrings(documents(spark, rows), window)
    actual = result.withColumn(
        "readable", repeats.decode_remaining_text(result.kept)
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.spans, r.kept) for r in actual],
        reference_remove_repeats(rows, window),
    )
    assert all(r.readable == r.kept.decode(errors="replace") for r in actual)
    assert_extra_columns_preserved(actual)


def test_query_matches_reference_on_sample_data(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            i,
            len(remaining) + (n_removed := sum(b - a for a, b in spans)),
            n_removed,
            len(spans),
            digest.hexdigest(),
        )
        for i, spans, remaining in reference_remove_repeats(rows, 400)
        for digest in [hashlib.sha256(remaining)]
    ]
    assert_same_rows(repeats.repeated_strings_query(spark, sample), expected)


def test_empty_input_returns_no_rows_and_too_small_window_raises(spark):
    assert repeats.remove_repeated_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least"):
        repeats.remove_repeated_substrings(documents(spark, []), window=3)
