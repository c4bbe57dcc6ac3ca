"""Test the q-gram search against a brute-force alignment of every passage with every text."""

from random import Random

import pytest

from hiremill.llm import decontamination, qgram_search
from hiremill.llm.qgram_search import OverlapConfig, PassageIndex
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    random_prose,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != passage_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def reference_contamination_matches(items, text, config):
    for item_index, item in enumerate(items):
        last = max(len(item) - config.length, 0)
        passages = [
            item[i : i + config.length] for i in {*range(0, last, config.stride), last}
        ]
        max_edits = min(
            int(len(passages[0]) * config.edit_rate), len(passages[0]) // config.q - 1
        )
        distances = [
            edits
            for p in passages
            if (edits := min_edit_distance(p, text)) <= max_edits
        ]
        if distances and len(item) >= config.shortest:
            yield item_index, len(distances), min(distances)


def corrupt_text(rng, text, num_edits):
    """Apply random character edits to produce deliberately corrupted, synthetic test text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", "a", "z", "b" + text[pos]]) + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [5, 10**6])
def test_qgram_filter_has_no_false_negatives(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_search, "_HITS_COUNTED_AT_ONCE", hits_at_once)
    rng = Random(6)
    config = OverlapConfig(length=24, stride=7, shortest=10, edit_rate=0.15, q=4)

    def random_text(size):
        return "".join(rng.choices("abcd", k=size))

    items = [random_text(size) for size in (0, 9, 10, 17, 24, 25, 50)] + ["ab" * 20]
    texts = [
        random_text(rng.choice([0, 3, 90]))
        + corrupt_text(rng, item, edits)
        + random_text(rng.choice([0, 40]))
        for item in items[1:] * 3
        for edits in range(6)
    ] + ["", items[4][:12], items[4][12:]]
    for text, matches in zip(texts, PassageIndex(items, config).search(texts)):
        assert [match[:3] for match in matches] == list(
            reference_contamination_matches(items, text, config)
        )


@pytest.mark.parametrize("edits", [0, 3, 6])
def test_finds_excerpt_at_any_item_offset(edits):
    rng = Random(8)
    item = "".join(rng.choices("abcdefghijklmnop", k=279))
    texts = [
        f"<<<{corrupt_text(rng, item[pos : pos + 80], edits)}>>>" for pos in range(200)
    ]
    match_count = sum(map(len, PassageIndex([item], OverlapConfig()).search(texts)))
    assert match_count == len(texts)


@pytest.mark.parametrize("at_once", [5, 10**6])
def test_excerpt_search_matches_brute_force_alignment(monkeypatch, at_once):
    monkeypatch.setattr(qgram_search, "_HITS_COUNTED_AT_ONCE", at_once)
    monkeypatch.setattr(qgram_search, "_BANDS_ALIGNED_AT_ONCE", 10 * at_once)
    rng = Random(9)
    items = ["".join(rng.choices("abcd", k=size)) for size in (95, 110)] + [
        "abcab" * 18
    ]
    starts = [(item, rng.randrange(len(item) - 83)) for item in items]
    texts = [
        corrupt_text(rng, item[pos : pos + 84], n)
        for item, pos in starts
        for n in (0, 4, 7, 12)
    ]
    for text, matches in zip(texts, PassageIndex(items, OverlapConfig()).search(texts)):
        expected = reference_contamination_matches(items, text, OverlapConfig(stride=1))
        assert [match[:3] for match in matches] == list(expected)


def test_handles_edge_cases_with_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    rng = Random(7)
    first, second, null_id_text = (random_prose(rng, 40) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "the"),
    ]
    upper_text = first.upper().replace(" ", " \n ")
    long_text = random_prose(rng, 60_000)
    rows = [
        *(
            (1, f"😀 {upper_text} end"),
            (2, f"{long_text} {second} {first}"),
            (3, corrupt_text(rng, second, 5)),
        ),
        *(
            (4, None),
            (5, ""),
            (6, f"the {first[:50]}"),
            (6, f"the {first[:50]}"),
            (None, null_id_text),
        ),
    ]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = {
        row.doc_id: row.leaks
        for row in decontamination.find_leaks(docs, benchmark).collect()
    }
    leaked_ids = {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    }
    assert leaked_ids == {1: [1], 2: [1, 2], 3: [2], 4: [], 5: [], 6: [], None: [None]}
    assert rows[0][1][leaks[1][0].start : leaks[1][0].end] == upper_text
    assert rows[1][1][leaks[2][1].start : leaks[2][1].end] == second
    clean_rows = decontamination.drop_contaminated(docs, benchmark).collect()
    assert sorted(row.doc_id for row in clean_rows) == [4, 5, 6, 6]
    assert_extra_columns_preserved(clean_rows)


def test_empty_inputs_produce_no_matches(spark):
    empty_df, short_df = (
        spark.createDataFrame(items, ITEMS_SCHEMA)
        for items in ([], [(1, " "), (2, "a")])
    )
    for benchmark in empty_df, short_df:
        result = decontamination.find_leaks(documents(spark, [(1, "a")]), benchmark)
        assert result.first().leaks == []
    assert decontamination.find_leaks(documents(spark, []), short_df).collect() == []


def test_sample_flags_all_exact_matches_and_only_overlapping_documents(spark, sample):
    items = [text.lower() for (text,) in read_table_rows(sample, "benchmark", "text")]
    texts = {
        i: text.lower()
        for i, text in read_table_rows(sample, "documents", "doc_id", "text")
    }
    result = decontamination.benchmark_leaks_query(spark, sample)
    flagged_ids = {row.doc_id for row in result.filter("contaminated").collect()}
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    assert exact_match_ids and flagged_ids >= exact_match_ids
    excerpts = [
        item[pos : pos + 40] for item in items for pos in range(0, len(item) - 40, 10)
    ]
    assert all(
        any(excerpt in texts[doc_id] for excerpt in excerpts) for doc_id in flagged_ids
    )
