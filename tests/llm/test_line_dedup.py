"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference."""

from random import Random

from hiremill import scratch
from hiremill.llm import line_dedup
from hiremill.llm.line_dedup import SimilarityConfig, drop_similar_lines
from hiremill.operators.sizing import get_input_bytes
from tests.compare import assert_same_rows
from tests.llm.test_jaccard_join import connected_components
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    random_prose,
    split_words,
)


def shingles(line, width=8):
    return {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}


def reference_line_dedup(rows):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    lines = [(row, line) for row in sorted_rows for line in (row[1] or "").split("\n")]
    labels = connected_components(
        [shingles(line) if split_words(line) else set() for _, line in lines], 80
    )
    for row in rows:
        doc_lines = [
            (line, labels[i] == i) for i, (doc, line) in enumerate(lines) if doc == row
        ]
        retained_lines = [line for line, is_retained in doc_lines if is_retained]
        yield row[0], row[1] and "\n".join(retained_lines), len(doc_lines) - len(
            retained_lines
        )


def test_edge_cases_and_split_buckets_match_reference(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 7)
    random = Random(4)
    base = random_prose(random, 30)
    long_line = random_prose(random, 20_000)
    footer = random_prose(random, 8)
    texts = [
        *(
            None,
            "",
            "\n \n\t\n",
            "Hi\nHi\n\nhi\n",
            "12345678",
            "123456789",
            "😀é" * 30,
            "😀é" * 31,
        ),
        *(
            "abcdefghijklmnopq",
            "abcdefghijklmno",
            "abcdefghijkl",
            long_line,
            apply_random_edits(random, long_line, 40),
        ),
        *(
            f"{apply_random_edits(random, base, random.randint(1, 4))}\n\n{footer}"
            for _ in range(150)
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, "Hi\nno id here"),
        *[(-1, f"{footer}\nsaid twice")] * 2,
    ]
    # Use many single-row LSH bands so that every similar pair becomes a candidate.
    actual = drop_similar_lines(
        documents(spark, rows), SimilarityConfig(bands=16, rows=1)
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.n_removed) for r in actual], reference_line_dedup(rows)
    )
    assert_extra_columns_preserved(actual)


def test_default_bands_have_high_recall_and_no_false_positives(spark):
    random, rows, similarity = Random(5), [], {}
    for doc_id in range(3000):
        n_words = random.choice([8, 15, 30, 60, 200])
        original = random_prose(random, n_words)
        edited = apply_random_edits(random, original, 1 + n_words // 14)
        rows.append((doc_id, f"{original}\n{edited}"))
        a, b = shingles(original), shingles(edited)
        similarity[doc_id] = len(a & b) / len(a | b)
    actual = (
        drop_similar_lines(documents(spark, rows)).filter("n_removed > 0").collect()
    )
    deduped_ids = {row.doc_id for row in actual}
    borderline_ids = {
        doc_id for doc_id, value in similarity.items() if 0.8 <= value < 0.85
    }
    assert all(similarity[doc_id] >= 0.8 for doc_id in deduped_ids)
    assert len(borderline_ids) > 500 and len(
        borderline_ids & deduped_ids
    ) >= 0.98 * len(borderline_ids)


def test_deduplicates_repeated_phrases_regardless_of_repeat_count(spark):
    random = Random(8)
    repeat_counts = [(2, 20), (4, 8), (60, 3)] * 100
    phrases = [f"{random_prose(random, 5)} " for _ in repeat_counts]
    pairs = [(phrase * a, phrase * b) for phrase, (a, b) in zip(phrases, repeat_counts)]
    assert all(shingles(first) == shingles(second) for first, second in pairs)
    actual = drop_similar_lines(
        documents(spark, enumerate(map("\n".join, pairs)))
    ).collect()
    assert sum(row.text == pairs[row.doc_id][0] for row in actual) == len(pairs)


def test_lines_sharing_a_band_are_candidates_regardless_of_bucket_size(spark):
    random = Random(9)
    prefixes = [random_prose(random, 10) for _ in range(300)]
    texts = [
        f"{prefix} {random_prose(random, 10)}" for prefix in prefixes for _ in range(2)
    ]
    lines = spark.createDataFrame(list(enumerate(texts)), "line BIGINT, text STRING")
    signatures = line_dedup._compute_minhash_signatures(
        lines, SimilarityConfig()
    ).collect()
    buckets = {row.line: set(row.buckets) for row in signatures}
    expected_pairs = {
        (i, i + 1) for i in range(0, len(texts), 2) if buckets[i] & buckets[i + 1]
    }
    candidates = line_dedup._find_candidate_pairs(lines, SimilarityConfig()).collect()
    matched_pairs = expected_pairs & {
        tuple(sorted((row.leader, row.line))) for row in candidates
    }
    assert len(matched_pairs) == len(expected_pairs) > 30


def test_scratch_tables_stay_smaller_than_input_despite_lsh_collisions(
    spark, monkeypatch
):
    random = Random(14)
    sizes = []
    original_store = scratch._store

    def store_and_record_size(df, folder):
        stored_df = original_store(df, folder)
        sizes.append(get_input_bytes(stored_df))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_record_size)
    prefixes = [random_prose(random, 150) for _ in range(30)]
    texts = [
        f"{prefix} {random_prose(random, 100)}"
        for prefix in prefixes
        for _ in range(10)
    ]
    near_duplicates = [apply_random_edits(random, text, 3) for text in texts[::15]]
    actual = drop_similar_lines(
        documents(spark, enumerate(texts + near_duplicates))
    ).collect()
    assert sorted(row.text for row in actual if not row.n_removed) == sorted(texts)
    assert max(sizes) < sum(map(len, texts))


def test_sketch_filter_keeps_similar_pairs_and_rejects_disjoint_pairs_across_lengths(
    spark,
):
    random, text_pairs = Random(15), []
    for length in (
        1,
        7,
        8,
        9,
        *(n + (64 << power) for power in range(6) for n in (5, 6, 7, 8)),
    ):
        text, unrelated = (random_prose(random, length)[:length] for _ in range(2))
        variants = (
            text[: length * 6 // 7 + 1],
            text + unrelated[: length // 6],
            unrelated,
        )
        text_pairs += [(text, variant) for variant in variants] + [(text * 2, text * 9)]
    texts = [text for pair in text_pairs for text in pair]
    lines = spark.createDataFrame(list(enumerate(texts)), "line BIGINT, text STRING")
    pairs = spark.range(0, len(texts), 2).selectExpr("id AS leader", "id + 1 AS line")
    sketches = line_dedup._compute_bitmap_sketches(lines, pairs, SimilarityConfig())
    joined = pairs.join(sketches, "line").join(
        sketches.toDF("leader", "leading"), "leader"
    )
    candidates = joined.filter(
        line_dedup._may_be_similar(joined.sketch, joined.leading, SimilarityConfig())
    )
    candidate_ids = {row.leader // 2 for row in candidates.collect()}
    for pair_id, (a, b) in enumerate(map(shingles, pair) for pair in text_pairs):
        if 100 * len(a & b) >= 80 * len(a | b):
            assert pair_id in candidate_ids
        elif len(a) > 50 and not a & b:
            assert pair_id not in candidate_ids


def test_signatures_are_independent_of_shingles_per_row(spark, monkeypatch):
    text = random_prose(Random(16), 30)
    lines = spark.createDataFrame(
        [(n, text[:n]) for n in range(1, 60)], "line BIGINT, text STRING"
    )
    expected = line_dedup._compute_minhash_signatures(
        lines, SimilarityConfig()
    ).collect()
    monkeypatch.setattr(line_dedup, "_SHINGLES_PER_ROW", 3)
    assert_same_rows(
        line_dedup._compute_minhash_signatures(lines, SimilarityConfig()), expected
    )


def test_similar_line_detection_scans_input_only_twice(
    spark, monkeypatch, tmp_path, nothing_is_small
):
    random = Random(17)
    scans = []
    original_store = scratch._store
    base_lines = [random_prose(random, 30) for _ in range(10)]
    footer = random_prose(random, 8)
    texts = [
        f"{apply_random_edits(random, base, 2)}\n{random_prose(random, 9)}\n{footer}"
        for base in base_lines * 4
    ]
    rows = list(enumerate(texts))
    folder = str(tmp_path / "documents")
    documents(spark, rows).write.parquet(folder)
    docs = spark.read.parquet(folder)

    def store_and_record_scan(df, target):
        scans.append(set(docs.inputFiles()) <= set(df.inputFiles()))
        return original_store(df, target)

    monkeypatch.setattr(scratch, "_store", store_and_record_scan)
    actual = drop_similar_lines(docs, SimilarityConfig(bands=16, rows=1)).collect()
    assert_same_rows(
        [(r.doc_id, r.text, r.n_removed) for r in actual], reference_line_dedup(rows)
    )
    assert sum(scans) == 2


def test_empty_input_returns_no_rows(spark):
    assert drop_similar_lines(documents(spark, [])).collect() == []
