"""Tests for operators against brute-force reference implementations on data with a skewed key."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, floor, sort_array

from hiremill.operators import graphs, itemsets, joins, ranking, sequences, sizing
from hiremill.operators.quantiles import exact_percentiles
from hiremill.scratch import materialize
from tests.compare import (
    assert_same_rows,
    reference_pagerank,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.made_up import make_dataframe

START = datetime(2026, 3, 29, 1, 30)


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


def random_skewed_keys(rng, count):
    return rng.choices([0, 1, 2, 3, 4], weights=[6, 1, 1, 1, 1], k=count)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_unsalted_join(spark, dice, nothing_is_small, how):
    facts = make_dataframe(
        spark,
        "k BIGINT, n INT",
        zip([*random_skewed_keys(dice, 90), *[None] * 9], range(99)),
    )
    dimension = make_dataframe(
        spark, "k INT, name STRING", [(0, "a"), (1, "b"), (1, "c"), (None, "d")]
    )
    joined = joins.lookup(facts.repartition(5), dimension, "k", how=how)
    assert "_salt" in get_physical_plan(joined)
    assert_same_rows(joined, facts.join(dimension, "k", how))


def test_prefilter_by_join_keys_keeps_all_matching_rows(spark, little_is_small):
    large_df = materialize(spark.range(100_000).selectExpr("id AS k", "id % 2 AS side"))
    batch_df = make_dataframe(spark, "k INT, side INT", [(4, 0), (5, 0), (7, 1)])
    assert collect_sorted_rows(
        joins.prefilter_by_join_keys(large_df, batch_df, "k", "side")
    ) == [(4, 0), (7, 1)]


def test_repartitions_only_when_scan_leaves_cores_idle(spark):
    def make_hashed_df(num_rows, num_files):
        return materialize(
            spark.range(num_rows, numPartitions=num_files).selectExpr(
                "xxhash64(id) AS n"
            )
        )

    cores = spark.sparkContext.defaultParallelism
    tiny = make_hashed_df(10, 1)
    one_file = make_hashed_df(50_000, 1)
    many_files = make_hashed_df(600_000 * cores, cores)
    assert (
        sizing.repartition_for_parallelism(tiny) is tiny
        and sizing.repartition_for_parallelism(many_files) is many_files
    )
    assert (
        f"RoundRobinPartitioning({cores})"
        in get_physical_plan(sizing.repartition_for_parallelism(one_file))
        or cores == 1
    )


@pytest.mark.parametrize("band_width", [0.02, 7, 10_000])
def test_percentiles_are_exact(spark, dice, either_size, band_width):
    values = [None, *(Decimal(dice.randrange(-3000, 9000)) / 100 for _ in range(40))]
    rows = [
        (key or None, dice.choice(values), dice.randrange(1, 4))
        for key in random_skewed_keys(dice, 150)
    ]
    percents = {f"p{p}": p for p in (0, 10, 33, 50, 99, 100)}
    groups = defaultdict(list)
    for key, value, weight in rows:
        groups[key] += [value] * weight * (value is not None)

    def compute_percentile(ordered, percent):
        rank, remainder = divmod(percent * (len(ordered) - 1), 100)
        return (
            ordered[rank]
            + (ordered[rank + bool(remainder)] - ordered[rank]) * remainder / 100
        )

    weighted = make_dataframe(
        spark, "k INT, v DECIMAL(12,2), w INT", [*rows, (9, None, 1)]
    )
    expected = [
        (
            key,
            len(group),
            *(compute_percentile(sorted(group), p) for p in percents.values()),
        )
        for key, group in groups.items()
    ]
    actual = exact_percentiles(weighted, ["k"], col("v"), percents, "w", band_width)
    assert_same_rows(actual, [*expected, (9, 0, *[None] * len(percents))])


def test_percentile_bands_and_values_share_one_scan_and_shuffle(spark):
    rows = [
        (None, 5),
        (None, 5),
        (None, 90_000),
        (1, None),
        (1, -20_000),
        (1, 40_000),
        (2, None),
    ]
    medians = exact_percentiles(
        make_dataframe(spark, "k INT, v INT", rows), ["k"], col("v"), {"p": 50}
    )
    assert_same_rows(medians.collect(), [(None, 3, 5), (1, 2, 10_000), (2, 0, None)])
    final_plan = get_physical_plan(medians).partition("== Initial Plan ==")[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("ReusedExchange")) == (
        2,
        1,
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_is_exact_below_and_above_limit_pushdown_threshold(
    spark, dice, limit
):
    rows = [
        (key, dice.randrange(50), n)
        for n, key in enumerate(random_skewed_keys(dice, 3000))
    ]
    actual = ranking.top_n_per_group(
        make_dataframe(spark, "k INT, score INT, n INT", rows),
        ["k"],
        [desc("score")],
        limit,
        "n",
    )
    ordered = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    expected = [
        (*row, position)
        for _, group in itertools.groupby(ordered, key=lambda row: row[0])
        for position, row in enumerate(itertools.islice(group, limit), 1)
    ]
    assert_same_rows(actual, expected)


def test_row_numbers_are_consecutive_across_blocks(spark, dice):
    rows = list(zip(random_skewed_keys(dice, 200), dice.sample(range(-50, 900), 200)))
    numbered = ranking.with_row_numbers(
        make_dataframe(spark, "k INT, place INT", rows),
        ["k"],
        floor(col("place") / 40),
        "place",
        "no",
    )
    expected = [
        (k, position, sum(j == k and p <= position for j, p in rows))
        for k, position in rows
    ]
    assert_same_rows(numbered.select("k", "place", "no"), expected)


def test_sessionize_merges_overlapping_and_nearby_intervals(spark, dice):
    starts = ((key, dice.randrange(900)) for key in random_skewed_keys(dice, 120))
    intervals = sorted(
        (key, start, start + dice.choice([0, 0, 3, 40])) for key, start in starts
    )
    expected = []
    for key, start, end in intervals:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 10:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])

    def to_timestamp_row(key, start, end, count=1):
        return (
            key,
            START + timedelta(minutes=start),
            START + timedelta(minutes=end),
            count,
        )

    schema = "k INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, n INT"
    df = make_dataframe(
        spark, schema, [to_timestamp_row(*interval) for interval in intervals]
    )
    sessions = sequences.sessionize(
        df, ["k"], "a", "b", timedelta(minutes=10), n=F.sum("n")
    )
    assert_same_rows(sessions, [to_timestamp_row(*session) for session in expected])


@pytest.mark.parametrize("reach", [timedelta(minutes=15), timedelta(seconds=100)])
def test_asof_join_matches_latest_event_within_tolerance(spark, dice, reach):
    def random_timestamp():
        return (
            START
            + dice.randrange(150) * reach / 5
            + timedelta(microseconds=dice.randrange(2))
        )

    events = [
        (key, random_timestamp(), n)
        for n, key in enumerate(random_skewed_keys(dice, 150))
    ]
    probes = [(key, random_timestamp()) for key in random_skewed_keys(dice, 400)]

    def find_latest_event(key, as_of):
        candidates = [
            (time, n)
            for k, time, n in events
            if k == key and as_of - reach <= time <= as_of
        ]
        return max(candidates)[1] if candidates else None

    actual = sequences.asof_join(
        make_dataframe(spark, "k INT, at TIMESTAMP_NTZ", probes),
        make_dataframe(spark, "k INT, at TIMESTAMP_NTZ, event INT", events),
        ["k"],
        reach,
    )
    assert_same_rows(
        actual, [(*probe, find_latest_event(*probe)) for probe in set(probes)]
    )


def test_consecutive_duplicates_are_collapsed_across_blocks(spark, dice):
    contents = dice.choices(["a", "b", None], weights=[8, 1, 1], k=300)
    rows = sorted(
        (k, n // 20, n // 4, n, contents[n])
        for n, k in enumerate(random_skewed_keys(dice, 300))
    )
    expected = []
    for key, history in itertools.groupby(rows, key=lambda row: row[0]):
        runs = [
            list(run) for _, run in itertools.groupby(history, key=lambda row: row[4])
        ]
        for version, (run, next_run) in enumerate(
            itertools.zip_longest(runs, runs[1:]), 1
        ):
            valid_to = next_run and next_run[0][1]
            expected.append((key, version, run[0][4], run[0][1], valid_to, len(run)))
    history = make_dataframe(
        spark, "k INT, day INT, file INT, place INT, content STRING", rows
    )
    actual = sequences.collapse_consecutive_duplicates(
        history, ["k"], ["day", "file"], "place", ["content"]
    )
    assert_same_rows(actual, expected)


def test_frequent_itemsets_match_brute_force_counts(spark, dice, either_size):
    baskets = [dice.sample(range(12), dice.randrange(1, 8)) for _ in range(80)] + [
        [1, 2, 3]
    ] * 40
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket * 2]
    weighted_baskets, count = itemsets.build_weighted_baskets(
        make_dataframe(spark, "b INT, i INT", rows), "b", "i"
    )
    assert count == len(baskets)
    for size, actual in enumerate(
        itemsets.find_frequent_itemsets(weighted_baskets, 6, 3), 1
    ):
        counts = Counter(
            s for b in baskets for s in itertools.combinations(sorted(b), size)
        )
        assert_same_rows(actual, [(*items, n) for items, n in counts.items() if n >= 6])


def test_connected_components_of_long_paths_and_star_graph(spark, dice):
    ordered = list(range(100))
    shuffled = dice.sample(range(100, 250), 150)
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (999, 999),
    ]
    edges += [(400, leaf) for leaf in range(300, 400)] * 2
    expected = [
        (node, min(component))
        for component in (ordered, shuffled, range(300, 401))
        for node in component
    ]
    roots = graphs.find_component_roots(make_dataframe(spark, "a INT, b INT", edges))
    assert_same_rows(roots, [(node, root) for node, root in expected if node != root])


@pytest.mark.parametrize("steps", [2, 3])
def test_pagerank_runs_exact_number_of_iterations(spark, dice, either_size, steps):
    pairs = {(dice.randrange(15), right) for right in random_skewed_keys(dice, 40)}
    edges = [(left, right, dice.randrange(1, 9)) for left, right in pairs]
    expected = reference_pagerank(edges, steps, sides=("left", "right"))
    graph = make_dataframe(spark, "left INT, right INT, weight INT", edges)
    assert_same_rows(graphs.bipartite_pagerank(graph, steps, 0.85), expected)


def test_community_detection_recovers_known_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [
        (a, b, 10) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(0, 10, 1), (11, 20, 1), (21, 1, 1), (30, 31, 5)]
    communities = graphs.detect_communities(
        make_dataframe(spark, "a INT, b INT, weight BIGINT", edges)
    )
    members = communities.groupBy("community").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert_same_rows(
        members.select("nodes"), [[list(nodes)] for nodes in [*cliques, (30, 31)]]
    )


def test_community_detection_raises_if_not_converged(spark):
    ring = spark.range(30).selectExpr("id AS a", "(id + 1) % 30 AS b", "1 AS weight")
    with pytest.raises(graphs.ConvergenceError):
        graphs.detect_communities(ring, max_passes=1)
