"""Mix sources to target weights by Pareto order sampling, using only DataFrame functions.

A source whose target is 2.4 times its size first contributes two guaranteed copies of every
document. The remaining 0.4 is a fixed-size sample (Rosén, 1997): documents are ranked by the ratio
of random odds to inclusion odds, and those ranked first get one extra copy. Targets are measured in
words and sample sizes in documents, so each source is stratified by document length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    nullifzero,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from hiremill.functions.aggregates import total
from hiremill.llm.corpus import (
    pack_docs,
    index_range,
    read_documents,
    row_key,
    text_or_empty,
    uniform,
    unpack_docs,
    words,
)
from hiremill.operators.joins import lookup
from hiremill.operators.ranking import with_row_numbers
from hiremill.scratch import keeps_only_result, materialize, materialize_with_totals

# Document sizes within a stratum differ by less than 20%, and a source has at most 128 strata.
_STRATA_PER_DOUBLING = 4

# Maps a source's name and 1-based rank (ordered by name, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default``."""
    return lambda source, rank: coalesce(
        *(when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        lit(default),
    )


def round_robin_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns ``weights`` to sources in round-robin order."""
    return lambda source, rank: lit(list(weights))[
        ((rank - 1) % len(weights)).cast("int")
    ]


def word_variety(document_words: Column) -> Column:
    """Return the ratio of distinct words to total words (type-token ratio)."""
    return try_divide(size(array_distinct(document_words)), size(document_words))


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting ``volume`` times the corpus word count across sources by weight.

    Each source is capped at ``max_copies`` times its size, and any excess is redistributed to the
    others. ``preference`` scores a document from 0 to 1, using its words or any of its columns.
    Documents scoring above their stratum's mean are more likely to be sampled. Null counts as 0.
    """

    weigh: WeightFunction = round_robin_weights(1, 2, 3)
    volume: float = 1.0
    max_copies: int = 3
    preference: Callable[[Column], Column] = word_variety
    seed: int = 0


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``inclusion``, the probability of one extra copy. Sizes and targets are word counts. A null
    source is treated as a separate source, and texts that are null or have no words get no copies.
    Rows are counted individually, including duplicates and rows without an id. The plan is
    independent of row order and partitioning.
    """
    return _build_sampling_plan(docs, recipe).drop("row", "origin")


def mix_sources(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Replicate documents per ``plan_mix``, keeping all columns and adding a 0-based ``copy``.

    If several rows have the same id, text and source, all their copies come from one of them.
    """
    join_keys = ["row", "origin"]
    copy_counts = (
        _build_sampling_plan(docs, recipe)
        .filter("copies > 0")
        .groupBy(join_keys)
        .agg(expr("sum(copies) copies"))
    )
    rows = (
        pack_docs(docs, row=row_key(), origin=_source_key())
        .dropDuplicates(join_keys)
        .join(copy_counts, join_keys)
    )
    return unpack_docs(
        rows.withColumn("copy", explode(index_range(col("copies")))), "copy"
    )


def _source_key() -> Column:
    """Return a non-null source key that sorts by code point, with the null source last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


@keeps_only_result
def _build_sampling_plan(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    doc_stats = materialize(_measure_documents(docs, recipe))
    strata = materialize(
        doc_stats.groupBy("origin", "source", "stratum").agg(
            F.count("*").alias("documents"),
            F.sum("size").alias("words"),
            (F.sum("permille") / F.count("*")).alias("mean_permille"),
        )
    )
    strata = materialize(
        _with_sample_sizes(strata, _compute_source_targets(strata, recipe), recipe)
    )
    doc_stats = lookup(doc_stats, strata, "origin", "stratum", counts="documents")
    ranked = _with_pareto_rank(doc_stats, recipe.seed)
    copies = expr("int(if(size > 0, certain + int(rank <= sampled), 0)) AS copies")
    output_cols = ("doc_id", "source", "size", "source_size", "target")
    return ranked.select("row", "origin", *output_cols, copies, "inclusion")


def _measure_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each document's word count, preference score and stratum.

    Scores are stored as integer thousandths so that their sums do not depend on row order.
    """
    document_words = words(text_or_empty())
    score = nanvl(
        coalesce(recipe.preference(document_words).cast("double"), lit(0.0)), lit(0.0)
    )
    return docs.select(
        row_key().alias("row"),
        "doc_id",
        "source",
        _source_key().alias("origin"),
        size(document_words).cast("long").alias("size"),
        floor(1000 * least(greatest(score, lit(0)), lit(1))).alias("permille"),
    ).withColumn(
        "stratum", coalesce(floor(_STRATA_PER_DOUBLING * log2("size")), lit(-1))
    )


def _compute_source_targets(strata: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's ``target`` by water-filling: scale weights up to the word budget."""
    sources, totals = materialize_with_totals(
        strata.groupBy("origin", "source")
        .agg(F.sum("words").alias("source_size"))
        .repartitionByRange("origin")
        .withColumn("range", spark_partition_id()),
        words=total("source_size"),
    )
    weight = recipe.weigh(col("source"), col("place")).cast("double")
    sources = with_row_numbers(sources, [], col("range"), "origin", "place")
    sources = materialize(sources.withColumn("weight", greatest(weight, lit(0.0))))
    max_words = col("source_size") * float(recipe.max_copies)
    scale, next_scale = -1.0, 0.0
    while next_scale > scale:
        scale = next_scale
        is_capped = col("weight") * scale > max_words
        capped_words, uncapped_weight = sources.agg(
            total(when(is_capped, max_words)),
            total(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if uncapped_weight:
            next_scale = (recipe.volume * totals["words"] - capped_words) / float(
                uncapped_weight
            )
    target = least(col("weight") * scale, max_words).alias("target")
    return sources.select("origin", "source_size", target)


def _with_sample_sizes(
    strata: DataFrame, targets: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add each stratum's guaranteed copy count (``certain``) and sample size (``sampled``).

    Samples are allocated in proportion to word count, starting with the longest documents, so that
    strata of shorter documents absorb the rounding error.
    """

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        budget = acc["owed"]
        remaining_words = acc["unserved"] - stratum["words"]
        mean_size = greatest(stratum["words"] / stratum["documents"], lit(1.0))
        expected_count = try_divide(budget, acc["unserved"]) * stratum["documents"]
        rounded = floor(
            expected_count + uniform("origin", stratum["stratum"], lit(recipe.seed))
        )
        min_count = ceil((budget - remaining_words) / mean_size)
        max_count = floor(budget / mean_size)
        count = when(
            min_count <= max_count, least(greatest(rounded, min_count), max_count)
        ).otherwise(floor((budget - remaining_words / 2) / mean_size + 0.5))
        count = least(greatest(count, lit(0)), stratum["documents"])
        return struct(
            (budget - count * mean_size).alias("owed"),
            remaining_words.alias("unserved"),
            array_append(acc["sampled"], count).alias("sampled"),
        )

    initial_state = expr("""named_struct(
        'owed', target - certain * source_size, 'unserved', source_size,
        'sampled', CAST(array() AS ARRAY<BIGINT>))""")
    strata_list = collect_list(struct("stratum", "documents", "words", "mean_permille"))
    return (
        strata.groupBy("origin")
        .agg(sort_array(strata_list, asc=False).alias("strata"))
        .join(targets, "origin")
        .withColumn(
            "certain", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn(
            "sampled", aggregate("strata", initial_state, allocate_stratum)["sampled"]
        )
        .withColumn("served", explode(arrays_zip("strata", "sampled")))
        .select(
            "origin",
            "source_size",
            "target",
            "certain",
            "served.strata.*",
            "served.sampled",
        )
    )


def _with_pareto_rank(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Add ``inclusion`` probabilities that sum to each stratum's sample size, and a ``rank``.

    A stratum of n documents is split into about sqrt(n) sort key ranges, ranked in parallel.
    """

    def to_odds(probability: Column) -> Column:
        return coalesce(nullifzero(try_divide(probability, 1 - probability)), lit(1.0))

    sample_rate = col("sampled") / col("documents")
    inclusion = sample_rate + least(sample_rate, 1 - sample_rate) * expr(
        "(permille - mean_permille) / 1000"
    )
    odds_ratio = to_odds(uniform("row", lit(seed))) / to_odds(col("inclusion"))
    approx_quantile = col("quotient") / (col("quotient") + 1 / to_odds(sample_rate))
    with_sort_key = (
        doc_stats.withColumn("inclusion", inclusion)
        .withColumn("quotient", odds_ratio)
        .withColumn("order", struct("quotient", "row"))
    )
    range_id = floor(approx_quantile * sqrt("documents"))
    return with_row_numbers(
        with_sort_key, ["origin", "stratum"], range_id, "order", "rank"
    )


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word contribution with round-robin source weights of 1, 2 and 3."""
    return plan_mix(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "inclusion",
    )
