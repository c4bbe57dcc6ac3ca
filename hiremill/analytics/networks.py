"""Graph analytics on postings: employer-skill PageRank and skill co-occurrence communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, size

from hiremill.analytics.skills import resolve_skill_names, build_skill_baskets
from hiremill.functions.aggregates import leader, row_count
from hiremill.operators.graphs import bipartite_pagerank, detect_communities
from hiremill.operators.itemsets import find_frequent_itemsets
from hiremill.operators.joins import lookup
from hiremill.scratch import materialize
from hiremill.sources.core import CoreTables

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85

# Weight a vacancy contributes to each of its skills, split across that skill's co-occurrence edges.
_EDGE_WEIGHT_SCALE = 100_000


def compute_employer_skill_pagerank(
    core: CoreTables,
    iterations: int = PAGERANK_ITERATIONS,
    damping: float = PAGERANK_DAMPING,
) -> DataFrame:
    """Compute PageRank on the company-skill graph, with edges weighted by active vacancy count."""
    edges = (
        core.active.filter("company_id IS NOT NULL")
        .join(core.links, "vacancy_id")
        .groupBy(col("company_id").alias("left"), col("skill_id").alias("right"))
        .agg(row_count("weight"))
    )
    return bipartite_pagerank(edges, iterations, damping).selectExpr(
        "if(side = 'left', 'company', 'skill') AS kind", "node AS node_id", "score"
    )


def detect_skill_communities(core: CoreTables) -> DataFrame:
    """Assign each linked skill to a technology ``stack``, named after its most demanded skill.

    ``cohesion`` is the share of a skill's edge weight that is internal to its stack. Postings that
    list many skills contribute less weight to each pair. An isolated skill forms its own stack.
    """
    baskets, _ = build_skill_baskets(core)
    edge_weight = ceil(_EDGE_WEIGHT_SCALE / (size("items") - 1))
    scaled_baskets = baskets.filter(size("items") > 1).withColumn(
        "weight", col("weight") * edge_weight
    )
    _, edges = find_frequent_itemsets(scaled_baskets, min_weight=1, max_size=2)
    (skill_counts,) = find_frequent_itemsets(baskets, min_weight=1, max_size=1)
    skills = (
        skill_counts.toDF("node", "vacancy_ids")
        .join(detect_communities(edges), "node", "left")
        .selectExpr(
            "node AS skill_name",
            "coalesce(community, node) AS community",
            "vacancy_ids",
            "inside / strength AS cohesion",
        )
    )
    skills = materialize(resolve_skill_names(skills, core, "skill_name"))
    stacks = skills.groupBy("community").agg(
        leader("skill_name", "vacancy_ids").alias("stack"), row_count("stack_size")
    )
    return lookup(skills, stacks, "community").select(
        "skill_name", "stack", "stack_size", "vacancy_ids", "cohesion"
    )


def employer_skill_rank_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the centrality of each company and skill after 20 PageRank iterations."""
    return compute_employer_skill_pagerank(CoreTables.from_folder(spark, sf_dir))


def skill_communities_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all skills linked to a vacancy into technology stacks."""
    return detect_skill_communities(CoreTables.from_folder(spark, sf_dir))
