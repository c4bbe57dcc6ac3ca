"""Market segmentation: k-means clustering of vacancies by their required skills."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, sort_array

from hiremill.functions.aggregates import row_count
from hiremill.operators.graphs import ConvergenceError
from hiremill.scratch import materialize, scratch_table
from hiremill.sources.tables import read_table

NUM_SEGMENTS = 10

# Convergence threshold for centroid movement. Distinct profiles are at least 1 apart.
TOLERANCE = 0.01


def build_skill_profiles(vacancy_skills: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return ``skill_count`` and ``skills`` per ``vacancy_id``, and the skill vocabulary.

    The sizes of the vocabulary, each profile and each centroid are bounded by the skill dimension.
    """
    skill = col("skill_id").cast("string")
    profiles = materialize(
        vacancy_skills.groupBy("vacancy_id").agg(
            row_count("skill_count"), sort_array(collect_set(skill)).alias("skills")
        )
    )
    distinct_skills = profiles.select(explode("skills")).distinct().collect()
    return profiles, sorted(skill_id for (skill_id,) in distinct_skills)


def cluster_skill_profiles(
    vacancy_skills: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = 0,
    max_iterations: int = 500,
) -> DataFrame:
    """Return the ``skill_count`` and ``segment`` of each ``vacancy_id`` in ``vacancy_skills``.

    Identical profiles are clustered as one weighted point, so they always share a segment. Raises
    ``ConvergenceError`` if k-means does not converge in fewer than ``max_iterations`` iterations.
    """
    profiles, vocabulary = build_skill_profiles(vacancy_skills)
    if not vocabulary:
        return profiles.select("vacancy_id", "skill_count", lit(0).alias("segment"))
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "skills", "features")
    k_means = KMeans(
        k=num_segments,
        tol=TOLERANCE,
        maxIter=max_iterations,
        seed=seed,
        weightCol="count",
    )
    # Sort so that the seeded initialization doesn't depend on vacancy ids or input row order.
    with scratch_table(
        profiles.groupBy("skills").count().sortWithinPartitions("skills")
    ) as points:
        model = k_means.fit(vectorizer.transform(points))
    if model.summary.numIter >= max_iterations:
        raise ConvergenceError(
            f"the segments still move after {max_iterations} iterations"
        )
    segmented = model.transform(vectorizer.transform(profiles))
    return segmented.selectExpr("vacancy_id", "skill_count", "prediction AS segment")


def skill_profile_segments_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all vacancy ids in ``vacancy_skills`` into ten segments."""
    return cluster_skill_profiles(read_table(spark, sf_dir, "vacancy_skills"))
