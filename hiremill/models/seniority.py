"""Predict seniority buckets for vacancies with missing or unrecognized level codes.

Uses a naive Bayes classifier over the title words and pay band. It needs only counts, so training
is an aggregation with no iteration.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log,
    when,
)

from hiremill.domain import FLAT_LEVELS
from hiremill.functions.aggregates import total
from hiremill.functions.levels import seniority
from hiremill.functions.money import pay
from hiremill.models.features import (
    TRAINING_END,
    explode_terms,
    published_before,
    with_term_sums,
)
from hiremill.scratch import materialize_with_totals
from hiremill.sources.tables import read_table

# Ratio between the lower bounds of consecutive pay bands.
PAY_BAND_RATIO = 1.25

# Ties go to the earliest bucket. The first is also the default when there is no training data.
BUCKETS = ("middle", "junior", "senior")


@dataclass(frozen=True)
class SeniorityModel:
    """Naive Bayes model with per-bucket ``term`` log-likelihoods and unnormalized log priors."""

    likelihoods: DataFrame
    priors: dict[str, float]

    @classmethod
    def fit(cls, labelled: DataFrame) -> SeniorityModel:
        """Fit the model on vacancies whose ``label`` is one of ``BUCKETS``."""
        bucket_counts = (
            total(when(col("label") == b, col("count"))).alias(b) for b in BUCKETS
        )
        examples = labelled.groupBy("title", _pay_band(), "label").count()
        # Each vacancy has exactly one pay band, so the band counts sum to the vacancy count.
        is_band = col("term").startswith("pay_band=")
        counts, totals = materialize_with_totals(
            examples.select("label", "count", explode_terms("pay_band"))
            .groupBy("term")
            .agg(*bucket_counts),
            terms=count("*"),
            **{b: total(b) for b in BUCKETS},
            **{f"{b}_vacancies": total(when(is_band, col(b))) for b in BUCKETS},
        )
        term_probs = {
            b: (col(b) + 1) / max(totals[b] + totals["terms"], 1) for b in BUCKETS
        }
        likelihoods = counts.select(
            "term", *(log(term_probs[b]).alias(f"_{b}") for b in BUCKETS)
        )
        priors = {
            b: math.log(size) for b in BUCKETS if (size := totals[f"{b}_vacancies"])
        }
        return cls(likelihoods, priors or {BUCKETS[0]: 0.0})

    def predict(self, vacancies: DataFrame) -> DataFrame:
        """Add the ``predicted`` bucket. The existing level code is not used as a feature."""
        log_scores = array(
            *(col(f"_{bucket}") + prior for bucket, prior in self.priors.items())
        )
        best_index = array_position(log_scores, array_max(log_scores)).cast("int") - 1
        scored = with_term_sums(
            vacancies.select("*", _pay_band()), self.likelihoods, "pay_band"
        )
        return scored.select(
            *vacancies.columns, lit(list(self.priors))[best_index].alias("predicted")
        )


def _pay_band() -> Column:
    return floor(log(PAY_BAND_RATIO, pay())).alias("pay_band")


def seniority_model_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual (if known) and predicted bucket for vacancies outside the training set."""
    vacancies = read_table(spark, sf_dir, "vacancies")
    vacancies = vacancies.withColumn(
        "label", seniority("experience_level", FLAT_LEVELS)
    )
    is_training = isnotnull("label") & published_before(TRAINING_END).eqNullSafe(True)
    model = SeniorityModel.fit(vacancies.filter(is_training))
    predictions = model.predict(vacancies.filter(~is_training))
    return predictions.select("vacancy_id", "source", "label", "predicted")
