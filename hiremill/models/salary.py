"""Estimate monthly pay to impute missing salaries.

Pay is modelled as a product of factors for the title words, experience level, city and employment
conditions. Terms are target-encoded: a term's effect is the mean log pay of its vacancies minus the
global mean. Because terms are correlated, a regression then weights each column's summed effects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from hiremill.functions.aggregates import row_count, total
from hiremill.functions.money import pay
from hiremill.models.features import (
    TRAINING_END,
    explode_terms,
    published_before,
    with_term_sums,
)
from hiremill.scratch import materialize
from hiremill.sources.tables import read_table

PAY_FACTORS = ("source", "experience_level", "city_id", "employment_type", "schedule")

# Smoothing pseudo-count of average-pay vacancies per term. Shrinks rare terms towards the mean.
PRIOR_VACANCIES = 10

# Fraction winsorized at each tail of the pay distribution, so outliers don't distort the fit.
TAIL_SHARE = 0.01

# Prediction, in roubles, when there is no training data.
FALLBACK_PAY = 100_000

_EFFECT_COLUMNS = {f"_{column}_effect": column for column in ("title", *PAY_FACTORS)}


@dataclass(frozen=True)
class SalaryModel:
    """Per-term ``effects`` and the ``estimate`` expression that converts their sums to pay."""

    effects: DataFrame
    estimate: Column

    @classmethod
    def fit(cls, vacancies: DataFrame) -> SalaryModel:
        """Fit the model on vacancies with positive pay."""
        labelled = vacancies.filter(pay() > 0).withColumn("label", log(pay()))
        quantiles = percentile_approx("label", [TAIL_SHARE, 1 - TAIL_SHARE])
        mean, bounds = labelled.agg(avg("label"), quantiles).first()
        mean, lower, upper = (mean, *bounds) if bounds else [math.log(FALLBACK_PAY)] * 3
        # Collapse vacancies with identical features into one weighted example; the fit is the same.
        residual_sum = F.sum(_clamp(col("label"), lower, upper) - mean).alias("excess")
        examples = materialize(
            labelled.groupBy("title", *PAY_FACTORS).agg(
                residual_sum, row_count("weight")
            )
        )
        effects = materialize(_compute_term_effects(examples))
        log_pay = mean + _fit_regression(
            with_term_sums(examples, effects, *PAY_FACTORS)
        )
        return cls(effects, exp(_clamp(log_pay, lower, upper)))

    def predict(self, vacancies: DataFrame) -> DataFrame:
        """Add ``predicted_pay``. Existing salary columns are not used as features."""
        scored = with_term_sums(vacancies, self.effects, *PAY_FACTORS)
        return scored.select(*vacancies.columns, self.estimate.alias("predicted_pay"))


def _compute_term_effects(examples: DataFrame) -> DataFrame:
    """Compute the smoothed effect per ``term``, in the effect column of its source feature."""
    effect = F.sum("excess") / (F.sum("weight") + PRIOR_VACANCIES)
    source_col = expr("if(contains(term, '='), split_part(term, '=', 1), 'title')")
    effects = (
        when(source_col == column, effect).alias(name)
        for name, column in _EFFECT_COLUMNS.items()
    )
    return (
        examples.select("*", explode_terms(*PAY_FACTORS)).groupBy("term").agg(*effects)
    )


def _fit_regression(examples: DataFrame) -> Column:
    """Fit a ridge regression of centred log pay on the effects and return the linear predictor."""
    features = [lit(1.0), *map(col, _EFFECT_COLUMNS)]
    weighted_cols = [*(feature * col("weight") for feature in features), col("excess")]
    products = (array(*(total(a * b) for b in weighted_cols)) for a in features)
    normal_eqs = np.array(examples.agg(*products).first())
    coefs = np.linalg.solve(
        normal_eqs[:, :-1] + 0.01 * np.eye(len(features)), normal_eqs[:, -1]
    )
    return sum(coef * feature for coef, feature in zip(coefs.tolist(), features))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def salary_model_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual and predicted pay for vacancies published on or after ``TRAINING_END``."""
    vacancies = read_table(spark, sf_dir, "vacancies")
    model = SalaryModel.fit(vacancies.filter(published_before(TRAINING_END)))
    return model.predict(vacancies.filter(~published_before(TRAINING_END))).select(
        "vacancy_id", "source", pay().alias("actual_pay"), "predicted_pay"
    )
