"""Suggest skills from job titles to tag postings that have no skill list.

The model is a decision list (Rivest, 1987) stored as a table. It maps each unigram and bigram in
the training titles to its most likely skills. A vacancy gets the skills of its top-scoring term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)

from hiremill.functions.aggregates import row_count, sum_columns
from hiremill.functions.text import words
from hiremill.models.features import TRAINING_END, published_before
from hiremill.operators.joins import lookup, union_all
from hiremill.operators.ranking import top_n_per_group
from hiremill.operators.sizing import materialize_if_large
from hiremill.scratch import materialize, materialize_with_totals
from hiremill.sources.core import CoreTables

NUM_SUGGESTIONS = 5

# Smoothing pseudo-count. Shrinks the skill rates of rare terms towards the global rates.
PRIOR_VACANCIES = 15

# Fallback term added to every title, so that unseen titles get the most frequent skills.
_ANY_TITLE = ""


def train_suggestion_model(
    core: CoreTables, train_df: DataFrame, top_n: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the ``top_n`` most likely ``skills`` per ``term``, ranked, with ``expected_hits``."""
    # Count each vacancy once per skill, plus once under a null skill to get the vacancy total.
    per_title = (
        union_all([core.with_skills(train_df), train_df])
        .groupBy("title", "skill_name")
        .agg(row_count("vacancies"))
    )
    counts, totals = materialize_with_totals(
        _with_terms(per_title)
        .groupBy("term", "skill_name")
        .agg(*sum_columns("vacancies")),
        vacancies=F.max("vacancies"),
    )
    term_counts = counts.filter("skill_name IS NULL").selectExpr(
        "term", "vacancies AS with_term"
    )
    observed = counts.filter("skill_name IS NOT NULL")
    base_rates = observed.filter(col("term") == _ANY_TITLE).select(
        "skill_name", (col("vacancies") / lit(totals["vacancies"])).alias("overall")
    )
    # A skill that never co-occurs with a term can only rank if it is in the global top N.
    top_skills = [
        name
        for name, _ in base_rates.orderBy(desc("overall"), "skill_name").take(top_n)
    ]
    fallback = term_counts.select(
        "term", explode(lit(top_skills).cast("array<string>")), lit(0)
    )
    candidates = (
        observed.union(fallback)
        .groupBy("term", "skill_name")
        .agg(*sum_columns("vacancies"))
    )
    probability = (col("vacancies") + PRIOR_VACANCIES * col("overall")) / (
        col("with_term") + PRIOR_VACANCIES
    )
    scored = lookup(candidates, materialize_if_large(base_rates), "skill_name").join(
        term_counts, "term"
    )
    scored = scored.withColumn("chance", probability)
    ranked_skills = sort_array(collect_list(struct("position", "skill_name")))[
        "skill_name"
    ]
    return materialize(
        top_n_per_group(
            scored, ["term"], [desc("chance")], top_n, identity="skill_name"
        )
        .groupBy("term")
        .agg(
            ranked_skills.alias("skills"),
            F.round(F.sum("chance"), 9).alias("expected_hits"),
        )
    )


def suggest_skills(vacancies: DataFrame, model: DataFrame) -> DataFrame:
    """Return suggested skills for each vacancy, ranked by ``position``, using only its title."""
    per_title = (
        lookup(
            _with_terms(vacancies.select("title").distinct()),
            model,
            "term",
            how="inner",
        )
        .groupBy("title")
        .agg(F.max(struct("expected_hits", "skills"))["skills"].alias("skills"))
    )
    return (
        lookup(vacancies, materialize(per_title), "title", how="inner")
        .select(
            "vacancy_id", "source", posexplode("skills").alias("position", "skill_name")
        )
        .withColumn("position", col("position") + 1)
    )


def _with_terms(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``term`` in its title."""
    next_words = F.slice("_words", 2, size("_words"))
    bigrams = zip_with(
        "_words", next_words, lambda word, next_word: concat_ws(" ", word, next_word)
    )
    term = explode(array_distinct(concat("_words", bigrams, lit([_ANY_TITLE]))))
    return (
        df.withColumn("_words", words("title")).withColumn("term", term).drop("_words")
    )


def skill_suggestions_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest five skills for each vacancy published on or after ``TRAINING_END``."""
    core = CoreTables.from_folder(spark, sf_dir)
    model = train_suggestion_model(
        core, core.vacancies.filter(published_before(TRAINING_END))
    )
    return suggest_skills(core.vacancies.filter(~published_before(TRAINING_END)), model)
