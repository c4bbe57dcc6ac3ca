"""Job board feeds: search, detail lookup, field pruning and JSON envelopes.

Pagination produces duplicate postings, so feed rows with the same id are deduplicated here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    from_json,
    lit,
    lower,
    transform,
    when,
)

from hiremill.domain import FLAT_BOARD, MAX_AGE_DAYS, NESTED_BOARD, REPORT_DATE
from hiremill.functions.variants import to_json_line
from hiremill.operators.joins import prefilter_by_join_keys, union_all
from hiremill.operators.ranking import top_n_per_group
from hiremill.sources.tables import read_table, read_tables

# The 16 fields of a flat posting that the warehouse keeps, with their pruned data types.
PRUNED_FIELDS = {
    "id": "BIGINT",
    "job_title": "STRING",
    "date_posted": "DATE",
    "seniority": "STRING",
    "remote": "BOOLEAN",
    "hybrid": "BOOLEAN",
    "min_annual_salary": "DECIMAL(14,2)",
    "max_annual_salary": "DECIMAL(14,2)",
    "min_annual_salary_usd": "DECIMAL(14,2)",
    "max_annual_salary_usd": "DECIMAL(14,2)",
    "salary_currency": "STRING",
    "company": "STRING",
    "company_object": "STRUCT<name STRING, industry STRING>",
    "locations": "ARRAY<STRUCT<city STRING, country_code STRING, country_name STRING>>",
    "technology_slugs": "ARRAY<STRING>",
    "employment_statuses": "ARRAY<STRING>",
}
PRUNED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PRUNED_FIELDS.items()
)


def pruned_posting() -> Column:
    """Project a flat feed row to ``PRUNED_SCHEMA``, preserving null structs and array elements."""

    def select_fields(struct: Column, *names: str) -> Column:
        return when(
            struct.isNotNull(), F.struct(*(struct[name].alias(name) for name in names))
        )

    nested_columns = {
        "company_object": select_fields(col("company_object"), "name", "industry"),
        "locations": transform(
            "locations",
            lambda location: select_fields(
                location, "city", "country_code", "country_name"
            ),
        ),
    }
    return F.struct(
        *(
            nested_columns[n].alias(n) if n in nested_columns else n
            for n in PRUNED_FIELDS
        )
    )


def salary_usd() -> Column:
    """Return a flat posting's annual USD salary for searches: the maximum, or else the minimum."""
    return coalesce("max_annual_salary_usd", "min_annual_salary_usd")


def query_slug(phrase: str) -> str:
    """Convert a search phrase to a lowercase file name, replacing spaces with underscores."""
    return phrase.lower().replace(" ", "_")


@dataclass(frozen=True)
class FlatSearch:
    """A search of the flat board, most recently discovered postings first.

    ``posted_since`` overrides ``max_age_days``. Empty ``countries`` or ``technologies`` apply no
    filter. ``extra`` holds additional equality filters, keyed by column name or dotted path.
    """

    titles: Sequence[str]
    as_of: date
    limit: int = 500
    countries: Sequence[str] = ()
    posted_since: date | None = None
    max_age_days: int = MAX_AGE_DAYS
    technologies: Sequence[str] = ()
    min_salary_usd: int = 1
    extra: Mapping[str, object] = field(default_factory=dict)

    @property
    def lower_bound(self) -> date:
        """The earliest posting date that matches."""
        return self.posted_since or self.as_of - timedelta(days=self.max_age_days)

    def run(self, feed: DataFrame) -> DataFrame:
        """Return the top ``limit`` postings per title, with ``query_slug`` and ``position``."""
        feed = feed.filter(col("date_posted") >= self.lower_bound)
        feed = feed.filter(salary_usd() >= self.min_salary_usd)
        if self.countries:
            feed = feed.filter(
                arrays_overlap("locations.country_code", lit([*self.countries]))
            )
        if self.technologies:
            feed = feed.filter(
                arrays_overlap("technology_slugs", lit([*self.technologies]))
            )
        order_by = [desc_nulls_last("discovered_at"), desc("date_posted")]
        return _search(feed, "job_title", self.titles, self.extra, order_by, self.limit)


@dataclass(frozen=True)
class NestedSearch:
    """A search of the nested board, newest postings first. ``area=None`` searches all areas."""

    titles: Sequence[str]
    limit: int = 500
    area: str | None = "1"
    extra: Mapping[str, object] = field(default_factory=dict)

    def run(self, feed: DataFrame) -> DataFrame:
        """Return the top ``limit`` postings per title, with ``query_slug`` and ``position``."""
        filters = (
            self.extra if self.area is None else {"area.id": self.area, **self.extra}
        )
        order_by = [desc_nulls_last("published_at")]
        return _search(feed, "name", self.titles, filters, order_by, self.limit)


def _search(
    feed: DataFrame,
    title_col: str,
    phrases: Sequence[str],
    filters: Mapping[str, object],
    order_by: list[Column],
    limit: int,
) -> DataFrame:
    """Search for all phrases in a single scan of the feed."""
    if isinstance(phrases, str) or not phrases:
        raise ValueError("a search needs a list of one or more titles")
    for path, value in filters.items():
        feed = feed.filter(col(path) == value)
    title_lower = lower(title_col)
    slugs = array(
        *(when(title_lower.contains(p.lower()), query_slug(p)) for p in phrases)
    )
    hits = (
        feed.withColumn("query_slug", explode(slugs))
        .filter("query_slug IS NOT NULL")
        .dropDuplicates(["query_slug", "id"])
    )
    return top_n_per_group(hits, ["query_slug"], order_by, limit, identity="id")


def fetch_details(requested_df: DataFrame, nested_feed: DataFrame) -> DataFrame:
    """Look up each requested ``vacancy_id`` in the nested feed; details are null if not found."""
    details = nested_feed.selectExpr(
        "id AS vacancy_id",
        "true AS found",
        "name AS title",
        "employer.name AS company",
        "area.name AS city",
        "salary.`from` AS salary_from",
        "salary.currency",
        "filter(ifnull(key_skills.name, array()), skill -> skill <> '') AS skills",
    )
    details = prefilter_by_join_keys(
        details, requested_df, "vacancy_id"
    ).dropDuplicates(["vacancy_id"])
    return (
        requested_df.select("vacancy_id")
        .join(details, "vacancy_id", "left")
        .fillna({"found": False})
    )


def wrap_postings(feeds: Mapping[str, DataFrame], extracted_at: datetime) -> DataFrame:
    """Union feeds with different schemas by wrapping each full posting in a JSON ``envelope``."""

    def wrap_feed(name: str, feed: DataFrame) -> DataFrame:
        source = lit(name).alias("source")
        timestamp = lit(extracted_at.isoformat()).alias("extracted_at")
        envelope = to_json_line(
            F.struct(source, timestamp, F.struct("*").alias("raw_data"))
        )
        vacancy_id = col("id").cast("string").alias("vacancy_id")
        return feed.select(source, vacancy_id, envelope.alias("envelope"))

    envelopes = union_all(wrap_feed(name, feed) for name, feed in feeds.items())
    return envelopes.dropDuplicates(["source", "vacancy_id"])


def posting_search_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 500 latest remote engineering jobs in ETL or streaming paying at least $30,000."""
    search = FlatSearch(
        ["engineer"],
        REPORT_DATE,
        technologies=["etl", "streaming"],
        min_salary_usd=30_000,
        extra={"remote": True},
    )
    output_columns = [
        "position",
        "id",
        "job_title",
        "company",
        "date_posted",
        "discovered_at",
    ]
    hits = search.run(read_table(spark, sf_dir, "flat_feed"))
    return hits.select(*output_columns, salary_usd().alias("salary_usd"))


def posting_lookup_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the current details of every staged nested-board posting."""
    staged_df, feed = read_tables(spark, sf_dir, "vacancies_raw", "nested_feed")
    return fetch_details(staged_df.filter(col("source") == NESTED_BOARD), feed)


def enveloped_source_union_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union both boards' postings as envelopes, then parse out title, company and field count."""
    flat_feed, nested_feed = read_tables(spark, sf_dir, "flat_feed", "nested_feed")
    extracted_at = datetime.combine(REPORT_DATE, time(2))
    envelopes = wrap_postings(
        {FLAT_BOARD: flat_feed, NESTED_BOARD: nested_feed}, extracted_at
    )
    posting_fields = from_json("envelope", "raw_data MAP<STRING, STRING>")["raw_data"]
    return envelopes.withColumn("posting", posting_fields).selectExpr(
        *envelopes.columns,
        "coalesce(posting.job_title, posting.name) AS title",
        "coalesce(posting.company, from_json(posting.employer, 'name STRING').name) AS company",
        "size(posting) AS member_count",
    )
