"""Access to the five core tables and the joins common to most analyses.

Cities and skills don't grow with the postings, so they are joined without hints, and Spark
auto-broadcasts them based on their size. Companies do grow, so they are joined with ``lookup``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hiremill.domain import UNKNOWN
from hiremill.operators.joins import lookup
from hiremill.sources.tables import read_table
from hiremill.warehouse.tables import (
    CITIES,
    COMPANIES,
    SKILLS,
    VACANCIES,
    VACANCY_SKILLS,
    Table,
)


class CoreTables:
    """Lazily loaded core tables. Use ``CoreTables(snapshot.read)`` to read from a warehouse."""

    def __init__(self, read: Callable[[Table], DataFrame]) -> None:
        self._read = read

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> CoreTables:
        """Return the core tables of an input folder."""
        return cls(lambda table: read_table(spark, folder, table.name))

    def with_vacancies(self, vacancies: DataFrame) -> CoreTables:
        """Return a copy with only the vacancies replaced, for example by a filtered subset."""
        return CoreTables(
            lambda table: vacancies if table is VACANCIES else self._read(table)
        )

    @cached_property
    def vacancies(self) -> DataFrame:
        """One row per vacancy id and source."""
        return self._read(VACANCIES)

    @cached_property
    def links(self) -> DataFrame:
        """The vacancy-skill bridge table. Sources that share a vacancy id share its links."""
        return self._read(VACANCY_SKILLS)

    @cached_property
    def companies(self) -> DataFrame:
        """The company dimension; a name may have several ids."""
        return self._read(COMPANIES)

    @cached_property
    def cities(self) -> DataFrame:
        """The city dimension; a name may have several ids."""
        return self._read(CITIES)

    @cached_property
    def skills(self) -> DataFrame:
        """The skill dimension; a name may have several ids."""
        return self._read(SKILLS)

    @cached_property
    def active(self) -> DataFrame:
        """The vacancies where ``is_active`` is true."""
        return self.vacancies.filter("is_active")

    @cached_property
    def named_links(self) -> DataFrame:
        """The ``vacancy_id`` and ``skill_name`` of every link to a known skill.

        Rows per vacancy id are bounded by the number of skills, so it cannot become a hot key.
        """
        return self.links.join(self.skills, "skill_id").select(
            "vacancy_id", "skill_name"
        )

    @cached_property
    def skill_sets(self) -> DataFrame:
        """Deduplicated ``named_links``.

        Duplicates come from skill ids that share a name or links stored twice. One shuffle on
        ``vacancy_id`` serves both the distinct and a later join to vacancies.
        """
        return self.named_links.repartition("vacancy_id").distinct()

    def with_skills(self, vacancies: DataFrame) -> DataFrame:
        """Join vacancies to their skills, with one row per vacancy and distinct ``skill_name``."""
        return vacancies.join(self.skill_sets, "vacancy_id")

    def with_company_name(
        self, df: DataFrame, how: str = "inner", may_be_hot: bool = True
    ) -> DataFrame:
        """Add ``company_name`` by joining on ``company_id``, dropping unmatched rows by default."""
        company_names = self.companies.selectExpr("company_id", "name AS company_name")
        return lookup(df, company_names, "company_id", how=how, may_be_hot=may_be_hot)

    def with_city_name(
        self, df: DataFrame, unmatched: str | None = UNKNOWN
    ) -> DataFrame:
        """Add ``city_name`` by left-joining on ``city_id``, filling nulls with ``unmatched``."""
        joined_df = df.join(self.cities.drop("region"), "city_id", "left")
        return joined_df.withColumn("city_name", coalesce("city_name", lit(unmatched)))
