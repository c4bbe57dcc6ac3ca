"""Insert-only company, city and skill dimensions, with a row for every name found in payloads.

A new row's surrogate key is a hash of its name. This needs no shared counter, and a name gets the
same id regardless of how the load is batched. Collisions are resolved by rehashing with a new seed.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from hiremill.operators.joins import lookup
from hiremill.sources.payloads import loadable
from hiremill.sources.tables import read_repartitioned_table, create_scratch_warehouse
from hiremill.warehouse.store import Release, Snapshot
from hiremill.warehouse.tables import CITIES, COMPANIES, SKILLS, Table

ID_MASK = 2**63 - 1


@dataclass(frozen=True)
class Dimension:
    """A dimension table. ``mention`` is the SQL that extracts its names from a parsed posting."""

    table: Table
    id: str
    name: str
    mention: str
    attributes: tuple[str, ...] = ()

    def extend(self, release: Release, postings: DataFrame) -> int:
        """Insert missing names and return the number inserted. Existing rows are never updated."""
        incoming = self._mentioned(postings)
        inserted_count = 0
        for seed in itertools.count():
            collisions = Observation()
            candidates = self._propose_ids(incoming, release.read(self.table), seed)
            candidates = candidates.observe(
                collisions, count_if(~col("is_free")).alias("names")
            )
            inserted_count += release.append(self.table, candidates.filter("is_free"))
            if not collisions.get["names"]:
                break
        return inserted_count

    def with_ids(self, snapshot: Snapshot, postings: DataFrame) -> DataFrame:
        """Return a row per name in each posting, with its id (the smallest, if it has several)."""
        ids = (
            snapshot.read(self.table)
            .groupBy(self.name)
            .agg(F.min(self.id).alias(self.id))
        )
        return lookup(
            postings.withColumn(self.name, expr(self.mention)), ids, self.name
        )

    def _mentioned(self, postings: DataFrame) -> DataFrame:
        """Return the distinct names, resolving conflicting attributes to their minimum value."""
        names = postings.select(expr(self.mention).alias(self.name), *self.attributes)
        names = names.filter(isnotnull(self.name))
        if not self.attributes:
            return names.distinct()
        return names.groupBy(self.name).agg(
            *(F.min(a).alias(a) for a in self.attributes)
        )

    def _propose_ids(
        self, incoming: DataFrame, existing: DataFrame, seed: int
    ) -> DataFrame:
        is_first = (
            row_number().over(Window.partitionBy(self.id).orderBy(self.name)) == 1
        )
        return (
            incoming.join(existing.select(self.name), self.name, "left_anti")
            .withColumn(self.id, xxhash64(self.name, lit(seed)).bitwiseAND(ID_MASK))
            .join(
                existing.select(self.id, lit(True).alias("is_taken")), self.id, "left"
            )
            .withColumn("is_free", isnull("is_taken") & is_first)
        )


COMPANY = Dimension(COMPANIES, "company_id", "name", "company", ("industry",))
CITY = Dimension(CITIES, "city_id", "city_name", "city", ("region",))
SKILL = Dimension(SKILLS, "skill_id", "skill_name", "explode(skills)")


def _build_extended_dimension(
    spark: SparkSession, sf_dir: str, dimension: Dimension
) -> DataFrame:
    with create_scratch_warehouse(spark, sf_dir, dimension.table).release() as release:
        dimension.extend(
            release, loadable(read_repartitioned_table(spark, sf_dir, "vacancies_raw"))
        )
    return release.read_flagging_new(dimension.table, since=release.base)


def dim_companies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the company dimension after inserting new companies from staging."""
    return _build_extended_dimension(spark, sf_dir, COMPANY).drop("created_at")


def dim_cities_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the city dimension after inserting new cities from staging."""
    return _build_extended_dimension(spark, sf_dir, CITY)


def dim_skills_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the skill dimension after inserting new skills from staging."""
    return _build_extended_dimension(spark, sf_dir, SKILL)
