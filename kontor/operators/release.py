"""Releasing contracts for analysis without telling who the people are.

Birth year and region together could single somebody out.  They are coarsened until every combination that leaves covers
at least ``min_people`` people, and ids are replaced by keyed hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_PEOPLE = 10


def person_key(entity_id: Column, secret: str) -> Column:
    """A key per person that only the holder of ``secret`` can compute.  The hash is taken twice, so that none can be extended."""
    inner = F.sha2(F.concat(F.lit(secret), entity_id.cast("string")), 256)
    return F.sha2(F.concat(F.lit(secret), inner), 256)


def released_groups(people: DataFrame, min_people: int = MIN_PEOPLE) -> DataFrame:
    """``birth_year, region, shown_year, shown_region`` for each combination of ``people`` that may be released.

    Combinations of enough people stay.  The people left show their birth year only, if enough of them share it, and else
    neither value; they are left out if too few people would show neither.  NULL counts as a value.
    """
    groups = people.groupBy("birth_year", "region").agg(F.count(F.lit(1)).alias("n"))
    rare = F.sum(F.when(F.col("n") < min_people, F.col("n"))).over(Window.partitionBy("birth_year"))
    shown = groups.withColumn("rare", rare).select(
        "birth_year", "region", "n",
        F.when((F.col("n") >= min_people) | (F.col("rare") >= min_people), F.col("birth_year")).alias("shown_year"),
        F.when(F.col("n") >= min_people, F.col("region")).alias("shown_region"))
    covered = F.sum("n").over(Window.partitionBy("shown_year", "shown_region"))
    return shown.withColumn("covered", covered).filter(F.col("covered") >= min_people).drop("n", "covered")


def release_contracts(contracts: DataFrame, entities: DataFrame, golden: DataFrame, secret: str,
                      min_people: int = MIN_PEOPLE) -> DataFrame:
    """One row per contract of a known person, with the person's key, coarsened birth year and region."""
    owned = contracts.join(entities.select("source", "customer_id", "entity_id"), ["source", "customer_id"])
    people = (golden.join(owned.select("entity_id").distinct(), "entity_id", "left_semi")
              .select("entity_id", F.year("date_of_birth").alias("birth_year"), F.substring("postal_code", 1, 2).alias("region")))
    groups = released_groups(people, min_people).withColumnsRenamed({"birth_year": "_year", "region": "_region"})
    same = F.col("birth_year").eqNullSafe(F.col("_year")) & F.col("region").eqNullSafe(F.col("_region"))
    shown = people.join(groups, same).select("entity_id", "shown_year", "shown_region")
    return owned.join(shown, "entity_id").select(
        person_key(F.col("entity_id"), secret).alias("person_key"), F.col("shown_year").alias("birth_year"),
        F.col("shown_region").alias("region"), "source", F.year("start_date").alias("start_year"), "category", "amount", "status")
