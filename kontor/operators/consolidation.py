"""Consolidation of resolved entities: golden records and contract totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.space import strip_space
from kontor.functions.text import repair_mojibake
from kontor.operators.resolution import node_id
from kontor.storage import saved

GOLDEN_FIELDS = ["first_name", "last_name", "date_of_birth", "street", "postal_code", "city", "email"]
SOURCE_PRIORITY = {"source_a": 1, "source_b": 2, "source_c": 3}
MONEY_SUM = "decimal(38,2)"


def _priority(col: F.Column) -> F.Column:
    expr = F.when(F.lit(False), F.lit(None))
    for src, p in SOURCE_PRIORITY.items():
        expr = expr.when(col == src, F.lit(p))
    return expr.otherwise(F.lit(len(SOURCE_PRIORITY) + 1))


def _cleaned(field: str) -> F.Column:
    """The value of a staged ``field`` as text, repaired and trimmed; an empty one is missing."""
    value = F.col(field).cast("string")
    return F.nullif(value if field == "date_of_birth" else strip_space(repair_mojibake(value)), F.lit(""))


def linked_members(customers: DataFrame, linked: DataFrame) -> DataFrame:
    """The rows of ``customers`` with their ``entity_id``, and whether other rows may share it, as a stored table.

    ``linked`` has the ``entity_id`` of each record that shares it or has several rows.  All other records are entities of
    their own, named after themselves, so nothing has to be moved to find out their members.
    """
    rows = customers.select("source", "customer_id", *GOLDEN_FIELDS, node_id(F.col("source"), F.col("customer_id")).alias("node"))
    found = rows.filter(F.col("node").isNotNull()).join(linked.hint("shuffle_hash"), "node", "left")
    return saved(found.withColumn("shared", F.col("entity_id").isNotNull())
                 .withColumn("entity_id", F.coalesce("entity_id", "node")).drop("node"), "entity-members")


def entity_members(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """The same table as ``linked_members`` gives, of the records in ``entities``: one row of ``source, customer_id, entity_id`` each."""
    ids = entities.select("source", "customer_id", "entity_id").hint("shuffle_hash")
    members = customers.select("source", "customer_id", *GOLDEN_FIELDS).join(ids, ["source", "customer_id"])
    rows = F.count(F.lit(1)).over(Window.partitionBy("entity_id"))
    return saved(members.withColumn("shared", rows > 1), "entity-members")


def member_ids(members: DataFrame) -> DataFrame:
    """One row ``source, customer_id, entity_id`` for each record of ``members``."""
    ids = members.select("source", "customer_id", "entity_id", "shared")
    return ids.filter("NOT shared").drop("shared").unionByName(ids.filter("shared").drop("shared").distinct())


def golden_records(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """One record per entity, as ``consolidate`` makes it, for the ``customers`` and the ``entities`` that they belong to."""
    return consolidate(entity_members(customers, entities))


def consolidate(members: DataFrame) -> DataFrame:
    """One record per entity: each field's most frequent non-NULL member value.

    ``members`` is the table of ``linked_members``.  Ties go to the value seen in the highest-priority source, then to
    the smallest value.  Members are counted by rows.  Most entities have a single row, which is taken as it is; the
    others are brought together, and their values unpivoted and counted per (entity, field, value), and the winner is a ``min`` over
    ``(missing, -count, priority, value)``.
    """
    members = members.select("entity_id", "shared", "source", *[_cleaned(f).alias(f) for f in GOLDEN_FIELDS])
    alone = members.filter("NOT shared").select("entity_id", *GOLDEN_FIELDS, F.lit(1).alias("n_records"), F.array("source").alias("sources"))

    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ["source", *GOLDEN_FIELDS]]))
    counted = (members.filter("shared").repartition("entity_id").select("entity_id", _priority(F.col("source")).alias("prio"), cells.alias("c"))
               .groupBy("entity_id", "c.field", "c.value").agg(F.count(F.lit(1)).alias("n"), F.min("prio").alias("prio")))
    of = lambda field, value: F.when(F.col("field") == field, value)
    order = F.struct(F.col("value").isNull().alias("missing"), (-F.col("n")).alias("neg_n"), "prio", "value")
    picked = counted.groupBy("entity_id").agg(
        *[F.min(of(f, order))["value"].alias(f) for f in GOLDEN_FIELDS], F.sum(of("source", F.col("n"))).alias("n_records"),
        F.sort_array(F.collect_set(of("source", F.col("value")))).alias("sources"))
    return alone.unionByName(picked).select(
        "entity_id", "first_name", "last_name", F.col("date_of_birth").cast("date"), "street",
        "postal_code", "city", "email", F.col("n_records").cast("bigint"), "sources")


def contracts_by_entity(contracts: DataFrame, entities: DataFrame) -> DataFrame:
    """Contract counts and sums per entity; contracts of unknown customers go to the NULL entity.

    Contracts are first totalled per customer reference, so a customer holding a large share of all
    contracts is reduced map-side before the join to the entity table.
    """
    is_active = F.col("status") == "active"
    per_customer = (contracts.groupBy("source", "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_active).alias("n_act"),
                         F.sum("amount").alias("amt"), F.sum(F.when(is_active, F.col("amount"))).alias("act_amt"),
                         F.min("start_date").alias("first")))
    # Each record has one entity, which is looked up without sorting either side.
    ids = entities.select("source", "customer_id", "entity_id").hint("shuffle_hash")
    mapped = per_customer.join(ids, ["source", "customer_id"], "left")
    return (mapped.groupBy("entity_id")
            .agg(F.sum("n").cast("bigint").alias("n_contracts"), F.sum("n_act").cast("bigint").alias("n_active"),
                 F.coalesce(F.sum("amt"), F.lit(0)).cast(MONEY_SUM).alias("total_amount"),
                 F.coalesce(F.sum("act_amt"), F.lit(0)).cast(MONEY_SUM).alias("active_amount"),
                 F.min("first").alias("first_start")))


def customer_360(golden: DataFrame, by_entity: DataFrame) -> DataFrame:
    totals = by_entity.filter(F.col("entity_id").isNotNull())
    joined = golden.join(totals, "entity_id", "left")
    return joined.select(
        "entity_id", "first_name", "last_name", "date_of_birth", "postal_code", "city", "email", "n_records",
        F.coalesce("n_contracts", F.lit(0)).cast("bigint").alias("n_contracts"),
        F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
        F.coalesce("total_amount", F.lit(0)).cast(MONEY_SUM).alias("total_amount"))


# Each field that may need correcting, with the sources that carry it.
CORRECTED_FIELDS = {
    "first_name": ["source_a", "source_b", "source_c"],
    "last_name": ["source_a", "source_b", "source_c"],
    "date_of_birth": ["source_a", "source_b", "source_c"],
    "street": ["source_a", "source_c"],
    "postal_code": ["source_a", "source_b", "source_c"],
    "city": ["source_a", "source_b", "source_c"],
    "email": ["source_b"],
}


def _corrections(rows: DataFrame) -> DataFrame:
    """The fields of customer ``rows`` that differ from the proposed value ``_<field>``."""
    differs = {f: F.col("source").isin(carried) & F.col(f"_{f}").isNotNull() & ~F.col(f).cast("string").eqNullSafe(F.col(f"_{f}"))
               for f, carried in CORRECTED_FIELDS.items()}
    fields = [F.when(differ, F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("current_value"),
                                      F.col(f"_{f}").alias("proposed_value"))) for f, differ in differs.items()]
    return (rows.filter(reduce(Column.__or__, differs.values())).select("source", "customer_id", F.explode(F.array(*fields)).alias("f"))
            .filter("f IS NOT NULL").select("source", "customer_id", "f.*").distinct())


def _proposed(golden: DataFrame) -> DataFrame:
    return golden.select("entity_id", *[F.col(f).cast("string").alias(f"_{f}") for f in CORRECTED_FIELDS])


def source_corrections(customers: DataFrame, entities: DataFrame, golden: DataFrame) -> DataFrame:
    """``source, customer_id, field, current_value, proposed_value``: what the sources should correct.

    A field is listed if the person's golden record has a value for it and the source's, exactly as staged, is another or
    missing.
    """
    return _corrections(customers.join(entities, ["source", "customer_id"]).join(_proposed(golden), "entity_id"))


def member_corrections(members: DataFrame) -> DataFrame:
    """``source_corrections`` for the stored ``members`` and their golden records.

    A member that is alone makes up its golden record, so its own cleaned values are the proposed ones.
    """
    alone = members.filter("NOT shared").withColumns({f"_{f}": _cleaned(f) for f in CORRECTED_FIELDS})
    shared = members.filter("shared")
    return _corrections(alone.unionByName(shared.join(_proposed(consolidate(shared)), "entity_id").select(*alone.columns)))
