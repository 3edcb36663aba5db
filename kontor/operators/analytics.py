"""Contract and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.sources.deliveries import key_export_date, key_file_name, key_kind, key_source

MONEY_SUM = "decimal(38,2)"


def contract_portfolio(contracts: DataFrame) -> DataFrame:
    """Counts and amounts by source, category, start year and status (NULLs are their own groups)."""
    return (contracts.groupBy("source", "category", F.year("start_date").cast("int").alias("start_year"), "status")
            .agg(F.count(F.lit(1)).alias("n_contracts"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("total_amount")))


def top_customers_by_value(contracts: DataFrame, k: int = 10) -> DataFrame:
    """Per source, the ``k`` customer references with the largest contract value.

    Totals are a partial aggregate, so a customer holding a large share of contracts is combined map-side;
    the rank filter lets Spark keep only ``k`` rows per source in each partition before the final sort.
    """
    per_customer = (contracts.filter(F.col("customer_id").isNotNull())
                    .groupBy("source", "customer_id")
                    .agg(F.sum("amount").cast(MONEY_SUM).alias("total_amount"),
                         F.count(F.lit(1)).alias("n_contracts"))
                    .filter(F.col("total_amount").isNotNull()))
    w = Window.partitionBy("source").orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    return (per_customer.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("source", F.col("rank").cast("int"), "customer_id", "total_amount", "n_contracts"))


def contract_amount_quantiles(contracts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of amounts per source and category (mergeable sketches)."""
    with_amount = contracts.filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (with_amount.groupBy("source", "category")
            .agg(F.count(F.lit(1)).alias("n_contracts"), q.alias("_q"))
            .select("source", "category", "n_contracts",
                    F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(18,2)").alias("p90")))


def contracts_per_customer_histogram(customers: DataFrame, contract_refs: DataFrame) -> DataFrame:
    """How many customers hold k contracts, per source.

    ``customers``: (source, customer_id); ``contract_refs``: (source, contract_id, customer_id).
    """
    ids = customers.select("source", "customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    per_ref = (contract_refs.filter(F.col("customer_id").isNotNull() & F.col("contract_id").isNotNull())
               .select("source", "customer_id", "contract_id").distinct()
               .groupBy("source", "customer_id").agg(F.count(F.lit(1)).alias("k")))
    joined = ids.join(per_ref, ["source", "customer_id"], "left")
    return (joined.groupBy("source", F.coalesce("k", F.lit(0)).cast("bigint").alias("n_contracts"))
            .agg(F.count(F.lit(1)).alias("n_customers")))


def delivery_lateness(deliveries: DataFrame) -> DataFrame:
    """Late and repeated deliveries per source and file kind."""
    d = deliveries.select(
        "object_key",
        key_source(F.col("object_key")).alias("source"),
        key_kind(F.col("object_key")).alias("kind"),
        F.datediff(F.to_date("delivered_at"), key_export_date(F.col("object_key"))).alias("delay"))
    per_key = (d.groupBy("source", "kind", "object_key")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") > 0).alias("late"),
                    F.max("delay").alias("max_delay")))
    return (per_key.groupBy("source", "kind")
            .agg(F.sum("n").cast("bigint").alias("n_deliveries"),
                 F.sum("late").cast("bigint").alias("n_late"),
                 F.coalesce(F.greatest(F.max("max_delay"), F.lit(0)), F.lit(0)).cast("int").alias("max_delay_days"),
                 F.count_if(F.col("n") > 1).cast("bigint").alias("n_repeated_keys")))


def entity_overlap_by_source(entities: DataFrame) -> DataFrame:
    """How many entities appear in each combination of sources.  ``entities``: (source, customer_id, entity_id)."""
    per_entity = (entities.select("source", "customer_id", "entity_id").distinct()
                  .groupBy("entity_id")
                  .agg(F.array_join(F.sort_array(F.collect_set("source")), "+").alias("combo"),
                       F.count(F.lit(1)).alias("n")))
    return per_entity.groupBy("combo").agg(F.count(F.lit(1)).alias("n_entities"),
                                           F.sum("n").cast("bigint").alias("n_records"))
