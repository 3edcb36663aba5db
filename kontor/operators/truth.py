"""Match truth: which records stand for the same person, and summaries of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_match_truth(links: DataFrame) -> DataFrame:
    """Per person: ids by source, number of sources and whether a source holds two ids of the person.

    ``links``: (master_id, source, customer_id).  Repeated link rows count once.  The arrays hold the
    records of one person in one source, which the labelling bounds to a handful.
    """
    per_source = (links.select("master_id", "source", "customer_id").distinct()
                  .groupBy("master_id", "source")
                  .agg(F.sort_array(F.collect_list("customer_id")).alias("ids")))
    return (per_source.groupBy("master_id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("source", "ids")))).alias("occurrences"),
                 F.count(F.lit(1)).cast("int").alias("n_sources"),
                 F.bool_or(F.size("ids") >= 2).alias("has_intra_source_duplicate")))


def match_truth_summary(links: DataFrame) -> DataFrame:
    """People, multi-source people, people duplicated inside a source, and distinct records.

    A record links to one person, so the distinct records are the sum of each person's distinct ids.
    """
    truth = build_match_truth(links)
    n_ids = F.aggregate(F.map_values("occurrences"), F.lit(0), lambda acc, ids: acc + F.size(ids))
    return truth.agg(F.count(F.lit(1)).cast("bigint").alias("n_people"),
                     F.count_if(F.col("n_sources") >= 2).cast("bigint").alias("n_multi_source"),
                     F.count_if("has_intra_source_duplicate").cast("bigint").alias("n_with_intra_duplicate"),
                     F.coalesce(F.sum(n_ids), F.lit(0)).cast("bigint").alias("n_records"))
