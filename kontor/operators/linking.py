"""Attaching new customer records to people that are already resolved.

The entity table keeps, for every record, its person's ``entity_id`` and the keys by which records are compared.  New
records are compared with that table and with each other, so neither the old records nor their ids are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators.cleaning import MATCH_KEY_COLUMNS
from kontor.operators.components import connected_components
from kontor.operators.pairs import block_pairs
from kontor.operators.resolution import ID_COLS, node_id

ENTITY_COLUMNS = [*MATCH_KEY_COLUMNS, "entity_id"]

#: Records of one person agree in these, and their last names differ by ``MAX_EDITS`` at most.
LINK_KEYS = ["date_of_birth", "postal_code", "first_key"]
MAX_EDITS = 2


def entity_table(keys: DataFrame, entities: DataFrame) -> DataFrame:
    """The rows of ``ENTITY_COLUMNS`` to store; a record with several spellings has several rows."""
    return keys.select(*MATCH_KEY_COLUMNS).repartition(*ID_COLS).distinct().join(entities, ID_COLS).select(*ENTITY_COLUMNS)


def link_records(new: DataFrame, known: DataFrame) -> DataFrame:
    """``source, customer_id, entity_id, n_existing`` for each of the ``new`` records.

    ``new`` has one row of match keys per record and should be a stored table; ``known`` is the entity table.  Records that
    are linked, directly or through other new ones, form a group.  A group joins the smallest entity that any of its records
    is linked to, or becomes an entity named after its smallest record.  ``n_existing`` counts the entities that it is
    linked to: more than one hints at records that should have been one person before.
    """
    records = new.select(*ID_COLS, *LINK_KEYS, "last_key", node_id(F.col("source"), F.col("customer_id")).alias("record"))
    spelling = [*LINK_KEYS, "last_key"]
    # Records with the same keys behave alike, so each spelling is compared once.
    spellings = records.dropna(subset=spelling).groupBy(*spelling).agg(F.min("record").alias("node")).checkpoint()
    pairs = block_pairs(spellings, LINK_KEYS, ["node"], carry=["last_key"])
    edges = pairs.filter(F.levenshtein("l_last_key", "r_last_key", MAX_EDITS) >= 0).select(
        F.col("l_node").alias("u"), F.col("r_node").alias("v"))
    groups = connected_components(spellings.select("node"), edges)

    near = (known.select(*spelling, "entity_id").distinct().withColumnRenamed("last_key", "known_key")
            .join(spellings, LINK_KEYS).filter(F.levenshtein("last_key", "known_key", MAX_EDITS) >= 0))
    found = (near.join(groups, "node").groupBy("component")
             .agg(F.min("entity_id").alias("entity"), F.count_distinct("entity_id").alias("n_existing")))
    placed = spellings.join(groups, "node").join(found, "component", "left")
    return records.join(placed.drop("node"), spelling, "left").select(
        *ID_COLS, F.coalesce("entity", "component", "record").alias("entity_id"),
        F.coalesce("n_existing", F.lit(0)).cast("bigint").alias("n_existing"))
