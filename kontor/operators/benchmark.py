"""A labelled matching benchmark from a clean person table.

Steps, in the order that gives each planted duplicate its own id and its own noise: split the people into
three overlapping source samples of exact size, replace a share of each sample by copies of other members,
assign source ids, add the source's noise, and project into the source's export layout.  The match truth
links every exported record to the person whose values it carries.  Each step is stored, as the exports, the truth and the
row counts all read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators import exports, noise, sampling
from kontor.storage import saved

# Noise per source: typo rate in the last name, mojibake rate, missing-postal-code rate, suffix variants.
SOURCE_NOISE = {
    "source_a": {"typo": 0.08, "moji": 0.05, "missing_plz": 0.05, "suffix": False},
    "source_b": {"typo": 0.05, "moji": 0.0, "missing_plz": 0.0, "suffix": False},
    "source_c": {"typo": 0.10, "moji": 0.0, "missing_plz": 0.0, "suffix": True},
}
DUPLICATE_FRACTION = 0.02
PERSON_COLUMNS = ["vorname", "nachname", "geburtsdatum", "strasse", "hausnummer", "plz", "ort", "email"]


def make_matching_benchmark(people: DataFrame, seed: int = 42) -> tuple[dict[str, DataFrame], DataFrame]:
    """(exports by source in their layouts, truth ``(master_id, source, customer_id)``)."""
    members = saved(sampling.split_with_overlap(people, "master_id", seed), "benchmark-members")
    out, truth_parts = {}, []
    for source, cfg in SOURCE_NOISE.items():
        sample = saved(people.join(members.filter(F.col("source") == source).select("master_id"), "master_id")
                       .select("master_id", *PERSON_COLUMNS), "benchmark-sample")
        n = sample.count()
        dup = sampling.inject_duplicates(sample, "master_id", DUPLICATE_FRACTION, seed, n)
        rows = dup.withColumn("_noise_key", F.concat(F.lit(source + ":"), F.col("master_id")))
        rows = noise.inject_typos(rows, "_noise_key", "nachname", cfg["typo"], seed).drop("changed")
        if cfg["moji"]:
            rows = noise.inject_mojibake(rows, "_noise_key", ["nachname", "ort", "strasse"], cfg["moji"], seed)
        if cfg["missing_plz"]:
            rows = noise.inject_missing(rows, "_noise_key", "plz", cfg["missing_plz"], "", "missing_plz", seed)
        if cfg["suffix"]:
            rows = noise.vary_street_suffix(rows, "_noise_key", "strasse", seed)
        rows = saved(rows, "benchmark-rows")
        exported = saved(exports.export_customers(rows, source, "master_id", seed), "benchmark-export")
        id_col = exports.PERSON_LAYOUTS[source][0]
        labelled = exported.join(rows.select("master_id", "donor_id"), "master_id")
        truth_parts.append(labelled.select(F.col("donor_id").alias("master_id"), F.lit(source).alias("source"),
                                           F.col(id_col).alias("customer_id")))
        out[source] = exported.drop("master_id")
    truth = truth_parts[0].unionByName(truth_parts[1]).unionByName(truth_parts[2])
    return out, truth


# Contracts per source, of each 6,100.
CONTRACT_SHARES = {"source_a": 3000, "source_b": 2200, "source_c": 900}

# Column, share and spelling of the missing values in each source's contracts.
MISSING_CONTRACT_VALUES = {"source_a": ("status", 0.03, ""), "source_b": ("category", 0.04, None), "source_c": ("status", 0.04, "n/a")}
CONTRACT_COLUMNS = ["contract_id", "customer_ref", "start_date", "category", "amount", "status"]


def make_contract_benchmark(contracts: DataFrame, customers: dict[str, DataFrame], seed: int = 42) -> tuple[dict[str, DataFrame], DataFrame]:
    """(dirty contract exports by source in their layouts, clean contracts with their source and customer).

    ``contracts`` are clean ones in source B's layout, ``customers`` the customer exports by source.  Contracts are dealt to the
    sources in a random order of fixed outcome, and each gets a customer of its source: most customers hold one, some none or two.
    """
    total, start = contracts.count(), 0
    ranked = saved(sampling.ranked(contracts, "deal", "contract_id", seed, "_rank"), "benchmark-contracts")
    ends = {"source_a": total * CONTRACT_SHARES["source_a"] // sum(CONTRACT_SHARES.values())}
    ends["source_b"] = ends["source_a"] + total * CONTRACT_SHARES["source_b"] // sum(CONTRACT_SHARES.values())
    ends["source_c"] = total
    out, truth = {}, []
    for source, end in ends.items():
        ids = customers[source].select(F.col(exports.PERSON_LAYOUTS[source][0]).alias("customer_id"))
        owners = sampling.resample_keys(ids, "customer_id", end - start, seed)
        rows = saved(ranked.filter((F.col("_rank") >= start) & (F.col("_rank") < end)).withColumn("seq", F.col("_rank") - start)
                     .drop("customer_id", "_rank").join(owners, "seq").select(*contracts.columns), "benchmark-owned-contracts")
        truth.append(rows.withColumn("source", F.lit(source)))
        exported = exports.export_contracts(rows, "source_b", source)
        id_col, _, _, category_col, _, status_col = exported.columns
        if source == "source_a":
            exported = noise.inject_case_noise(exported, id_col, category_col, 0.10, seed)
        column, share, spelling = MISSING_CONTRACT_VALUES[source]
        column = category_col if column == "category" else status_col
        out[source] = noise.inject_missing(exported, id_col, column, share, spelling, "missing", seed)
        start = end
    return out, truth[0].unionByName(truth[1]).unionByName(truth[2])
