"""JSON envelope files: one object holding the record array under one key."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def envelope_elements(files: DataFrame, key: str, keep: list[str] | None = None,
                      strict: bool = True) -> DataFrame:
    """One row per array element: ``(*keep, record_no, record)`` with the element's compact JSON text.

    With ``strict`` a file whose ``key`` member is absent, NULL or not an array fails the job, because a
    silently empty load would wipe the table.
    """
    keep = keep if keep is not None else ["object_key", "delivered_at"]
    env = F.from_json(F.col("content"), f"`{key}` ARRAY<STRING>")[key]
    if strict:
        error = F.raise_error(F.concat(F.lit(f"file lacks the array '{key}': "), F.col(keep[0]).cast("string")))
        env = F.when(env.isNull(), error.cast("array<string>")).otherwise(env)
    parsed = files.select(*keep, env.alias("_arr"))
    exploded = parsed.select(*keep, F.posexplode("_arr").alias("_pos", "record"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("bigint").alias("record_no"), "record")


def read_json_envelope(files: DataFrame, key: str, schema: StructType | str,
                       keep: list[str] | None = None) -> DataFrame:
    """Rows of the records under ``key`` across files; absent or null members are NULL."""
    keep = keep if keep is not None else ["object_key", "delivered_at"]
    elements = envelope_elements(files, key, keep)
    return elements.select(*keep, "record_no", "record", F.from_json("record", schema).alias("r")).select(
        *keep, "record_no", "record", "r.*")


def _envelopes(key: str, max_records: int):
    """Join the records of a partition into envelopes of at most ``max_records``."""
    import pandas as pd

    head = "{" + json.dumps(key) + ":["

    def build(batches):
        held = []
        for batch in batches:
            held += batch["record"].tolist()
            while len(held) >= max_records:
                yield pd.DataFrame({"value": [head + ",".join(held[:max_records]) + "]}"]})
                held = held[max_records:]
        if held:
            yield pd.DataFrame({"value": [head + ",".join(held) + "]}"]})

    return build


def write_json_envelope(df: DataFrame, path: str, key: str, max_records: int = 10_000) -> None:
    """Write files that each hold ``{key: [records]}`` with explicit nulls, at most ``max_records`` each.

    Every partition writes its own files, so no row is moved.  An empty table gives no file.
    """
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    envelopes = df.select(record.alias("record")).mapInPandas(_envelopes(key, max_records), "value string")
    envelopes.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)
