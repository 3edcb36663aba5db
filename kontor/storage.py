"""Intermediate results as Parquet tables in the session's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kontor.session import work_dir

# Settings of the steps of a job.  Shuffle files go when their query ends; otherwise they stay until the driver's memory happens
# to be cleaned, and pile up.  Texts go to Python in batches of a bounded size, as 10,000 long ones would fill the memory.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def step_settings(spark: SparkSession, further: dict[str, str] | None = None) -> Iterator[None]:
    """Queries that are made and run in this block use little disk and memory."""
    settings = {**_STEP_SETTINGS, **(further or {})}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def saved(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then read fixed rows instead of computing them again, and a lost executor costs only the step that
    runs.  The folder lies under ``spark.checkpoint.dir``, and is left for that folder's usual cleaning, as the
    returned frame still reads it.  ``settings`` are further SQL settings for this step.
    """
    path = work_dir(df.sparkSession, name)
    with step_settings(df.sparkSession, settings):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
