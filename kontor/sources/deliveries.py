"""Delivered export files.

A delivery is a row ``(object_key, delivered_at, content)``: the whole file as text.  A key may be delivered
more than once; the *current version* of a key is its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.session import work_dir


def key_source(key: F.Column) -> F.Column:
    """``source_a/m017/x.csv`` -> ``source_a``."""
    return F.substring_index(key, "/", 1)


def key_file_name(key: F.Column) -> F.Column:
    """Base name after the last ``/``."""
    return F.substring_index(key, "/", -1)


def key_kind(key: F.Column) -> F.Column:
    """Base name up to its last ``_``: ``kunden_export_20260105.csv`` -> ``kunden_export``."""
    name = key_file_name(key)
    return F.regexp_extract(name, r"^(.*)_[^_]*$", 1)


def key_export_date(key: F.Column) -> F.Column:
    """The ``yyyymmdd`` after the base name's last ``_`` as a date (NULL when absent or invalid)."""
    digits = F.regexp_extract(key_file_name(key), r"_([0-9]{8})[^_]*$", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def current_versions(deliveries: DataFrame, prefix: str = "", name_prefix: str = "") -> DataFrame:
    """Latest delivery per object_key, optionally restricted by key prefix and base-name prefix.

    Equal (object_key, delivered_at) rows are copies, so ``max_by`` picks a well-defined content.  The
    aggregation is partial per partition, so a key delivered many times costs no more than its rows.
    """
    rows = deliveries
    if prefix:
        rows = rows.filter(F.col("object_key").startswith(prefix))
    if name_prefix:
        rows = rows.filter(key_file_name(F.col("object_key")).startswith(name_prefix))
    return (rows.groupBy("object_key")
            .agg(F.max("delivered_at").alias("delivered_at"),
                 F.max_by("content", "delivered_at").alias("content")))


def require_files(files: DataFrame, what: str) -> DataFrame:
    """Fail when a file selection is empty, as an empty load would wipe a table."""
    if files.isEmpty():
        raise FileNotFoundError(f"no delivered file matches {what}")
    return files


def list_landed_files(deliveries: DataFrame, prefix: str) -> DataFrame:
    """Distinct object keys under ``prefix`` (case-sensitive) with their 1-based position in name order.

    Fails when nothing matches.
    """
    from kontor.operators.ranking import global_rank

    keys = (deliveries.select("object_key").filter(F.col("object_key").startswith(prefix)).distinct())
    require_files(keys, f"prefix {prefix!r}")
    ranked = global_rank(keys, [F.col("object_key")], rank_col="_rank")
    return ranked.select("object_key", (F.col("_rank") + 1).cast("int").alias("position"))


def changed_versions(versions: DataFrame) -> DataFrame:
    """The rows of ``versions`` (``object_key, landed_at, sha256, n_bytes``) whose content differs from the one before.

    Content that returns to an earlier state is a version of its own.
    """
    before = F.lag("sha256").over(Window.partitionBy("object_key").orderBy("landed_at"))
    changed = versions.withColumn("_before", before).filter(~F.col("sha256").eqNullSafe(F.col("_before")))
    return changed.select("object_key", key_source(F.col("object_key")).alias("source"),
                          key_file_name(F.col("object_key")).alias("file_name"), "landed_at", "sha256", "n_bytes")


VERSION_COLUMNS = ["object_key", "landed_at", "sha256", "n_bytes"]
LANDING_COLUMNS = ["object_key", "source", "file_name", "landed_at", "sha256", "n_bytes", "content"]


def land_raw_files(spark: SparkSession, deliveries: DataFrame, landing_dir: str) -> DataFrame:
    """Store every delivered file unchanged under ``landing_dir``, appending only changed content.

    The store is a Parquet table partitioned by source; each row keeps one version of one file.  Beside it lies a log of all
    deliveries without their contents, so files may arrive in any order: a late one takes its place between the versions
    before and after it.  Rerunning over the same deliveries appends nothing.
    Returns the current version per key as read back from the store.
    """
    log_dir = f"{landing_dir}/_deliveries"
    stored, log = _read_landing(spark, landing_dir), _read_landing(spark, log_dir)
    run = deliveries.select("object_key", F.col("delivered_at").alias("landed_at"), F.sha2("content", 256).alias("sha256"),
                            F.octet_length("content").cast("bigint").alias("n_bytes"), "content")
    delivered = run.select(*VERSION_COLUMNS)
    versions = delivered
    for known in (stored, log):
        if known is not None:
            versions = versions.unionByName(known.select(*VERSION_COLUMNS))
    missing = changed_versions(versions.distinct())
    at = ["object_key", "landed_at"]
    if stored is not None:
        missing = missing.join(stored.select(*at), at, "left_anti")
        # A late file can turn a repeat that was not stored into a version of its own; its content is in the store.
        returned = missing.join(delivered.select(*at), at, "left_anti")
        if not returned.isEmpty():
            content = stored.select("object_key", "sha256", "content")
            _append(returned.join(content, ["object_key", "sha256"]), landing_dir)
    _append(missing.join(run.select(*at, "content"), at), landing_dir)
    unlogged = delivered.distinct() if log is None else delivered.distinct().join(log.select(*at), at, "left_anti")
    unlogged.write.mode("append").parquet(log_dir)
    return latest_landed(spark, landing_dir)


def _append(versions: DataFrame, landing_dir: str) -> None:
    rows = versions.dropDuplicates(["object_key", "landed_at"]).select(*LANDING_COLUMNS)
    rows.write.mode("append").partitionBy("source").parquet(landing_dir)


def _read_landing(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(landing_dir)
    except Exception as exc:  # a store that does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def latest_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readers' view of the landing store: the latest landed version per object key."""
    store = changed_versions(spark.read.parquet(landing_dir).select(*VERSION_COLUMNS))
    return (store.groupBy("object_key")
            .agg(F.max_by(F.struct("source", "file_name", "landed_at", "sha256", "n_bytes"), "landed_at").alias("v"))
            .select("object_key", "v.source", "v.file_name", "v.landed_at", "v.sha256", "v.n_bytes"))


def landed_contents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest landed content per key as ``(object_key, delivered_at, content)`` for the loaders."""
    store = spark.read.parquet(landing_dir)
    return (store.groupBy("object_key")
            .agg(F.max("landed_at").alias("delivered_at"), F.max_by("content", "landed_at").alias("content")))


def new_landing_dir(spark: SparkSession) -> str:
    return work_dir(spark, "landing")
