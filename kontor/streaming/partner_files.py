"""Partner table-row files processed as they arrive.

Each delivered file holds the extracted table rows ``(file_name, page, row_no, cells)`` of one or more
partner PDFs, and a PDF's rows always arrive in one file.  A file stream with ``trigger(availableNow=True)``
reads only files not yet recorded in the checkpoint; ``foreachBatch`` stitches the rows of each batch into
raw rows.  Every batch is written to its own folder ``batch=<id>`` with overwrite, so a batch repeated after
a crash (same id, same files) replaces its own output and never duplicates it: each file counts exactly
once across stops and restarts, and a rerun without new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.amounts import is_amount_de, parse_amount_de
from kontor.functions.codes import normalize_category, normalize_status
from kontor.functions.dates import parse_date_dmy
from kontor.sources.partner_pages import CONTRACT_FILE_PREFIX, CONTRACT_LABELS, data_rows, map_cells

PAGE_SCHEMA = "file_name STRING, page INT, row_no INT, cells ARRAY<STRING>"


def _run(spark: SparkSession, source_dir: str, checkpoint_dir: str, file_prefix: str, process,
         max_files_per_trigger: int | None) -> int:
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir).filter(F.col("file_name").startswith(file_prefix))
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return len(query.recentProgress)


def ingest_partner_files(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         file_prefix: str, labels: dict[str, str], max_files_per_trigger: int | None = None) -> int:
    """Append the raw rows of newly arrived files to ``table_dir``; returns the number of batches run."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = map_cells(data_rows(batch), labels)
        rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    return _run(spark, source_dir, checkpoint_dir, file_prefix, process, max_files_per_trigger)


QUARANTINE_REASON_DATE = "bad_date"
QUARANTINE_REASON_AMOUNT = "bad_amount"


def stage_contract_rows(raw: DataFrame) -> DataFrame:
    """Raw partner contract rows -> (staged rows, quarantined rows with reason)."""
    bad_date = parse_date_dmy(F.col("beginn"), on_error="null").isNull()
    bad_amount = ~F.coalesce(is_amount_de(F.col("betrag")), F.lit(False))
    reason = F.when(bad_date, F.lit(QUARANTINE_REASON_DATE)).when(bad_amount, F.lit(QUARANTINE_REASON_AMOUNT))
    return raw.withColumn("reason", reason)


def stream_partner_contracts(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None) -> int:
    """Stage arriving partner contract rows; repeated headers are dropped, unparseable rows quarantined."""

    def process(batch: DataFrame, batch_id: int) -> None:
        raw = map_cells(data_rows(batch, drop_repeated_headers=True), CONTRACT_LABELS)
        flagged = stage_contract_rows(raw).cache()
        (flagged.filter(F.col("reason").isNotNull())
         .select("source_file", "reason", *CONTRACT_LABELS.values())
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
        good = flagged.filter(F.col("reason").isNull())
        good.select(
            F.col("vertr_nr").alias("contract_id"), F.col("cust_no").alias("customer_id"),
            parse_date_dmy(F.col("beginn"), on_error="null").alias("start_date"),
            normalize_category(F.col("typ")).alias("category"),
            parse_amount_de(F.col("betrag")).alias("amount"),
            normalize_status(F.col("status")).alias("status"), "source_file",
        ).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")
        flagged.unpersist()

    return _run(spark, source_dir, checkpoint_dir, CONTRACT_FILE_PREFIX, process, max_files_per_trigger)


def read_appended(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """The appended table: all batch folders (empty with ``columns`` when nothing was written yet)."""
    try:
        return spark.read.parquet(table_dir).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in columns))
        raise
