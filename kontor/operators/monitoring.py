"""Following the quality of delivered columns from day to day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.amounts import is_amount_de
from kontor.functions.nulls import is_missing
from kontor.functions.space import strip_space

AMOUNT_COLUMN = "betrag"
ALARM_DEVIATIONS = 3


def daily_quality(rows: DataFrame, table: str, columns: list[str], date_column: str, is_date: Callable[[Column], Column]) -> DataFrame:
    """``table_name, column_name, export_day, n_records, n_bad``, counted in one aggregation over ``rows``.

    A value is bad if it is missing, no real date in the date column or no well-formed amount in the text column of amounts.
    Rows without an ``export_day`` belong to no day and are left out.
    """
    def bad(name: str) -> Column:
        value = F.col(name)
        if dict(rows.dtypes)[name] != "string":
            return value.isNull()
        wrong = ~is_date(strip_space(value)) if name == date_column else ~is_amount_de(value) if name == AMOUNT_COLUMN else F.lit(False)
        return is_missing(value) | wrong

    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(bad(c)).alias("n_bad")) for c in columns])
    days = rows.filter(F.col("export_day").isNotNull()).groupBy("export_day").agg(F.count(F.lit(1)).alias("n_records"), counts.alias("counts"))
    return (days.select("export_day", "n_records", F.inline("counts"))
            .select(F.lit(table).alias("table_name"), "column_name", "export_day", "n_records", "n_bad"))


def with_alarms(days: DataFrame) -> DataFrame:
    """``days`` with the share of bad values on all earlier days, and whether the day exceeds what that share lets expect.

    The number of bad values may lie three standard deviations of a binomial draw above its mean.  The first day raises no alarm.
    """
    earlier = Window.partitionBy("table_name", "column_name").orderBy("export_day").rowsBetween(Window.unboundedPreceding, -1)
    share, n = F.col("prior_share"), F.col("n_records")
    excess = F.col("n_bad") - n * share
    return (days.withColumn("prior_share", F.sum("n_bad").over(earlier) / F.sum("n_records").over(earlier))
            .withColumn("alarm", F.coalesce(excess > ALARM_DEVIATIONS * F.sqrt(n * share * (1 - share)), F.lit(False))))
