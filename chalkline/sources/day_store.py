"""Two copies of the answers, one partitioned by upload day and one by check day.

Reports filter on either timestamp, and a single partition layout cannot support pruning on both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import DAY_MS, is_time_set, local_date, midnight_ms
from chalkline.sources.stored import Partition, StoredTable

LAYOUTS = {"uploaded_ms": "upload", "checked_ms": "check"}


class AnswerDayStore:
    """One table per time column, partitioned by UTC day. Unset times go in the null partition."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.tables = {
            time_col: StoredTable(
                spark, f"{folder}/answers_by_{layout}_day", "stat_day"
            )
            for time_col, layout in LAYOUTS.items()
        }

    def write(self, time_col: str, answers: DataFrame) -> None:
        """Overwrite the table partitioned by the day of ``time_col``."""
        day = F.when(is_time_set(time_col), local_date(time_col))
        self.tables[time_col].replace_all(answers.withColumn("stat_day", day))

    def read(self, time_col: str, lo_ms: int, hi_ms: int) -> DataFrame:
        """Read the answers in the day partitions that overlap ``[lo_ms, hi_ms]``."""

        def overlaps_range(day: Partition) -> bool:
            if isinstance(day, date):
                return lo_ms - DAY_MS < midnight_ms(day) <= hi_ms
            return hi_ms > midnight_ms(date.max) or (day is None and lo_ms <= 0)

        table = self.tables[time_col]
        return table.read(filter(overlaps_range, table.partitions())).drop("stat_day")
