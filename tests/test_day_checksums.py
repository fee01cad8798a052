"""A day's checksum is the exact sum of its event hashes."""

from pyspark.sql import functions as F

from chalkline.operators.day_checksums import ALL_TIME, compute_day_checksums
from chalkline.operators.periods import DayParts
from tests.support.edge import DAY, WITHIN_LAST_SECOND_MS, NOON_MS


def test_checksum_is_exact_when_sum_exceeds_64_bits(spark):
    time_col = (
        F.when(F.col("id") % 10 == 0, WITHIN_LAST_SECOND_MS)
        .otherwise(NOON_MS)
        .alias("time_ms")
    )
    events_df = spark.range(5_000).select(time_col, "id")
    event_hash = F.xxhash64(F.lit(0), "part_ms", "id", F.isnull("id"))
    hashes = (
        DayParts(*ALL_TIME, "UTC")
        .tag(events_df, "time_ms")
        .select(event_hash)
        .collect()
    )

    actual = compute_day_checksums([events_df], "UTC")

    assert actual == {
        DAY: (
            str(sum(event_hash for (event_hash,) in hashes)),
            (NOON_MS, WITHIN_LAST_SECOND_MS),
        )
    }
