"""Compute multiple levels of subtotals in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.operators.frames import explode_variants


def expand_grouping_sets(
    df: DataFrame, label_column: str, grouping_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per grouping set, named in ``label_column``, nulling keys outside the set.

    Grouping the result by ``label_column`` and the keys yields subtotals that distinguish null
    keys in the data from rolled-up keys.
    """
    keys = list(
        dict.fromkeys(
            key for group_keys in grouping_sets.values() for key in group_keys
        )
    )
    null_keys = {key: F.lit(None).cast(df.schema[key].dataType) for key in keys}
    variants = [
        {label_column: set_name, **null_keys, **{key: F.col(key) for key in group_keys}}
        for set_name, group_keys in grouping_sets.items()
    ]
    non_key_columns = [name for name in df.columns if name not in keys]
    return df.select(explode_variants(*variants), *non_key_columns)
