"""Reshaping a small wide result into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_blocks(df: DataFrame, keys: list[str], blocks: dict[str, list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide row per key into one row per block, labelled ``label``.

    ``blocks`` maps a label to the columns it contributes, in ``names`` order.
    Used after an aggregate has computed many counts in one pass, so only
    that small result is multiplied out.
    """
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(label).alias("label"), *[c.alias(n) for c, n in zip(cols, names)])
                for label, cols in blocks.items()
            ]
        )
    ).alias("r")
    return df.select(*keys, rows).select(*keys, "r.*")
