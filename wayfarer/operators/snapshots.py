"""Daily export snapshots: the latest state of each exported row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_state(exports: DataFrame, key: str = "export_id", day: str = "run_date",
                 state: tuple[str, ...] = ("status", "modified_ms")) -> DataFrame:
    """Per key: the latest snapshot day holding it and the state columns of a row of that day.

    One aggregate with ``max_by``: partial maxima are taken where rows are read,
    so a key repeated in many snapshots is reduced before the shuffle.
    """
    chosen = F.max_by(F.struct(*[F.col(c) for c in state]), F.col(day))
    out = exports.groupBy(key).agg(F.max(day).alias(day), chosen.alias("_state"))
    return out.select(key, day, *[F.col(f"_state.{c}").alias(c) for c in state])
