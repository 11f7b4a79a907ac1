"""String functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def append_suffix(text: Column, suffix: str = "%") -> Column:
    """The text followed by ``suffix``; null stays null."""
    return F.concat(text, F.lit(suffix))
