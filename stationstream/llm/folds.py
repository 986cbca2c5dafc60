"""Folds and bounded training samples chosen by id, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    text = F.coalesce((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each class at the most, spread evenly over the ids.

    The classes' sizes are broadcast: there are as many as a model tells apart.
    """
    classes = rows.groupBy(class_col).count()
    share = F.lit(float(most)) / F.col("count")
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) / 1e6
    return rows.join(F.broadcast(classes), class_col).where(draw < share).drop("count")
