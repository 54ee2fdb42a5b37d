"""Splits and bounded samples that depend only on a row's own values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def held_out(id_col: Column, folds: int) -> Column:
    """True for ids whose CRC-32 leaves remainder 2; a null id never is."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == 2, F.lit(False))


def bounded_sample(df: DataFrame, key_col: str, group_col: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each group, chosen by a hash of their key; all, if there are fewer."""
    share = {r[0]: min(1.0, rows / r[1]) for r in df.groupBy(group_col).count().collect()}
    draw = F.pmod(F.xxhash64(key_col, F.lit("sample")), F.lit(_SCALE))
    keep = F.lit(False)
    for value, part in share.items():
        keep = keep | (F.col(group_col).eqNullSafe(F.lit(value)) & (draw < int(part * _SCALE)))
    return df.where(keep)
