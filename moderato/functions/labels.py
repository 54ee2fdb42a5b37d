"""Class flags as native integer expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moderato.schemas import CLEAN, HATE, OFFENSIVE


def class_flag(label: Column | str, code: int) -> Column:
    """1 when ``label`` equals ``code``, else 0 (null and unknown codes give 0)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == F.lit(code), F.lit(1)).otherwise(F.lit(0)).cast("int")


def clean_flag(label: Column | str = "label") -> Column:
    return class_flag(label, CLEAN)


def offensive_flag(label: Column | str = "label") -> Column:
    return class_flag(label, OFFENSIVE)


def hate_flag(label: Column | str = "label") -> Column:
    return class_flag(label, HATE)
