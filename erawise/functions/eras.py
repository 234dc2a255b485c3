"""Era labels: zero-padded ordinal strings such as ``"0361"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERA_WIDTH = 4


def era_number(era: Column) -> Column:
    """The era read as an integer; NULL when it is not a number."""
    return era.try_cast("int")


def format_era(number: Column, width: int = ERA_WIDTH) -> Column:
    """Zero-pad an integer era; NULL stays NULL. Unlike ``lpad`` this never truncates."""
    n = number.cast("int")
    return F.when(n.isNotNull(), F.format_string(f"%0{width}d", n))


def shift_era(era: Column, offset: int | Column, width: int = ERA_WIDTH) -> Column:
    """The era ``offset`` periods later (earlier when negative), in the same format."""
    step = offset if isinstance(offset, Column) else F.lit(offset)
    return format_era(era_number(era) + step, width)
