"""Preparation operators: feature selection, splits, era striding and embargoes.

Era bookkeeping runs on the table of distinct eras (one row per period, a calendar dimension of
about 52 rows a year), never on the rows themselves. Row tables are then filtered by a
broadcast semi or anti join against that small table, which leaves row partitioning untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erawise.functions.eras import era_number, format_era
from erawise.operators.keys import join_keys

DEFAULT_STRIDE = 4
EMBARGO_PERIODS = 4


def select_features(df: DataFrame, names: Sequence[str] | None = None,
                    exclude: Sequence[str] | None = None, contains: str | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Model inputs by explicit list, by exclusion, or by substring; ``keep`` columns lead.

    Order follows ``names`` or the table; ``id`` is never treated as a feature.
    """
    if names is not None:
        chosen = list(names)
    else:
        chosen = [c for c in df.columns if c != "id" and c not in keep]
        if exclude is not None:
            chosen = [c for c in chosen if c not in set(exclude)]
        if contains is not None:
            chosen = [c for c in chosen if contains in c]
    return df.select(*keep, *[c for c in chosen if c not in keep])


def project(df: DataFrame, keep: Sequence[str] | None = None,
            drop: Sequence[str] | None = None) -> DataFrame:
    """Narrow to ``keep`` columns, or drop helper columns."""
    if keep is not None:
        df = df.select(*keep)
    if drop is not None:
        df = df.drop(*drop)
    return df


def filter_split(df: DataFrame, split: str = "validation", drop: bool = True) -> DataFrame:
    """Rows of one ``data_type``; the column is dropped afterwards unless ``drop=False``."""
    rows = df.where(F.col("data_type") == split)
    return rows.drop("data_type") if drop else rows


def era_positions(df: DataFrame, by: Sequence[str] = (), era_col: str = "era") -> DataFrame:
    """Distinct eras per ``by`` group in ascending order with their 0-based position.

    Output: ``by..., era, era_position, era_number, is_last``. The window runs over distinct
    eras only, so even an unpartitioned window sees a few hundred rows.
    """
    group = list(by)
    eras = df.select(*group, era_col).where(F.col(era_col).isNotNull()).distinct()
    ordered = Window.partitionBy(*group).orderBy(era_col)
    return (eras.withColumn("era_position", (F.row_number().over(ordered) - 1).cast("int"))
            .withColumn("era_number", era_number(F.col(era_col)))
            .withColumn("is_last", F.col(era_col) == F.max(era_col).over(Window.partitionBy(*group))))


def stride_mask(position: Column, stride: int = DEFAULT_STRIDE) -> Column:
    return position % F.lit(stride) == 0


def keep_eras(df: DataFrame, eras: DataFrame, on: Sequence[str] = ("era",)) -> DataFrame:
    """Semi join on era membership against an era table (broadcast when its size allows)."""
    return join_keys(df, eras, on, "left_semi")


def exclude_eras(df: DataFrame, eras: DataFrame, on: Sequence[str] = ("era",)) -> DataFrame:
    """Anti join on era membership; rows with a NULL era are kept (unlike ``~isin``)."""
    return join_keys(df, eras, on, "left_anti")


def downsample_eras(df: DataFrame, stride: int = DEFAULT_STRIDE, by: Sequence[str] = ()) -> DataFrame:
    """Keep every row of the 1st, (1+stride)th, ... distinct era, by position within ``by``."""
    positions = era_positions(df, by)
    kept = positions.where(stride_mask(F.col("era_position"), stride))
    return keep_eras(df, kept, [*by, "era"])


def last_era(df: DataFrame, era_col: str = "era") -> DataFrame:
    """One row, ``last_era``: the greatest era read as an integer."""
    return df.agg(F.max(era_number(F.col(era_col))).alias("last_era"))


def embargo_list(last: Column, periods: int = EMBARGO_PERIODS, offset: int = 0) -> Column:
    """Era labels ``last + offset`` .. ``last + offset + periods - 1`` as an array column."""
    return F.transform(F.sequence(last + F.lit(offset), last + F.lit(offset + periods - 1)),
                       lambda n: format_era(n))


def embargoed_era_table(train: DataFrame, periods: int = EMBARGO_PERIODS,
                        offset: int = 0) -> DataFrame:
    """The eras an embargo removes after the last era of ``train``, one row each."""
    return last_era(train).select(
        F.explode(embargo_list(F.col("last_era"), periods, offset)).alias("era"))


def embargo_eras(df: DataFrame, train: DataFrame, periods: int = EMBARGO_PERIODS,
                 offset: int = 0) -> DataFrame:
    """Drop the ``periods`` eras starting ``offset`` after the last era of ``train``.

    ``offset=0`` removes the last training era and the three after it; ``offset=1`` removes
    the four eras after training, the leak-free form.
    """
    return exclude_eras(df, embargoed_era_table(train, periods, offset))


def stride_and_embargo(era_table: DataFrame, stride: int = DEFAULT_STRIDE,
                       periods: int = EMBARGO_PERIODS, offset: int = 0,
                       last_from_strided: bool = True, train_split: str = "train",
                       embargoed_split: str = "validation") -> DataFrame:
    """Decide which ``(data_type, era)`` pairs survive striding and the embargo.

    ``era_table`` is ``era_positions(df, ["data_type"])``. The embargo's anchor ``L`` is the
    last kept training era (``last_from_strided``) or the last training era before striding.
    Returns the surviving rows of the era table.
    """
    whole = Window.partitionBy()
    is_train = F.col("data_type") == train_split
    kept = stride_mask(F.col("era_position"), stride)
    anchor_rows = is_train & kept if last_from_strided else is_train
    anchor = F.max(F.when(anchor_rows, F.col("era_number"))).over(whole)
    embargoed = (F.col("data_type") == embargoed_split) & F.array_contains(
        embargo_list(anchor, periods, offset), F.col("era"))
    return (era_table.withColumn("_embargoed", F.coalesce(embargoed, F.lit(False)))
            .where(kept & ~F.col("_embargoed"))
            .drop("_embargoed"))


def complete_cases(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: the number of records, as a lazily evaluated aggregate."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def to_submission(scored: DataFrame, id_col: str = "id",
                  prediction_col: str = "prediction") -> DataFrame:
    """The ``(id, prediction)`` table a round submission consists of."""
    return scored.select(id_col, prediction_col)


def era_folds(era_table: DataFrame, folds: int = 3, era_col: str = "era") -> DataFrame:
    """Cut ascending distinct eras into ``folds`` contiguous blocks, larger blocks first."""
    return era_table.withColumn(
        "fold", (F.ntile(folds).over(Window.orderBy(era_col)) - 1).cast("int"))
