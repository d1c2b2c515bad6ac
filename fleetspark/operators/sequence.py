"""Previous-row values within ordered groups, safe for very large groups.

``lag`` over ``Window.partitionBy(group)`` sends each group to one task, and
one vehicle number may carry a large share of all reports.  Here each group's
rows are cut into consecutive time buckets and the window runs per
(group, bucket), so no task holds more than one bucket.  The first row of a
bucket then takes its predecessor from the last row of the nearest earlier
non-empty bucket of the group:

1. buckets of one fixed width for all groups: short enough for the busiest
   one, and wide enough that those of the others hold many rows;
2. one shuffle by (group, bucket), after which ``lag`` runs in full sort order;
3. the last row per (group, bucket), read from the same shuffled rows;
4. ``lag`` of those last rows over the buckets of each group, a table whose
   size is bounded by time span / width, not by the row count;
5. a join of these few rows back on (group, bucket) to patch first rows.

The bucket of a row is monotone in the sort key: rows with a null time come
first, sub-bucketed by an optional secondary numeric key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A task holds what one group delivers in this time.
BUCKET_SECONDS = 3600

_GROUP = "_seq_group"
_BUCKET = "_seq_bucket"
# The number comes first: sorting compares it faster than a group.
_KEY = [_BUCKET, _GROUP]
_FIRST = "_seq_first"
_LAST = "_seq_last"
_PREV_LAST = "_seq_prev_last"

# Null-time rows sit in buckets below every real time bucket.
_NULL_TIME_BASE = -(2 ** 62)
_SUB_BUCKET_SCALE = 1000.0
_SUB_BUCKET_OFFSET = 90.0
_NAN_SUB_BUCKET = 2 ** 40


def _bucket(time_col: str, secondary: str | None, width: Column) -> Column:
    timed = F.floor(F.unix_seconds(F.col(time_col)) / width)
    if secondary is None:
        untimed = F.lit(_NULL_TIME_BASE)
    else:
        key = F.col(secondary)
        # NaN sorts above every number, so it takes the top sub-bucket.
        sub = F.when(F.isnan(key), F.lit(_NAN_SUB_BUCKET)).otherwise(
            F.floor((key + _SUB_BUCKET_OFFSET) * _SUB_BUCKET_SCALE) + 1)
        untimed = F.lit(_NULL_TIME_BASE) + F.coalesce(sub, F.lit(0))
    return F.when(F.col(time_col).isNotNull(), timed).otherwise(untimed).cast("long")


def _bucketed(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], bucket_seconds: int,
              secondary_col: str | None) -> DataFrame:
    """The rows with their group as one struct, in place of its columns, and their time bucket."""
    if secondary_col is not None and secondary_col != (list(order_cols) + [None])[1]:
        raise ValueError("the secondary bucket key must be the second sort column")
    return (df.withColumns({_GROUP: F.struct(*[F.col(c) for c in group_cols]),
                            _BUCKET: _bucket(order_cols[0], secondary_col, F.lit(bucket_seconds))})
            .drop(*group_cols))


def _restored(bucketed: DataFrame, df: DataFrame, group_cols: Sequence[str], added: Sequence[str]) -> DataFrame:
    """The columns of ``df`` in their order, then the ``added`` ones."""
    return bucketed.select(*[F.col(f"{_GROUP}.{c}").alias(c) if c in group_cols else F.col(c) for c in df.columns], *added)


def _in_bucket(order_cols: Sequence[str]):
    return Window.partitionBy(*_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])


def _previous(bucketed: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str], prefix: str) -> DataFrame:
    in_bucket = _in_bucket(order_cols)
    lagged = bucketed.withColumns(
        {prefix + c: F.lag(c).over(in_bucket) for c in value_cols}
        | {_FIRST: F.lag(F.lit(True)).over(in_bucket).isNull()}
    )
    # Clustered and sorted like the rows above, so both read one shuffle.
    last = (bucketed.withColumn(_LAST, F.lead(F.lit(True)).over(in_bucket).isNull()).where(_LAST)
            .select(*_KEY, F.struct(*value_cols).alias(_LAST)))
    prev_last = (last
                 .withColumn(_PREV_LAST, F.lag(_LAST).over(Window.partitionBy(_GROUP).orderBy(_BUCKET)))
                 .where(F.col(_PREV_LAST).isNotNull())
                 .select(*_KEY, _PREV_LAST))
    patched = {
        prefix + c: F.when(F.col(_FIRST), F.col(f"{_PREV_LAST}.{c}")).otherwise(F.col(prefix + c))
        for c in value_cols
    }
    return lagged.join(prev_last, _KEY, "left").withColumns(patched).drop(_FIRST, _PREV_LAST)


def _running_sum(bucketed: DataFrame, order_cols: Sequence[str], value_col: str, alias: str) -> DataFrame:
    up_to = _in_bucket(order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = bucketed.groupBy(*_KEY).agg(F.sum(value_col).alias("_seq_total"))
    before = Window.partitionBy(_GROUP).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*_KEY, F.coalesce(F.sum("_seq_total").over(before), F.lit(0)).alias("_seq_off"))
    return (bucketed.withColumn("_seq_in", F.sum(value_col).over(up_to)).join(offsets, _KEY, "left")
            .withColumn(alias, F.col("_seq_in") + F.col("_seq_off")).drop("_seq_in", "_seq_off"))


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "prev_",
    bucket_seconds: int = BUCKET_SECONDS,
    secondary_col: str | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each value column: its value on the preceding row.

    Rows are ordered within each group by ``order_cols`` ascending with nulls
    first; ``order_cols[0]`` must be a timestamp.  The first row of a group
    gets nulls.  Null group values form their own group.
    """
    order = [c for c in order_cols if c not in group_cols]
    bucketed = _bucketed(df, group_cols, order_cols, bucket_seconds, secondary_col)
    return _restored(_previous(bucketed, order, value_cols, prefix), df, group_cols, [prefix + c for c in value_cols])


def with_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    alias: str,
    bucket_seconds: int = BUCKET_SECONDS,
    secondary_col: str | None = None,
) -> DataFrame:
    """Add ``alias``: the running sum of ``value_col`` in sort order within each group.

    The sum runs per (group, time bucket); each bucket then adds the total of
    all earlier buckets of its group, taken from a per-bucket summary table
    whose size is bounded by time span / width.  Ties in the sort key must
    carry equal values (as identical rows do), since their order is open.
    """
    order = [c for c in order_cols if c not in group_cols]
    bucketed = _bucketed(df, group_cols, order_cols, bucket_seconds, secondary_col)
    return _restored(_running_sum(bucketed, order, value_col, alias), df, group_cols, [alias])


def with_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    starts: Column,
    alias: str,
    prefix: str = "prev_",
    bucket_seconds: int = BUCKET_SECONDS,
    secondary_col: str | None = None,
) -> DataFrame:
    """``with_previous``, then ``starts`` as 0 or 1 and ``alias``: how many rows of the group up to this one start a run.

    ``starts`` is a condition, never null, on a row and its previous values.
    Its running sum needs no other shuffle of the rows.
    """
    order = [c for c in order_cols if c not in group_cols]
    previous = _previous(_bucketed(df, group_cols, order_cols, bucket_seconds, secondary_col), order, value_cols, prefix)
    numbered = _running_sum(previous.withColumn("starts", starts.cast("int")), order, "starts", alias)
    return _restored(numbered, df, group_cols, [*[prefix + c for c in value_cols], "starts", alias])
