"""Ordering helpers that stay balanced when one key holds a large share of the rows.

``latest_by`` picks one row per key with a partial (map-side) aggregation, so a hot key never lands whole
in one task. ``position_within`` numbers rows inside key groups without a window over a whole group: rows
are cut into slices of (key, order), so a hot key is spread over several slices, numbered locally and
shifted by the row counts of the slices before it. Which slice a row is in depends on the row alone, so
every use of the rows in one plan agrees, whatever columns each use reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Sequence[str] | None = None,
              earliest: bool = False) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (or least with ``earliest``).

    Rows that tie on the whole order tuple are ranked further by their own values, so the choice is the
    same in every run. Rows whose order tuple is entirely NULL still take part. The result holds
    ``keys`` followed by ``columns`` (default: all other columns).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [c.alias(f"_o{i}") for i, c in enumerate(_cols(order))]
    types = dict(df.dtypes)
    if not any(types.get(c, "").startswith("map") for c in columns):
        # One struct of (order..., row...): its maximum is the wanted row, and rows that tie on the whole
        # order tuple are told apart by their own values, so the pick does not depend on partitioning or
        # arrival order. The partial-aggregation buffer holds each row once.
        whole = F.struct(*order_cols, *[F.col(c) for c in columns])
        out = df.groupBy(*keys).agg((F.min(whole) if earliest else F.max(whole)).alias("_row"))
        return out.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
    # Map columns cannot be compared; rank on the order and the comparable columns, carry the rest.
    payload = F.struct(*[F.col(c) for c in columns])
    tiebreak = [F.col(c) for c in columns if not types.get(c, "").startswith("map")]
    rank = F.struct(*order_cols, *tiebreak)
    pick = F.min_by(payload, rank) if earliest else F.max_by(payload, rank)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])


#: Sampled rows per slice; the more, the more even the slices.
_SAMPLED = 40


def slice_number(df: DataFrame, order: Sequence[str | Column], slices: int) -> Column:
    """The number of the slice that a row of ``df`` falls in: at most ``slices`` slices, in ``order``, of about equal size.

    Cut points are taken once, from a sample whose size depends on ``slices`` only, and become literals.
    """
    names = [f"o{i}" for i in range(len(order))]
    place = F.struct(*[c.alias(name) for c, name in zip(_cols(order), names)])
    rows = df.count() if slices > 1 else 0
    if rows < 2:
        return F.lit(0)
    drawn = df.select(place.alias("place"))
    schema = drawn.schema["place"].dataType
    drawn = drawn.sample(min(1.0, _SAMPLED * slices / rows), seed=7).distinct().orderBy("place").collect()
    if not drawn:
        return F.lit(0)
    cuts = [drawn[k * len(drawn) // slices]["place"] for k in range(1, slices)]
    cuts = [cut for k, cut in enumerate(cuts) if not k or cut != cuts[k - 1]]
    literals = F.array(*[F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(cut, schema)]) for cut in cuts])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    # Binary search for the number of cut points that are not after the row. The row's place is part of the state: Spark
    # doesn't count columns that stand only inside a lambda among those an expression refers to.
    after = lambda state, step: F.coalesce(F.get(literals, state["at"] + step - 1) <= state["place"], F.lit(False))
    return F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), place.alias("place")),
        lambda state, step: F.struct(F.when(after(state, step), state["at"] + step).otherwise(state["at"]).alias("at"), state["place"].alias("place")),
        lambda state: state["at"],
    )


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], name: str = "pos",
                    num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row within its ``keys`` group under ``order`` (a total order).

    Equivalent to ``row_number() over (partition by keys order by order) - 1``, as a running total of ones.
    """
    counted = running_total(df, keys, order, F.lit(1), name, num_partitions)
    return counted.withColumn(name, (F.col(name) - 1).cast("long"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: Column, name: str = "total",
                  num_partitions: int | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows of the ``keys`` group up to each row under ``order`` (a total order).

    Equivalent to ``sum(value) over (partition by keys order by order rows unbounded preceding)`` but without
    sending a whole group to one task: rows are cut into slices of ``keys + order``, each slice adds up its own
    part of a group, and a small table of sums per slice gives every part its offset.
    """
    keys = list(keys)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    tagged = df.withColumn("_slice", slice_number(df, [*keys, *order_cols], n))
    slice_win = Window.partitionBy("_slice", *keys)
    up_to = slice_win.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum(value).over(up_to))
    sizes = tagged.groupBy("_slice", *keys).agg(F.sum(value).alias("_slice_sum"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_slice_sum").over(
                Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_slice_sum")
    # Keys may be NULL, so slices are matched with null-safe equality.
    renamed = offsets.select(F.col("_slice").alias("_o_slice"), *[F.col(k).alias(f"_o_{i}") for i, k in enumerate(keys)],
                             "_offset")
    cond = F.col("_slice") == F.col("_o_slice")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{i}"))
    joined = local.join(renamed, on=cond, how="inner")
    out_cols = [c for c in df.columns]
    return joined.select(*[F.col(c) for c in out_cols], (F.col("_offset") + F.col("_local")).alias(name))


def previous_within(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: str,
                    name: str = "previous", num_partitions: int | None = None) -> DataFrame:
    """Add the ``value`` of the preceding row within the ``keys`` group under ``order`` (NULL for the first).

    Equivalent to ``lag(value) over (partition by keys order by order)``. As in ``position_within`` a hot
    group is spread over several slices; the first row of a slice takes the
    last value of the same group in the slices before it from a small per-slice summary.
    """
    keys = list(keys)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    tagged = df.withColumn("_slice", slice_number(df, [*keys, *order_cols], n))
    win = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    local = (
        tagged.withColumn("_local_prev", F.lag(value).over(win))
        .withColumn("_first_in_slice", F.row_number().over(win) == 1)
    )
    # Last value of each (slice, group), then for every slice the last value of the slice before it.
    tails = latest_by(local.withColumn("_v", F.col(value)), ["_slice", *keys], order_cols, ["_v"])
    carried = tails.withColumn(
        "_carry", F.lag("_v").over(Window.partitionBy(*keys).orderBy("_slice"))
    ).select(F.col("_slice").alias("_c_slice"), *[F.col(k).alias(f"_c_{i}") for i, k in enumerate(keys)], "_carry")
    cond = F.col("_slice") == F.col("_c_slice")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{i}"))
    joined = local.join(carried, on=cond, how="left")
    prev = F.when(F.col("_first_in_slice"), F.col("_carry")).otherwise(F.col("_local_prev"))
    return joined.select(*[F.col(c) for c in df.columns], prev.alias(name))
