"""Global ranks and running totals without funnelling rows into one task.

A window with an ``orderBy`` but no ``partitionBy`` makes Spark move every
row into a single partition.  These helpers instead sort with a range
shuffle (so each task holds one contiguous slice of the order), count or sum
each slice, turn the per-slice figures into offsets (a table with one row per
slice and group, broadcast because the slice count bounds it), and add the
offset to each row's position or running sum within its slice.

The sorted slices are checkpointed (eagerly, into the shared checkpoint
folder) before they are used twice: the range boundaries come from a
sample, and two separately planned range shuffles could draw different
boundaries, which would mismatch slices and offsets.  The checkpoint also
survives the loss of an executor.  Inputs are aggregates (one row per brand,
score level, run), not raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

_PART = "_slice"
_POS = "_slice_pos"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _sorted_slices(df: DataFrame, order: list[Column]) -> DataFrame:
    slices = (df.orderBy(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is configured
    return slices.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3, ... in ``order``, which should be a total order.

    Equivalent to ``row_number()`` over an unpartitioned window, but no task
    ever holds more than one range partition of the sorted data.
    """
    slices = _sorted_slices(df, order)
    sizes = slices.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(_PART, (F.sum("_n").over(Window.orderBy(_PART)) - F.col("_n")).alias("_offset"))
    index_in_slice = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), _ROW_BITS)
    ranked = slices.join(F.broadcast(offsets), _PART)
    return ranked.withColumn(name, (F.col("_offset") + index_in_slice + 1).cast("int")).drop(_PART, _POS, "_offset")


def running_sum(df: DataFrame, order: list[Column], values: dict[str, Column | str],
                group: tuple[str, ...] = ()) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order``, restarting per ``group``.

    ``order`` must make rows unique within a group.  The data are range
    partitioned by (group, order); running sums inside a slice use a window
    over that slice only, and the sums of earlier slices of the same group
    are added from a small offsets table.
    """
    keys = [F.col(g) for g in group]
    slices = _sorted_slices(df, keys + order)
    vals = {out: (F.col(v) if isinstance(v, str) else v) for out, v in values.items()}
    slices = slices.withColumns({f"_v_{out}": expr for out, expr in vals.items()})
    in_slice = Window.partitionBy(_PART, *group).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    local = slices.withColumns({out: F.sum(f"_v_{out}").over(in_slice) for out in vals})
    totals = slices.groupBy(_PART, *group).agg(*[F.sum(f"_v_{out}").alias(f"_t_{out}") for out in vals])
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, *group, *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0)).alias(f"_o_{out}")
                                            for out in vals])
    joined = local.join(F.broadcast(offsets), [_PART, *group])
    out = joined.withColumns({out: F.col(out) + F.col(f"_o_{out}") for out in vals})
    return out.drop(_PART, _POS, *[f"_v_{o}" for o in vals], *[f"_o_{o}" for o in vals])


def count_changes(df: DataFrame, key: str | list[str], order: list[Column], value: str, part: Column) -> DataFrame:
    """Per key: ``rows``, ``first`` and ``last`` value in ``order``, and ``changes``: how often ``value`` differs
    from the row before (nulls compare equal).

    ``part`` is a coarse step of ``order``, such as the hour of a time: it must
    not fall while ``order`` rises.  Changes are counted in a window per key and
    part, so a hot key's rows are spread over as many tasks as it has parts;
    a second window, over one row per part, adds the changes from part to part.
    ``order`` must make rows unique within a key, except for equal values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    at, here = F.struct(*order), F.struct(F.col(value).alias("value"))

    def differs(now: Column, before: Column) -> Column:
        return before.isNotNull() & ~now.eqNullSafe(before)

    stepped = df.withColumn("_part", part).withColumn("_now", here) \
        .withColumn("_before", F.lag("_now").over(Window.partitionBy(*keys, "_part").orderBy(*order)))
    parts = stepped.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(differs(F.col("_now"), F.col("_before"))).alias("_inner"),
        F.min_by("_now", at).alias("_first"), F.max_by("_now", at).alias("_last"))
    joined = parts.withColumn("_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_part")))
    return joined.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"), F.min_by("_first", "_part")["value"].alias("first"),
        F.max_by("_last", "_part")["value"].alias("last"),
        (F.sum("_inner") + F.count_if(differs(F.col("_first"), F.col("_before")))).alias("changes"))
