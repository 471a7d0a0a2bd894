"""Running totals over groups of any size.

A window over one hot group would sort that group in a single task.  Here each
group is dealt into hash slices; a small table of slice totals gives every
slice its starting value, and only the rows of one slice are sorted together.
The order within a group is a fixed pseudorandom one, equal in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a group.  The table of slice totals has at most this many rows a group.
SLICES = 512


def running_total(df: DataFrame, group: str, order: list[Column], value: Column, name: str,
                  slices: int = SLICES) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows before this one in its group.

    ``df`` is read twice, so pass a stored table.  ``order`` must tell rows apart
    (rows equal in all its columns may swap places).  Null groups form one group.
    Raises nothing on an empty table; the result is then empty too.
    """
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int")) \
              .withColumn("_value", value.cast("long"))
    totals = (dealt.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at"))
              .agg(F.sum("_value").alias("_total")))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_at",
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = dealt.withColumn("_local", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = local.join(starts, F.col(group).eqNullSafe(F.col("_group"))
                        & (F.col("_slice") == F.col("_at")))
    return joined.withColumn(name, F.col("_start") + F.col("_local")).select(*df.columns, name)
