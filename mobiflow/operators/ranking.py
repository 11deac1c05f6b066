"""Row numbering that does not put a whole group, or the whole table, in one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts each
group inside one task, and without ``partitionBy`` the whole table lands in a
single partition. Here rows are range-partitioned on (group, order), so a hot
group is spread over several balanced partitions; each partition numbers its
rows locally, and a small table of per-partition group counts turns the local
numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobiflow.session import checkpoint_root


def row_number_within(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = 1-based position of each row within its group, in ``order_cols`` order.

    Ties in ``order_cols`` are numbered in an unspecified order. The partition
    ids are materialised with a reliable checkpoint so both uses of them agree.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols + order_cols]
    staged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    checkpoint_root(spark)
    staged = staged.checkpoint(eager=True)
    local = staged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)))
    counts = staged.groupBy("_pid", *group_cols).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = [local["_pid"] == offsets["_pid"]] + [local[c].eqNullSafe(offsets[c]) for c in group_cols]
    joined = local.join(offsets, cond).select(local["*"], offsets["_offset"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop("_pid", "_local", "_offset")
