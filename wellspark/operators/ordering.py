"""Distributed ranking and running sums over a total order.

A plain ``Window.partitionBy(group).orderBy(...)`` puts a whole group into one
task; when a group can hold a third of all rows (a dominant basin, or all rows
when there is no group) that task does not scale.  These helpers use the
offset method instead:

1. range-partition the rows on (group, order) so each partition holds a
   contiguous slice of the total order, balanced by sampling;
2. count (and sum) rows per (partition, group): a frame of at most
   partitions x groups rows;
3. turn those counts into per-partition offsets with a window over that small
   frame;
4. rank inside each partition and add the offset.

The tagged rows are checkpointed so that steps 2 and 4 read the same chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunked(df: DataFrame, sort_exprs: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows tagged with the range partition that holds them, written once.

    Range boundaries come from sampling, and the sample of a re-evaluated input
    can differ; the chunk counts and the ranked rows must see the same chunks,
    so the tagged rows are checkpointed (reliable storage, lineage cut) before
    both are computed from them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(n, *sort_exprs).withColumn("_chunk", F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def ranked_running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_exprs: list[Column],
    value_col: str | None = None,
    rank_col: str = "_rank",
    running_col: str = "_running",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position inside each group (and a running sum of ``value_col``).

    ``order_exprs`` must give a total order inside each group (break ties by key).
    """
    sort_exprs = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_exprs)
    chunked = _chunked(df, sort_exprs, num_partitions)

    stats_aggs = [F.count(F.lit(1)).alias("_n")]
    if value_col is not None:
        stats_aggs.append(F.sum(value_col).alias("_s"))
    stats = chunked.groupBy("_chunk", *group_cols).agg(*stats_aggs)
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before")]
    if value_col is not None:
        offset_cols.append(F.sum("_s").over(before).alias("_s_before"))
    offsets = stats.select("_chunk", *group_cols, *offset_cols)

    local = Window.partitionBy("_chunk", *group_cols).orderBy(*order_exprs)
    running_frame = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = chunked.withColumn("_local_rank", F.row_number().over(local))
    if value_col is not None:
        ranked = ranked.withColumn("_local_sum", F.sum(value_col).over(running_frame))

    joined = ranked.join(offsets, ["_chunk", *group_cols], "inner")
    out = joined.withColumn(rank_col, F.col("_n_before") + F.col("_local_rank"))
    if value_col is not None:
        out = out.withColumn(
            running_col,
            F.when(F.col("_s_before").isNull(), F.col("_local_sum")).otherwise(F.col("_s_before") + F.col("_local_sum")),
        )
    drop = ["_chunk", "_local_rank", "_n_before"] + (["_local_sum", "_s_before"] if value_col is not None else [])
    return out.drop(*drop)


def global_index(df: DataFrame, order_exprs: list[Column], index_col: str = "idx",
                 num_partitions: int | None = None) -> DataFrame:
    """0-based position of every row in a total order, without a single-task window."""
    out = ranked_running_sum(df, [], order_exprs, rank_col="_pos", num_partitions=num_partitions)
    return out.withColumn(index_col, (F.col("_pos") - 1).cast("bigint")).drop("_pos")
