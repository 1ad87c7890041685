"""Contiguous shards of nearly equal size from prefix sums, in DataFrame functions only.

Documents are ordered by text digest and id, so equal texts lie side by side
and any source is spread over all shards. Each block of that order yields one
total; the running sum of totals gives every block its start, and a window
inside the block gives every document its place. No task sees more than blocks
of bounded size or one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clotwatch.llm.tables import id_rank, written

#: Stored beside each text: its id and its length.
ROW_OVERHEAD = 16


def balanced_shards(
    documents: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Assign every document to one of ``shards`` contiguous ranges of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus 16. It goes to the shard
    in whose range of the global prefix sum its middle byte lies, so shards
    differ by at most about the largest document. Returns the id, size,
    text_crc32, shard and slot (the place in the shard, from 0). Null texts have
    no bytes; rows with null or equal ids each get a slot of their own; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), id_rank(id_column).alias("rank"), F.xxhash64(text).alias("digest"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    blocks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(blocks, "digest", "rank").withColumn("block", F.spark_partition_id())
    rows = written(rows, "sizes")

    totals = rows.groupBy("block").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("block").orderBy("digest", "rank", "size")
    placed = rows.withColumns({
        "bytes_inside": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "rows_inside": F.row_number().over(inside) - 1,
    }).join(F.broadcast(starts), "block")  # one row per block
    middle = F.col("bytes_before") + F.col("bytes_inside") - F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle / F.col("all_bytes") * shards), F.lit(shards - 1)).cast("int"))
    placed = placed.withColumn("place", F.col("rows_before") + F.col("rows_inside"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
