"""Shards of nearly equal bytes that never split a group of equal texts.

Groups are ordered by a hash of their text and cut into contiguous runs. The cut
points come from a binary search for the smallest shard capacity that suffices,
each candidate being checked greedily. The groups are first summed into at most
65,536 blocks of the hash range, so the search has the same size for any input.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import read_documents, stored

SHARDS = 16
BLOCK_BITS = 16
ROWS_PER_NUMBERING_TASK = 100_000


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard after the first begins, so that the largest shard is as small as possible.

    Among the cuts that keep to the smallest capacity, each one is placed as near
    to an even share of what is left as the later shards allow.
    """
    sums = [0, *accumulate(sizes)]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(sums, sums[start] + capacity) - 1

    def fits(start: int, capacity: int, count: int) -> bool:
        for _ in range(count):
            if start == len(sizes):
                break
            start = reach(start, capacity)
        return start == len(sizes)

    low = max([-(-sums[-1] // shards), *sizes])
    capacity = low + bisect_left(range(low, sums[-1] + 1), True, key=lambda c: fits(0, c, shards))
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        last = reach(start, capacity)
        first = start + bisect_left(range(start, last), True, key=lambda end: fits(end, capacity, left))
        share = sums[start] + (sums[-1] - sums[start]) / (left + 1)
        even = bisect_left(sums, share)
        if even > start and share - sums[even - 1] < sums[min(even, len(sizes))] - share:
            even -= 1
        start = min(max(even, first), last)
        cuts.append(start)
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of `docs` (doc_id, text).

    size is the text's UTF-8 length plus one; a null text counts as empty. slot
    numbers the rows of a shard from 0 without gaps, by doc_id within buckets that
    follow the number of rows. Rows without doc_id and repeated rows get their own
    slots. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    block = F.shiftrightunsigned(F.xxhash64(text), 64 - BLOCK_BITS).cast("int")
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            block.alias("block"),
        )
    )
    blocks = sorted(rows.groupBy("block").agg(F.sum("size"), F.count(F.lit(1))).collect())
    starts = [blocks[cut][0] for cut in contiguous_cuts([b[1] for b in blocks], shards) if cut < len(blocks)]
    shard = F.size(F.filter(F.lit(starts or [1 << BLOCK_BITS]), lambda start: start <= F.col("block")))

    buckets = 1 + sum(b[2] for b in blocks) // ROWS_PER_NUMBERING_TASK
    rows = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"), F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).alias("bucket"))
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("row", F.row_number().over(within)).join(offsets, ["shard", "bucket"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents in 16 shards of nearly equal bytes; equal texts share a shard.

    `law` names the rule that holds. The shards depend on all sizes, so there is no
    fixed place in a larger set of shards and grown_shard is null.
    """
    rows = shard_documents(read_documents(spark, base_dir))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
