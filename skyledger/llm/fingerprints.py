"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Because the limit is fixed, the fingerprint grows with the text, the fingerprint of
two joined collections is the union of theirs, and the share of one text that is
contained in another can be estimated even when their lengths differ greatly.
Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import let, read_documents, words_of

SHINGLE_WORDS = 5
ONE_IN = 4
# Ranges of ids per shuffle partition: several, so that partitions come out even.
RANGES_PER_PARTITION = 8


def fingerprint(text: Column, one_in: int = ONE_IN) -> Column:
    """The sorted distinct hashes of five-word shingles that lie in the lowest `one_in`-th of the range.

    A text of fewer than five words is one shingle; a null or empty text has none.
    """
    limit = -(1 << 63) + (1 << 64) // one_in

    def hashes(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS
        runs = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)])
        )
        return F.when(last >= 0, runs).when(F.size(words) > 0, F.array(F.xxhash64(words)))

    kept = F.filter(let(words_of(text), hashes), lambda h: h < F.lit(limit))
    return F.coalesce(F.sort_array(F.array_distinct(kept)), F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, 0 when neither kept a hash."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(F.lit(0.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too; null when the first kept no hash."""
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(text: Column, hashes: Column) -> Column:
    """A fingerprint as one string: a hash of the exact text, then the kept shingle hashes, 16 hex digits each."""
    digits = F.transform(F.concat(F.array(F.xxhash64(text)), hashes), lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each document with its fingerprint, and the text and fingerprint of the document after it.

    The order is by descending doc_id, and the first follows the last. Ids are cut
    into ranges at approximate quantiles; the highest document of each range also
    goes to the next range up, where it is the one that follows. So the texts are
    shuffled once and no task holds more than its ranges.
    """
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    found, top = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges), F.max("doc_id")).first()
    tops = sorted({*(found or []), top} - {None}) or [0]
    steps = [1 << k for k in reversed(range(len(tops).bit_length()))]

    ids = F.lit(tops)
    # Binary search: how many of the ranges' highest ids lie below this id.
    below = F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(F.get(ids, at + step - 1) < F.col("doc_id"), at + step).otherwise(at),
    )
    placed = docs.withColumn("range", below)
    is_top = F.get(ids, F.col("range")) == F.col("doc_id")
    both = F.array(F.col("range"), (F.col("range") + 1) % len(tops))
    placed = placed.select("doc_id", "text", F.posexplode(F.when(is_top, both).otherwise(F.array("range"))).alias("guest", "range"))

    rows = placed.repartition("range").withColumn("hashes", fingerprint(F.col("text")))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    rows = rows.withColumns(
        {
            "next_text": F.coalesce(F.lead("text").over(order), F.lit("")),
            "next_hashes": F.coalesce(F.lead("hashes").over(order), F.array().cast("array<bigint>")),
        }
    )
    return rows.where("guest = 0").drop("guest", "range")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the edited copy the second half of the text is replaced by the beginning of
    the next document, as far as it reaches. Takes doc_id and text, ignores other
    columns; a null text counts as empty, repeated rows give repeated results, and
    a row without doc_id comes last in the order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    half = (F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half))
    rows = rows.withColumn("edited", edited).withColumn("edited_hashes", fingerprint(F.col("edited")))
    same = lambda other, hashes: F.when(F.col("text") == F.col(other), F.lit(1.0)).otherwise(likeness(F.col("hashes"), F.col(hashes)))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("text"), F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited"), F.col("edited_hashes")).alias("edited_fingerprint"),
        same("edited", "edited_hashes").alias("near_edited"),
        same("next_text", "next_hashes").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all stored documents, compared with edited copies and with their neighbours."""
    return compare_with_edits(read_documents(spark, base_dir))
