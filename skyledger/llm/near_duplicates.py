"""Near-duplicate documents by min-max hashing, with every link confirmed on the full shingle sets.

1. One pass turns each text into a banded min-max signature. Texts with the same
   shingle set form one class, so thousands of copies cost as much as one.
2. Classes that share a band key meet. Each is compared with the smallest id of
   its band first, and connected components are formed from the confirmed links.
3. Classes that share a band key but are still apart meet again, in each band with
   another of its members. These rounds go on while each at least halves what is
   apart, so loose copies of one text grow together without all their pairs.
4. What is then still apart is compared directly. A long signature, made for these
   texts alone, removes most of the pairs before the texts are fetched. So no similar
   pair that the bands find is left out.

With 28 bands of 4 values a pair at the threshold of 75 % is missed with a
probability of 0.00002, and one at 80 % with less than a millionth.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.frames import read_documents, stored
from skyledger.llm.shingles import MinMaxSketch, jaccard_at_least, shingle_set, word_hashes

BANDS = 28
ROWS = 4
PERCENT = 75
FINE_BITS = 2048
# Sets of at most so many shingles travel with their signatures.
SMALL_SET = 1000


_FINE = "id long, n long, bits array<long>, shingles array<long>"
_SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>"


def _sketches(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    sketch = MinMaxSketch(bands, rows)
    for batch in batches:
        sizes, digests, keys = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(word_hashes(text.as_py() or b""))
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys.append(sketch.band_keys(sketch.signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "digest", "bands"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs (a, b) whose texts are similar; rows of one hub come together, so its set is built once."""
    last, last_set = None, None
    for batch in batches:
        a, b, text_a, text_b = (batch.column(k) for k in range(4))
        keep = []
        for k in range(batch.num_rows):
            if b[k] != last:
                last, last_set = b[k], shingle_set(word_hashes(text_b[k].as_py()))
            keep.append(jaccard_at_least(shingle_set(word_hashes(text_a[k].as_py())), last_set, percent))
        keep = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])


def _fine_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n, bits, shingles): set size, one bit of each value of a long signature, packed, and the set itself if it is small."""
    sketch = MinMaxSketch(FINE_BITS // 2, 2)
    for batch in batches:
        sets = [shingle_set(word_hashes(text.as_py())) for text in batch.column(1)]
        bits = [np.packbits((sketch.signature(x) & np.uint64(1)).astype(bool)).view(np.int64) for x in sets]
        small = [x.view(np.int64) if len(x) <= SMALL_SET else None for x in sets]
        columns = [pa.array(map(len, sets), pa.int64()), pa.array(bits, pa.list_(pa.int64())), pa.array(small, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", "bits", "shingles"])


def _plausible(percent: int) -> Column:
    """Whether rows x and y can be similar: by the bound that set sizes give, then by their long signatures.

    Half of the bits agree by chance. With 2,048 bits the estimate at the threshold
    has a standard deviation of 0.015; the limit lies 0.07 lower.
    """
    sizes = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    unequal = [F.bit_count(F.col("x.bits")[k].bitwiseXOR(F.col("y.bits")[k])) for k in range(FINE_BITS // 64)]
    return sizes & (reduce(add, unequal) <= FINE_BITS * (107 - percent) // 200)


def _small_sets_agree(percent: int) -> Column:
    """Whether the small sets of rows x and y are similar, so that of many loose copies only similar pairs leave the join.

    True for larger sets, on which the texts decide later.
    """
    both = F.array_size(F.array_intersect("x.shingles", "y.shingles"))
    return F.coalesce(both * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n")), F.lit(True))


def _confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(partial(_confirmed, percent=percent), "a long, b long")


def _still_apart(placed: DataFrame) -> DataFrame:
    """The rows (key, component, ...) of those keys whose members belong to more than one component."""
    split = placed.groupBy("key").agg(F.min("component").alias("p"), F.max("component").alias("q")).where("p <> q")
    return placed.join(split.select("key"), "key", "left_semi")


def _pairs(x: DataFrame, y: DataFrame, wanted: Column, percent: int, here: Column | None = None) -> DataFrame:
    """Pairs (a, b), a the larger id, of plausible partners that share a key and are `wanted`, if `here` is not false.

    Conditions that intersect arrays come last: signatures rule out most pairs at a fraction of their cost.
    """
    tests = [wanted, _plausible(percent), *([] if here is None else [here]), _small_sets_agree(percent)]
    both = x.alias("x").join(y.alias("y"), reduce(and_, tests, F.col("x.key") == F.col("y.key")))
    return both.select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))


def _merged(apart: DataFrame, links: DataFrame) -> DataFrame:
    """`apart` with the components that `links` join made one."""
    of = apart.select("id", "component").distinct()
    joined = links.join(of.toDF("a", "p"), "a").join(of.toDF("b", "q"), "b").select(F.col("p").alias("a"), F.col("q").alias("b"))
    roots = connected_components(joined).toDF("component", "root")
    return apart.join(roots, "component", "left").withColumn("component", F.coalesce("root", "component")).drop("root")


def similar_links(members: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) that join all similar texts which share a band key into the right components.

    `members` holds (id, key), one row per text and band; `fetch` turns a table of
    ids into (id, text), text being its UTF-8 bytes.
    """
    shared = members.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last")
    met = stored(members.join(shared.select("key", "hub"), "key"))
    texts = stored(fetch(met.select("id").distinct()))
    pairs = stored(met.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    links = stored(_confirm(pairs, texts, percent))

    placed = met.join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = stored(_still_apart(placed.select("id", "key", "component")))
    # Long signatures are stored once per text, not once per band, and join the rows only where they are compared.
    fine = texts.join(apart.select("id").distinct(), "id", "left_semi").mapInArrow(_fine_signatures, _FINE)
    fine = stored(fine.join(apart.groupBy("id").agg(F.collect_set("key").alias("keys")), "id"))
    before, left = math.inf, apart.count()
    while 0 < left <= before / 2:
        # Another member of each band each time; `left` falls from round to round and so changes the choice.
        choice = F.min_by(F.struct("id", "component"), F.xxhash64("id", "key", F.lit(left)))
        hubs = apart.groupBy("key").agg(choice.alias("hub")).select("key", "hub.*")
        near = _pairs(apart.join(fine, "id"), hubs.join(fine, "id"), F.col("x.component") != F.col("y.component"), percent).distinct()
        near = stored(near.join(pairs, ["a", "b"], "left_anti"))
        new = stored(_confirm(near, texts, percent))
        pairs, links = pairs.union(near), links.union(new)
        apart = stored(_still_apart(_merged(apart, new)))
        before, left = left, apart.count()

    first_shared = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    apart = apart.join(fine, "id")
    rest = _pairs(apart, apart, F.col("x.component") < F.col("y.component"), percent, first_shared)
    return links.union(_confirm(rest.join(pairs, ["a", "b"], "left_anti"), texts, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Two documents are linked when their sets of distinct five-word shingles share
    at least `percent` of their union; component_id is the smallest doc_id that
    can be reached over links, and kept marks the document that has it. A null or
    empty text has no shingles and is linked with nothing. A row without doc_id
    has no component and is kept. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketch = stored(
        docs.mapInArrow(
            partial(_sketches, bands=bands, rows=rows), _SKETCH
        )
    )
    linkable = sketch.where("doc_id is not null and n_shingles > 0")
    classes = linkable.groupBy("digest").agg(F.min("doc_id").alias("id"))
    copies = linkable.join(classes, "digest").where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))

    members = linkable.join(classes.select("digest", F.col("id").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    members = members.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))

    def fetch(ids: DataFrame) -> DataFrame:
        return docs.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi")

    links = similar_links(members, fetch, percent)
    groups = connected_components(links.union(copies))
    out = sketch.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(read_documents(spark, base_dir))
