"""How a chain of filters interacts: what each filter removes, in every order of the chain.

A document that fails some of five filters survives exactly those subsets of them
that hold none of its failures. The 32 answers form one 32-bit word per document.
Counting the set bits by position over all words, with carry-save adders, gives
the survivors of all 32 subsets at once, and every figure about every order
follows from these 32 numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import read_documents, stored
from skyledger.sources.tables import read_table

# Bit n of a failure mask stands for the n-th filter.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
COPY = 1 << FILTERS.index("E")

_SUBSETS = np.arange(32)
# For each failure mask, the word whose bit S is set when no filter of subset S fails.
SURVIVAL_WORDS = ((_SUBSETS[:, None] & _SUBSETS == 0) << _SUBSETS).sum(axis=1).astype(np.uint32)

_CAPITALS = bytes(range(65, 91))
_SYMBOL = re.compile(rb"[#$%&*|]")


def failures(text: str) -> int:
    """Which of the first four filters a text fails: few words, few distinct words, many capitals, any symbol."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITAL_PERCENT * len(text),
        _SYMBOL.search(raw) is not None,
    )
    return sum(fails << k for k, fails in enumerate(failed))


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() for x in batch.column("text")]
        failed = pa.array([failures(x) for x in texts], pa.int32())
        digests = pa.array([hashlib.sha256(x.encode()).digest() for x in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), failed, digests], ["doc_id", "part", "failed", "digest"])


def failure_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed): the failure mask of every document, `part` being its source.

    The last filter fails a text that also stands under a smaller doc_id. A null text
    counts as an empty one and a null source as an empty string. A row without doc_id
    is never a copy nor an original; a repeated row has its own doc_id only, so it
    does not fail for being repeated. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    marks = stored(texts.mapInArrow(_marks, "doc_id long, part string, failed int, digest binary"))
    # Joined by doc_id, so that the copies of one text spread over all tasks.
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    failed = F.col("failed") + F.when(copy, COPY).otherwise(0)
    return marks.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", failed.alias("failed"))


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit `words` have each bit set.

    Three words of one weight become a sum of that weight and a carry of twice the
    weight, until at most two words of each weight are left to be read bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> _SUBSETS & 1).sum(axis=0)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        words = SURVIVAL_WORDS[batch.column("failed").to_numpy()]
        labels = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("good", "toxic")]
        codes = parts.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if len(order) else []:
            counts = [count_bits(words[rows]), *(count_bits(words[rows[label[rows]]]) for label in labels)]
            part = pa.array([parts.dictionary[codes[rows[0]]].as_py()] * 32, pa.string())
            yield pa.RecordBatch.from_arrays([part, pa.array(_SUBSETS, pa.int32()), *map(pa.array, counts)], ["part", "subset", "documents", "good", "toxic"])


def subset_survivors(masks: DataFrame) -> DataFrame:
    """(part, subset, documents, good, toxic): how many documents pass all filters of each subset.

    `masks` needs part, failed, good and toxic. Every task counts its own rows first,
    so a part of any size costs 32 small rows a batch.
    """
    counted = masks.select("part", "failed", "good", "toxic").mapInArrow(
        _survivors, "part string, subset int, documents long, good long, toxic long"
    )
    sums = [F.sum(name).alias(name) for name in ("documents", "good", "toxic")]
    return counted.groupBy("part", "subset").agg(*sums)


_ORDERS = np.array(list(permutations(range(len(FILTERS)))))
_AFTER = np.cumsum(1 << _ORDERS, axis=1)
_BEFORE = _AFTER - (1 << _ORDERS)
_NAMES = ["".join(FILTERS[k] for k in order) for order in _ORDERS for _ in order]


def _chains(table: pa.Table) -> pa.Table:
    """All steps of all orders, from the 32 subset counts of one part."""
    table = table.sort_by("subset")
    passed, good, toxic = (table.column(name).to_numpy() for name in ("documents", "good", "toxic"))
    removed = passed[_BEFORE] - passed[_AFTER]
    fails = passed[0] - passed[1 << _ORDERS]
    alone = passed[31 - (1 << _ORDERS)] - passed[31]
    shapley = np.array([removed[_ORDERS == k].sum() for k in range(len(FILTERS))])[_ORDERS]
    lost = [label[_BEFORE] - label[_AFTER] for label in (good, toxic)]
    part, step = [table.column("part")[0].as_py()] * len(_NAMES), np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(_ORDERS))
    figures = [x.ravel() for x in (passed[_AFTER], removed, fails - removed, alone, *lost, shapley)]
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return pa.table([pa.array(part, pa.string()), pa.array(_NAMES), pa.array(step), *map(pa.array, figures)], names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what the step keeps, removes and loses.

    redundant counts documents that fail the step's filter but were removed earlier,
    unique_fails those that fail it alone, good_lost and toxic_lost the removed ones
    with that label, and shapley the documents its filter removes, summed over all
    orders. A doc_id with several label rows has a label if any row gives it. A
    part without removals has rows of zeros; an empty table gives no rows.
    """
    flags = [F.coalesce(F.bool_or(F.col(of) == 1), F.lit(False)).alias(name) for name, of in (("good", "quality"), ("toxic", "toxic"))]
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*flags)
    masks = failure_masks(docs).join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{name} long" for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )
    return subset_survivors(masks).groupBy("part").applyInArrow(_chains, schema)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all stored documents, by source, with the stored labels."""
    return audit_filters(read_documents(spark, base_dir), read_table(spark, base_dir, "labels"))
