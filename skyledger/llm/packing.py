"""Packing tokenised documents into fixed-length training sequences.

Documents are cut only where they exceed a sequence. The pieces are dealt at
random to groups of bounded size, and each group is packed on its own: longest
piece first, into the first sequence with room, which a tournament tree over the
free capacities finds in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from skyledger.llm.frames import in_parts, kept_by_worker, read_documents

CAPACITY = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_PER_GROUP = 4096
CACHED_WORDS = 1_000_000


def _tokenizer(path: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """The tokenizer and the ids of words seen so far."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path), {}


def _stem(word: bytes) -> bytes:
    """The word without a full stop or comma after a plain letter, where the vocabulary always cuts."""
    return word[:-1] if word[-1:] in b".," and word[-2:-1].isalpha() else word


def encode(text: bytes, path: str) -> bytes:
    """The ids of a text as little-endian 32-bit numbers.

    The vocabulary drops white space and case and never joins across white space,
    so words are encoded one by one and repeated words come from the cache.
    """
    tokenizer, known = kept_by_worker(_tokenizer, path)
    words = text.split() if b"<|" in text else text.lower().split()
    missing = {word for word in words if word not in known}
    if missing:
        if len(known) > CACHED_WORDS:
            known.clear()
            missing = set(words)
        new = [word for word in {b".", b",", *map(_stem, missing)} if word not in known]
        found = tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
        known.update((word, np.array(x.ids, "<u4").tobytes()) for word, x in zip(new, found, strict=True))
        known.update((word, known[word[:-1]] + known[word[-1:]]) for word in missing if word not in known)
    return b"".join(map(known.__getitem__, words))


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    for batch in in_parts(batches):
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py(), path) + end
            total = len(ids) // 4
            rows += [(doc_id, at, total, ids[4 * at : 4 * (at + capacity)]) for at in range(0, total, capacity)]
        if rows:
            doc_ids, starts, totals, ids = zip(*rows, strict=True)
            lengths = pa.array([len(x) // 4 for x in ids], pa.int64())
            columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), lengths, pa.array(totals, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): every document's ids and an end id, cut at multiples of `capacity`.

    ids holds little-endian 32-bit numbers. A null or empty text gives the end id
    alone. `docs` needs doc_id and text; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(
        partial(_pieces, path=tokenizer_path, capacity=capacity, end_id=end_id),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset of each piece; `lengths` must descend and fit the capacity."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)
    places, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            node += free[node] < length
        places.append(node - leaves)
        offsets.append(capacity - free[node])
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return places, offsets


def pack_pieces(pieces: DataFrame, n_documents: int, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` (doc_id, start, length and any more columns) with the sequence and the offset each one gets.

    Offsets leave no gap. Rows without doc_id and repeated rows are packed like any
    other. `n_documents` sets the number of groups, so that a group stays small
    however many documents there are.
    """
    groups = 1 + n_documents // PIECES_PER_GROUP
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", F.lit("pack")), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.drop_columns("group").sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        places, offsets = first_fit_decreasing(table.column("length").to_pylist(), capacity)
        ids = np.array(places, np.int64) + (key[0].as_py() << 32)
        return table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets, pa.int64()))

    return dealt.groupBy("group").applyInArrow(pack_group, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every stored document lies in the packed sequences, with a checksum of its ids."""
    docs = read_documents(spark, base_dir)
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(pieces, docs.count())
