"""Best-fit packing of tokenised documents into short sequences, in one pass.

Pieces are packed in the order in which they arrive. Each goes to the open
sequence that it fills best, which a bit set over the free spaces finds at once.
Only a fixed number of sequences is open at a time: when one more is needed, the
fullest is closed. Memory is therefore constant, however long a stream of pieces is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.frames import read_documents

CAPACITY = 1024
END_ID = 2
OPEN_SEQUENCES = 512
DOCUMENTS_PER_STREAM = 8192

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern and the special token that belong to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class OpenSequences:
    """Sequences with room left, by free space: bit n of `spaces` is set while one with n free places is open."""

    def __init__(self, capacity: int = CAPACITY, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.spaces = self.open = self.started = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, spaces: int) -> tuple[int, int]:
        """Remove a sequence with the least free space in `spaces`; gives the sequence and its space."""
        space = (spaces & -spaces).bit_length() - 1
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence, space

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece of `length`, which must be between 1 and the capacity."""
        fitting = self.spaces >> length << length
        if fitting:
            sequence, space = self._take(fitting)
        else:
            sequence, space = self.started, self.capacity
            self.started += 1
        if space > length:
            if self.open == self.limit:
                self._take(self.spaces)
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.capacity - space


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoding = _encoding(path)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), end_id).astype("<u4")
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            rows += [(doc_id, k, max(end - capacity, 0), ids[max(end - capacity, 0) : end].tobytes()) for k, end in enumerate(ends)]
        if rows:
            doc_ids, places, starts, ids = zip(*rows, strict=True)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(places, pa.int32()), pa.array(starts, pa.int64())]
            columns += [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's ids and an end id, cut only where they exceed `capacity`.

    All pieces of a cut document are full but the first, so that cutting leaves one
    loose piece. ids holds little-endian 32-bit numbers. A null or empty text gives
    the end id alone. Rows without doc_id and repeated rows are treated like any
    other. `docs` needs doc_id and text; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(
        partial(_pieces, path=ranks_path, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pack(batches: Iterator[pa.RecordBatch], capacity: int, limit: int) -> Iterator[pa.RecordBatch]:
    current, packer = None, OpenSequences(capacity, limit)
    for batch in batches:
        places = []
        for stream, length in zip(batch.column("stream").to_pylist(), batch.column("length").to_pylist(), strict=True):
            if stream != current:
                current, packer = stream, OpenSequences(capacity, limit)
            sequence, offset = packer.place(length)
            places.append(((stream << 32) + sequence, offset))
        ids, offsets = np.array(places, np.int64).reshape(-1, 2).T
        table = batch.drop_columns(["stream"])
        yield table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))


def pack_best_fit(pieces: DataFrame, n_documents: int, capacity: int = CAPACITY, limit: int = OPEN_SEQUENCES) -> DataFrame:
    """`pieces` (doc_id, piece, length and any more columns) with the sequence and the offset each one gets.

    Offsets leave no gap. Pieces are dealt at random to streams of about
    DOCUMENTS_PER_STREAM documents, and each stream is packed on its own in the
    order of doc_id and piece; the result does not depend on how Spark splits the input.
    """
    keys = ["doc_id", "piece", "length"]
    streams = F.lit(1 + n_documents // DOCUMENTS_PER_STREAM)
    dealt = pieces.withColumn("stream", F.pmod(F.xxhash64(*keys, F.lit("stream")), streams))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    ordered = dealt.repartition("stream").sortWithinPartitions("stream", *keys)
    return ordered.mapInArrow(partial(_pack, capacity=capacity, limit=limit), schema)


def best_packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every stored document lies in the packed sequences, with a checksum of its ids."""
    docs = read_documents(spark, base_dir)
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), docs.count())
