"""SentencePiece encoding and decoding from a byte-pair piece model.

An Aho-Corasick automaton over all pieces reports every piece that ends at each
position. One pass keeps, for each position, the best-scored way to reach it and
its last piece. In a byte-pair model a step from one piece to the next is only
allowed when merging their joined text gives back these two pieces; with that
rule the best path is the very encoding that the merges would give.
"""

from __future__ import annotations

import math
import os
import re
import string
from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, partial
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm.frames import in_parts, read_documents

MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 600_000
CACHED_MARKS = 10_000
CACHED_JOINS = 1_000_000
SPACE = "▁"
# Up to a space or line end: the longest stretch that pieces never cross. Spaces belong to what follows them on the line.
_UNITS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
# Where words are told apart: at the first of several spaces, since the others belong to the next word.
_FIRST_SPACE = re.compile("(?<=[^ ]) ")


class _Words(dict[str, bytes]):
    """The ids of words with the space before them, each encoded when it is first looked up.

    Once half of the room is taken, words that are not looked up again until the
    other half is taken too are forgotten. A word with marks at its end is put together
    from the word and the marks, if no piece can hold both, so only the word is kept.
    """

    def __init__(self, encode: Callable[[str], bytes], pairs: set[str]):
        self.encode = encode
        self.marks = lru_cache(CACHED_MARKS)(encode)
        self.pairs = pairs
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(string.punctuation)
        at = len(bare)
        if 0 < at < len(word) and bare[-1] not in " \n" and word[at - 1 : at + 1] not in self.pairs:
            return self[bare] + self.marks(word[at:])
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            # A line end has a space before it that is not in the text.
            text = f" {word}".replace(" \n", "\n").replace(" ", SPACE)
            ids = b"".join(map(self.encode, _UNITS.findall(text)))
        self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = {k for k in range(size) if model.is_control(k) or model.is_unknown(k) or model.is_byte(k)}
        self.pieces = [model.id_to_piece(k) for k in range(size)]
        self.ids = {piece: k for k, piece in enumerate(self.pieces) if k not in special}
        self.scores = [model.get_score(k) for k in range(size)]
        byte_ids = {k: int(self.pieces[k][1:-1], 16) for k in special if model.is_byte(k)}
        self.bytes = {value: k for k, value in byte_ids.items()}
        output = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for k in special:
            output[k] = bytes([byte_ids[k]]) if k in byte_ids else b""
        self.output = pa.array(output, pa.large_binary())
        self.ranks = {piece: -self.scores[k] for piece, k in self.ids.items()}
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        self.lengths = [len(piece) for piece in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            self.automaton.add_word(piece, (len(piece), self.scores[k], k))
        self.automaton.make_automaton()
        self.joins: dict[int, bool] = {}
        self.words = _Words(self._encode_unit, {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)})

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merges, the best-scored neighbours first."""
        parts = list(text)
        ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < math.inf:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], math.inf)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], math.inf)
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        if len(self.joins) >= CACHED_JOINS:
            self.joins.clear()
        a, b = self.pieces[left], self.pieces[right]
        allowed = self.joins[left << 32 | right] = self._merge(a + b) == [a, b]
        return allowed

    def _best_path(self, text: str) -> bytes:
        """Ids of a text whose characters are all pieces."""
        score: list[float] = [-math.inf] * len(text) + [0.0]
        last = [-1] * len(text) + [None]
        joins = self.joins
        # Index -1, the extra last place, stands for the start of the text.
        for end, (length, gain, k) in self.automaton.iter(text):
            start = end - length
            total = score[start] + gain
            if total > score[end]:
                before = last[start]
                if before is not None:
                    allowed = joins.get(before << 32 | k)
                    if not (self._may_follow(before, k) if allowed is None else allowed):
                        continue
                score[end], last[end] = total, k
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= self.lengths[last[at]]
        return array("i", ids[::-1]).tobytes()

    def _encode_unit(self, unit: str) -> bytes:
        """Ids of a stretch of text; characters that no piece holds become their bytes."""
        if self.letters.issuperset(unit):
            return self._best_path(unit)
        found = []
        for known, letters in groupby(unit, self.letters.__contains__):
            part = "".join(letters)
            found.append(self._best_path(part) if known else array("i", [self.bytes[x] for x in part.encode()]).tobytes())
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. An empty text has none."""
        if not text:
            return np.empty(0, np.int32)
        text = text.replace(SPACE, " ").replace("\n", " \n")
        words = _FIRST_SPACE.split(text) if text[0] == " " or "  " in text else text.split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        pieces = pa.LargeListArray.from_arrays([0, len(ids)], self.output.take(pa.array(ids, pa.int32())))
        return pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))[0].as_py().decode("utf-8", "replace").removeprefix(" ")


# A worker process keeps the automaton and the words seen so far between tasks.
_codec = cache(PieceCodec)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    codec = _codec(path)
    for batch in in_parts(batches):
        ids = [None if text is None else codec.encode(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    codec = _codec(path)
    for batch in in_parts(batches):
        # One row at a time: ids as Python numbers take many times the room they have in the batch.
        texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids) for every row of `docs` (doc_id, text); null for a null text, empty for an empty one."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_encoded, path=model_path), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, text) for every row of `encoded` (doc_id, ids).

    The text equals the encoded one, except that the character U+2581, which stands
    for a space inside the model, comes back as a space.
    """
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decoded, path=model_path), "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, n_ids, ids, text_crc32) of all stored documents; the checksum is that of the text decoded from the ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    rows = decode_documents(encode_documents(read_documents(spark, base_dir), path), path)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
