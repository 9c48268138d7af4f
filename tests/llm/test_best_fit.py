"""Best-fit packing against a plain search, and every id in exactly one place."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import best_fit
from tests.llm.samples import no_documents, odd_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, best_fit.RANKS_FILE)


@cache
def other_library():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_pieces_go_to_the_fullest_sequence_with_room(lengths, limit):
    packer = best_fit.OpenSequences(12, limit)
    free: dict[int, int] = {}
    for length in lengths:
        sequence, offset = packer.place(length)
        fitting = [space for space in free.values() if space >= length]
        if fitting:
            assert free[sequence] == min(fitting)
        else:
            assert sequence not in free
        space = free.pop(sequence, 12)
        assert offset == 12 - space
        if space > length:
            if len(free) == limit:
                # Equally full sequences are interchangeable; drop the one that the packer closed.
                still_open = {s for found in packer.by_space for s in found}
                (closed,) = set(free) - still_open
                assert free[closed] == min(free.values())
                del free[closed]
            free[sequence] = space - length
        assert len(free) <= limit


def test_every_id_lies_in_one_place(spark):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    rows = best_fit.pack_best_fit(best_fit.token_pieces(docs, RANKS), docs.count()).collect()
    tokenizer = other_library()
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, best_fit.END_ID]
        mine = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // best_fit.CAPACITY)))
        assert all(r.length == best_fit.CAPACITY for r in mine[1:])
        assert [r.start for r in mine] == [sum(x.length for x in mine[:k]) for k in range(len(mine))]
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == ids
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= best_fit.CAPACITY


def test_odd_rows_and_empty_tables_are_packed(spark):
    docs = odd_documents(spark)
    pieces = best_fit.pack_best_fit(best_fit.token_pieces(docs, RANKS), docs.count())
    assert pieces.where("piece = 0").count() == docs.count()
    assert best_fit.pack_best_fit(best_fit.token_pieces(no_documents(spark), RANKS), 0).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40) | st.text("ab 's\n\t.1<|endoftext|>", max_size=60))
def test_ids_equal_those_of_the_other_library(text):
    tokenizer = other_library()
    ids = best_fit._encoding(RANKS).encode_to_numpy(text, allowed_special="all").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_little_space_is_left_over():
    lengths = np.random.default_rng(1).integers(1, best_fit.CAPACITY, 8000).tolist()
    packer = best_fit.OpenSequences()
    for length in lengths:
        packer.place(length)
    assert packer.started * best_fit.CAPACITY < 1.03 * sum(lengths)
