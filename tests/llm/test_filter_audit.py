"""The filter audit against a plain run of every order of the filters."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import filter_audit
from tests.llm.samples import no_documents, odd_documents, prose


def failed(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copy,
    }
    return {name for name, fails in tests.items() if fails}


def brute_audit(docs, labels):
    texts = [(r.doc_id, r.source or "", r.text or "") for r in docs]
    good = {r.doc_id for r in labels if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels if r.toxic == 1 and r.doc_id is not None}
    rows = [(i, part, failed(t, i is not None and any(j is not None and j < i and u == t for j, _, u in texts))) for i, part, t in texts]
    found, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {part for _, part, _ in rows}:
            left, gone = [(i, f) for i, p, f in rows if p == part], []
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                alone = sum(f == {name} for i, f in [*left, *removed, *gone])
                counts = (len(left), len(removed), sum(name in f for _, f in gone), alone)
                found[part, order, step] = (*counts, *(sum(i in ids for i, _ in removed) for ids in (good, toxic)))
                shapley[part, name] += len(removed)
                gone += removed
    return {(part, order, step): (*x, shapley[part, order[step - 1]]) for (part, order, step), x in found.items()}


def test_audit_equals_a_run_of_every_order(spark):
    # Shouting, symbols and repeated words are made up for the test.
    texts = ["LOUD " * 60, prose(1, 60) + " #1", "a b " * 40, "few words", prose(2, 80).upper(), "few words", "# " * 70]
    more = [(200 + k, text, None, "s", None, None, None) for k, text in enumerate(texts)]
    docs = odd_documents(spark).union(spark.createDataFrame(more, odd_documents(spark).schema)).cache()
    labels = spark.createDataFrame([(0, 1, 0), (20, 1, 1), (200, 0, 1), (201, 1, None), (201, None, 1), (None, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(docs, labels).collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(rows) == len(found) == 600 * 2
    assert found == brute_audit(docs.collect(), labels.collect())
    assert filter_audit.audit_filters(no_documents(spark), labels).count() == 0


@given(st.lists(st.integers(0, 2**32 - 1), max_size=70))
def test_carry_save_counts_equal_plain_counts(words):
    counts = filter_audit.count_bits(np.array(words, np.uint32))
    assert counts.tolist() == [sum(word >> bit & 1 for word in words) for bit in range(32)]
