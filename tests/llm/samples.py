"""Small documents for the tests. All texts are made up here, by rule, from invented words."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, removed string"


def prose(seed: int, words: int, line: int = 12) -> str:
    """Invented sentences, one per line."""
    rnd = random.Random(seed)
    made = ["".join(rnd.choice("aeioubdlmnrst") for _ in range(rnd.randint(2, 8))) for _ in range(words)]
    return "\n".join(" ".join(made[k : k + line]) + "." for k in range(0, words, line))


def changed(text: str, every: int) -> str:
    """The text with every n-th word replaced."""
    words = text.split(" ")
    return " ".join("zz" + w if k % every == every - 1 else w for k, w in enumerate(words))


def odd_documents(spark):
    """Nulls, empty and blank texts, exact and near copies, a repeated row, one very long text, and clashing column names."""
    base = [prose(seed, 120) for seed in range(8)]
    texts = {k: text for k, text in enumerate(base)}
    texts |= {20: base[0], 21: changed(base[1], 40), 22: changed(base[1], 9), 23: "", 24: None, 25: " \n\t ", 26: "one two", 27: "one  two"}
    texts |= {28: prose(99, 30_000), 29: "éà ½ 😀\r\n###", 30: base[2] + "\n" + base[3]}
    rows = [(k, t, "xx", None if k % 5 else "s", len(t) if t else None, "c", "r") for k, t in texts.items()]
    rows += [rows[4], (None, base[5], None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
