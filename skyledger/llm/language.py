"""Language identification: whole words first, then shorter and shorter character runs.

A known word is scored by its log frequency in each language. A word that was not
seen in training is scored by the longest character runs of it that were.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import free_kept, read_documents

UNKNOWN = "und"
# Bounds of the training data and of the model, whatever the size of the input.
TRAINING_DOCUMENTS_PER_LANGUAGE = 5_000
WORDS_PER_LANGUAGE = 20_000
LONGEST_RUN = 4
CACHED_WORDS = 500_000
_LETTERS = re.compile(r"[^\W\d_]+")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: one in five, and those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


class LanguageModel:
    """Log frequencies of words and of character runs per language, as tables with one row for each word or run.

    An array for each of them would take more memory, where the model is made and in every task that uses it.
    """

    def __init__(self, languages: list[str], counts: dict[str, np.ndarray]):
        self.languages = languages
        self.known = {word: k for k, word in enumerate(counts)}
        table = np.array(list(counts.values()), dtype=np.float64).reshape(len(counts), len(languages))
        self.words = self._log_frequencies(table, table.sum(axis=0))
        self.known_runs: dict[str, int] = {}
        for word in counts:
            for run in self._runs(word):
                self.known_runs.setdefault(run, len(self.known_runs))
        uses = np.zeros((len(self.known_runs), len(languages)))
        for word, row in zip(counts, table, strict=True):
            np.add.at(uses, [self.known_runs[run] for run in self._runs(word)], row)
        lengths = np.fromiter(map(len, self.known_runs), np.int64, len(self.known_runs))
        totals = np.zeros((LONGEST_RUN + 1, len(languages)))
        np.add.at(totals, lengths, uses)
        self.runs = self._log_frequencies(uses, totals[lengths])

    @staticmethod
    def _log_frequencies(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.5) / (totals + 1.0)).astype(np.float32)

    @staticmethod
    def _runs(word: str, lengths: range = range(1, LONGEST_RUN + 1)) -> Iterator[str]:
        framed = f" {word} "
        for n in lengths:
            for k in range(len(framed) - n + 1):
                yield framed[k : k + n]

    def back_off(self, word: str) -> np.ndarray:
        """Mean score of the word's longest known runs; zero for a word with nothing known."""
        for n in range(LONGEST_RUN, 0, -1):
            found = [self.known_runs[run] for run in self._runs(word, range(n, n + 1)) if run in self.known_runs and run != " "]
            if found:
                return np.mean(self.runs[found], axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)


class Predictor:
    """Applies a model to texts; rows for unseen words are kept for the next texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((len(model.known) + CACHED_WORDS, len(model.languages)), dtype=np.float32)
        self.table[: len(model.known)] = model.words
        self.rows = dict(model.known)

    def row(self, word: str) -> int:
        k = len(self.rows)
        if k == len(self.table):
            self.rows = dict(self.model.known)
            k = len(self.rows)
        self.table[k] = self.model.back_off(word)
        self.rows[word] = k
        return k

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and a confidence between 0 and 1.

        The evidence of n words is divided by the square root of n, because words of a
        text are not independent.
        """
        if not text or not self.model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        words = _LETTERS.findall(text.lower())
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), CACHED_WORDS // 2):
            part = words[start : start + CACHED_WORDS // 2]
            if len(self.rows) + len(part) > len(self.table):
                self.rows = dict(self.model.known)
            get, row = self.rows.get, self.row
            at = [k if (k := get(word)) is not None else row(word) for word in part]
            total += self.table[at].sum(axis=0, dtype=np.float64)
        evidence = total / math.sqrt(max(len(words), 1))
        best = int(np.argmax(evidence))
        return self.model.languages[best], float(1 / np.exp(evidence - evidence[best]).sum())


def train_language_model(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """A model from rows with doc_id, text and lang; rows without a language or text teach nothing.

    About `per_language` documents of each language are used, picked by a hash of
    their id, and the 20,000 most frequent words of each language are kept; of equally
    frequent ones the first in code point order. Repeated rows count each time.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {})
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(per_language / n)) for lang, n in sizes.items()])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < share * 1_000_000)
    letters = F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")
    words = sample.select("lang", F.explode(F.split(F.trim(letters), " ")).alias("word")).where("word <> ''")
    per_word = words.groupBy("word").agg(*[F.count_if(F.col("lang") == lang).alias(str(k)) for k, lang in enumerate(languages)])
    names = [str(k) for k in range(len(languages))]
    used = per_word.select("word", *names, F.posexplode(F.array(*names)).alias("language", "uses")).where("uses > 0")
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("uses"), "word"))
    top = used.withColumn("rank", rank).where(F.col("rank") <= WORDS_PER_LANGUAGE).select("word", *names).distinct().orderBy("word").toArrow()
    counts = np.column_stack([top.column(name).to_numpy() for name in names])
    return LanguageModel(languages, dict(zip(top.column("word").to_pylist(), counts, strict=True)))


def _predictions(parts: Iterator[pa.Array], model: LanguageModel) -> Iterator[pa.Array]:
    free_kept()
    predictor = Predictor(model)
    for texts in parts:
        found = [predictor.predict(x.as_py()) for x in texts]
        columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
        yield pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score; `und` with score 0 for null texts and texts without a letter.

    Of equally likely languages the first by name is taken.
    """

    def predictions(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _predictions(parts, model)

    return F.arrow_udf(predictions, "lang_pred string, score double")(text.cast("string"))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, see `language_of`; other columns are ignored."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), language_of(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every stored document; one in five took no part in training."""
    docs = read_documents(spark, base_dir)
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
