"""A quality classifier trained by two views that teach each other.

One view sees the text, the other only what is known about it: source, language
and length. Both start from the labelled documents. In each round a view labels
the unlabelled documents it is sure of, and the other view learns from them. Held
back labels then calibrate both views and weigh them into one score.

Only the labelled documents are a sample of bounded size. All others take part in
every round: each task fits the views on blocks of its own documents, and the means
of these fits are the views of the next round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import read_documents
from skyledger.sources.tables import read_table

# Bound of the labelled training data, whatever the size of the input.
LABELLED_DOCUMENTS = 8_000
# A task fits the views anew for so many documents that it labelled.
BLOCK_DOCUMENTS = 8_000
BLOCK_STEPS = 3
# Rows that are turned into 64-bit numbers at a time.
FIT_ROWS = 1_000
ROUNDS = 3
SURE = 0.95
THRESHOLD = 0.5

# Classes of bytes: other controls, space, line end, digit, lower case, upper case, non-ASCII, and single marks.
_MARKS = b".,!?:;'\"-|"
_CLASSES = 7 + len(_MARKS) + 1
_CLASS = np.full(256, _CLASSES - 1, dtype=np.int64)
_CLASS[:32], _CLASS[32], _CLASS[10], _CLASS[128:] = 0, 1, 2, 6
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = 3, 4, 5
_CLASS[list(_MARKS)] = np.arange(7, 7 + len(_MARKS))
WORD_SLOTS = 128
TEXT_FEATURES = _CLASSES * _CLASSES + WORD_SLOTS + 3
SOURCE_SLOTS = 32
LANG_SLOTS = 16
METADATA_FEATURES = SOURCE_SLOTS + LANG_SLOTS + 2
# What the views read, in this order.
INPUTS = {"text": "binary", "source": "string", "lang": "string", "n_chars": "long"}


def text_features(text: bytes) -> np.ndarray:
    """Shares of neighbouring byte classes, hashed words, distinct words and distinct lines, and the log length."""
    out = np.zeros(TEXT_FEATURES, dtype=np.float32)
    if text:
        classes = _CLASS[np.frombuffer(text, dtype=np.uint8)]
        pairs = np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=_CLASSES * _CLASSES)
        out[: len(pairs)] = np.sqrt(pairs / max(len(text) - 1, 1))
        words, lines = text.split(), text.split(b"\n")
        slots = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_SLOTS
        out[len(pairs) : -3] = np.sqrt(np.bincount(slots, minlength=WORD_SLOTS) / max(len(words), 1))
        out[-3:] = len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines), np.log1p(len(text)) / 10
    return out


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Hashed source and language, and the log length with its square."""
    out = np.zeros(METADATA_FEATURES, dtype=np.float32)
    out[zlib.crc32((source or "").encode()) % SOURCE_SLOTS] = 1
    out[SOURCE_SLOTS + zlib.crc32((lang or "").encode()) % LANG_SLOTS] = 1
    length = np.log1p(max(n_chars or 0, 0)) / 10
    out[-2:] = length, length * length
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, start: np.ndarray | None = None, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by at most `steps` Newton steps from `start`.

    Each step sums over parts of the rows, so that beside `x` little memory is needed.
    """
    w = np.zeros(x.shape[1] + 1) if start is None else start.copy()
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        slope, curve = ridge * w, np.diag(ridge)
        for k in range(0, len(x), FIT_ROWS):
            part = np.ones((len(x[k : k + FIT_ROWS]), len(w)))
            part[:, :-1] = x[k : k + FIT_ROWS]
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope += part.T @ (p - y[k : k + FIT_ROWS])
            curve += (part.T * (p * (1 - p) + 1e-9)) @ part
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def logit(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-z))


@dataclass
class QualityModel:
    """Weights of both views, their calibration, and the weights that join them."""

    views: list[np.ndarray]
    scales: list[np.ndarray]
    joint: np.ndarray

    def calibrated(self, view: int, x: np.ndarray) -> np.ndarray:
        return logit(self.scales[view], logit(self.views[view], x)[:, None])

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Text view, metadata view and joint score, each between 0 and 1."""
        both = np.stack([self.calibrated(0, text), self.calibrated(1, metadata)], axis=1)
        return np.column_stack([sigmoid(both), sigmoid(logit(self.joint, both))])


def join_views(views: list[np.ndarray], labelled: list[np.ndarray], y: np.ndarray) -> QualityModel:
    """Both views, calibrated and weighed by labelled documents."""
    scales = [fit_logistic(logit(w, x)[:, None], y, 0.01) for w, x in zip(views, labelled, strict=True)]
    model = QualityModel(views, scales, np.zeros(3))
    both = np.stack([model.calibrated(v, x) for v, x in enumerate(labelled)], axis=1)
    model.joint = fit_logistic(both, y, 0.01)
    return model


def _views(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Feature tables of documents, given as the columns text, source, lang and n_chars."""
    text = np.array([text_features(x.as_py() or b"") for x in columns[0]]).reshape(-1, TEXT_FEATURES)
    known = zip(*(column.to_pylist() for column in columns[1:]), strict=True)
    return [text, np.array([metadata_features(*x) for x in known]).reshape(-1, METADATA_FEATURES)]


def feature_table(rows: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of one table, without making each value a Python number."""
    return pc.list_flatten(rows).to_numpy().reshape(len(rows), -1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, metadata = _views(batch.columns[1:5])
        columns = [batch.column(0), pa.array(list(text), pa.list_(pa.float32())), pa.array(list(metadata), pa.list_(pa.float32())), batch.column(5)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "metadata", "quality"])


def _retaught(batches: Iterator[pa.RecordBatch], views: list[np.ndarray], labelled: list[np.ndarray], y: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each view fitted on the labelled documents and a block of those that the other view is sure of.

    To be sure of the more frequent label takes as much evidence beyond its frequency,
    so a view that knows nothing does not teach that label to all documents.
    """
    waiting: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    usual, edge = np.log(y.mean() / (1 - y.mean())), np.log(SURE / (1 - SURE))

    def fits(least: int) -> Iterator[pa.RecordBatch]:
        for view, blocks in enumerate(waiting):
            count = sum(len(labels) for _, labels in blocks)
            if count >= least:
                x = np.vstack([labelled[view], *(features for features, _ in blocks)])
                w = fit_logistic(x, np.concatenate([y, *(labels for _, labels in blocks)]), start=views[view], steps=BLOCK_STEPS)
                blocks.clear()
                columns = [pa.array([view], pa.int32()), pa.array([count], pa.int64()), pa.array([w], pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["view", "documents", "weights"])

    for batch in batches:
        found = _views(batch.columns[1:5])
        for view, x in enumerate(found):
            odds = logit(views[view], x)
            sure = (odds >= edge + max(usual, 0)) | (odds <= min(usual, 0) - edge)
            waiting[1 - view].append((found[1 - view][sure], (odds[sure] > 0).astype(np.float64)))
        yield from fits(BLOCK_DOCUMENTS)
    yield from fits(1)


def exchange_labels(rows: DataFrame, views: list[np.ndarray], labelled: list[np.ndarray], y: np.ndarray) -> list[np.ndarray]:
    """The views after one round in which each labels all of `rows` that it is sure of for the other.

    Fits of single blocks are averaged, weighted by their documents, so what reaches
    the driver is one set of weights. A view that is taught nothing stays as it is.
    """
    fits = rows.mapInArrow(partial(_retaught, views=views, labelled=labelled, y=y), "view int, documents long, weights array<double>")
    parts = fits.select("view", "documents", F.posexplode("weights").alias("slot", "weight"))
    mean = F.sum(F.col("weight") * F.col("documents")) / F.sum("documents")
    taught = [w.copy() for w in views]
    for view, slot, weight in parts.groupBy("view", "slot").agg(mean).collect():
        taught[view][slot] = weight
    return taught


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(name).cast(kind).alias(name) for name, kind in INPUTS.items()])


def _drawn(name: str, wanted: int, total: int) -> Column:
    """About `wanted` of `total` documents, picked by a hash of their id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(1_000_000)) < wanted * 1_000_000 / max(total, 1)


def train_quality_model(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """A model from `docs` and `labels` (doc_id, quality 0 or 1), or None without labels of both kinds.

    About 8,000 labelled documents are used, and every other document with a text.
    Every fourth labelled one is held back for calibration. Where a document is
    labelled more than once, its lowest label counts; repeated rows count each time.
    """
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    labels = labels.where(_drawn("labelled", LABELLED_DOCUMENTS, labels.count()))
    rows = _inputs(docs).where("text is not null").join(F.broadcast(labels), "doc_id", "left")
    known = rows.where("quality is not null")
    found = known.mapInArrow(_features, "doc_id long, text array<float>, metadata array<float>, quality double").toArrow().sort_by("doc_id")
    y = found.column("quality").to_numpy()
    if len(set(y)) < 2:
        return None
    labelled = [feature_table(found.column(name)) for name in ("text", "metadata")]
    held = np.arange(len(y)) % 4 == 3
    if len(set(y[~held])) < 2 or len(set(y[held])) < 2:
        teaching = held = np.ones(len(y), dtype=bool)
    else:
        teaching = ~held
    taught = [x[teaching] for x in labelled]
    views = [fit_logistic(x, y[teaching]) for x in taught]
    for _ in range(rounds):
        views = exchange_labels(rows.where("quality is null"), views, taught, y[teaching])
    return join_views(views, [x[held] for x in labelled], y[held])


def quality_of(model: QualityModel | None) -> Column:
    """A struct of text_score, metadata_score and score from the columns text, source, lang and n_chars.

    A null text counts as empty, and an empty text is scored 0. Without a model all scores are null.
    """
    names = ["text_score", "metadata_score", "score"]
    if model is None:
        return F.struct(*[F.lit(None).cast("double").alias(name) for name in names])

    def scores(parts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in parts:
            found = model.scores(*_views(columns))
            found[[not text.as_py() for text in columns[0]]] = 0
            yield pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in found.T], names)

    inputs = [F.col(name).cast(kind) for name, kind in INPUTS.items()]
    return F.arrow_udf(scores, "text_score double, metadata_score double, score double")(*inputs)


def is_good(score: Column, threshold: float = THRESHOLD) -> Column:
    """Whether a document with this score is kept; without a score nothing is known against it."""
    return F.coalesce(score >= threshold, F.lit(True))


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, text_score, metadata_score, score, kept) for every row of `docs` (the columns of documents)."""
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), quality_of(model).alias("found")).select("doc_id", "found.*")
    return scored.withColumn("kept", is_good(F.col("score"), threshold))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all stored documents by a model trained on the stored labels."""
    docs = read_documents(spark, base_dir)
    return score_quality(docs, train_quality_model(docs, read_table(spark, base_dir, "labels")))
