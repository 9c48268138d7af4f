"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents
again; the last one returns packed pieces with their token ids. Between stages the
documents are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import read_documents, words_of
from skyledger.llm.language import UNKNOWN, held_out, language_of, train_language_model
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.packing import TOKENIZER_FILE, pack_pieces, token_pieces
from skyledger.llm.quality_classifier import is_good, quality_of, train_quality_model
from skyledger.llm.repeated_paragraphs import MIN_WORDS, remove_repeated_paragraphs
from skyledger.session import run_folder
from skyledger.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `rejected`; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows. Null texts, texts without letters and unclear ones go."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select(*docs.columns, language_of(F.col("text"), model).alias("_language"))
    clear = (F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.score") >= MIN_LANGUAGE_SCORE)
    return found.where(clear).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the stored labels, does not reject. Empty texts are rejected."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.select(*docs.columns, quality_of(model).alias("_quality")).where(is_good(F.col("_quality.score"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, once if its row is repeated."""
    rest = _without(docs, near_duplicate_groups(docs).where("not kept"))
    return rest.dropDuplicates(["doc_id", "text"])


def drop_repeated_paragraphs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text that stands elsewhere too; n_chars follows the text.

    A document goes if it lost text and has fewer words left than a passage has.
    """
    cleaned = remove_repeated_paragraphs(docs).where((F.size("removed") == 0) | (F.size(words_of(F.col("text"))) >= MIN_WORDS))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids, sequence and offset."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pack_pieces(pieces, docs.count())


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_paragraphs", drop_repeated_paragraphs),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; what each one keeps is written to the shared work folder."""
    folder = run_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
