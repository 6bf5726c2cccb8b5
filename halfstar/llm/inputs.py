"""Helpers for corpus tables (``<data_dir>/<name>.parquet``), their held-out folds and the default vocabulary."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.byte_pairs import Tokenizer
from halfstar.llm.rows import sample_labelled_rows
from halfstar.sources.filesystem import escape_glob

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
MAX_DOMAIN_EXAMPLES = 20_000

# Maps each label to (number of folds, index of the fold held out for evaluation).
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0), "lang": (4, 2)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out(label: str) -> Column:
    """Return a ``held_out`` column that is true if ``doc_id`` hashes to the evaluation fold, and false for null ids."""
    n_folds, fold = HELD_OUT_FOLDS[label]
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Load ``doc_id`` and the given column (as ``label``) from the ``labels`` table, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(label)).select(
        "doc_id", F.col(label).alias("label")
    )


def sample_domain_examples(
    docs: DataFrame, domain_col: str, max_examples: int = MAX_DOMAIN_EXAMPLES
) -> DataFrame:
    """Sample the ``text`` of up to ``max_examples`` documents with a non-null ``domain_col``, returned as ``label``."""
    labels = docs.select("doc_id", F.col(domain_col).alias("label"))
    return sample_labelled_rows(docs.select("doc_id", "text"), labels, max_examples)


def load_tokenizer(vocabulary_path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a BPE rank file, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    return Tokenizer.load(vocabulary_path or get_tokenizer_path(VOCABULARY_FILE))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
