"""Pipeline from raw documents to training tokens: toxicity filtering, two deduplication passes, mixing and encoding.

Every stage takes the Spark session, the previous stage's output and the corpus table directory. All stages except the
last preserve their input columns. Extra columns pass through regardless of their names. No stage truncates long
texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.byte_pairs import encode
from halfstar.llm.inputs import (
    sample_domain_examples,
    load_tokenizer,
    read_corpus_table,
    load_training_labels,
)
from halfstar.llm.jaccard import drop_near_duplicates
from halfstar.llm.mixing import DomainClassifier, fit_mixture
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.rows import materialize_and_cleanup
from halfstar.llm.toxicity import fit_toxicity_model, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null and empty texts are kept, long texts are scored in full, and empty input produces empty output.
    """
    model = fit_toxicity_model(docs, load_training_labels(spark, sf_dir, "toxic"))
    scored = score_toxicity(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(scored.filter("predicted = 0"), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group and one row per id.

    Texts with no words are kept, long texts are compared in full, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages from ``text`` at character boundaries and recompute ``n_chars``.

    Documents that become empty are dropped. Documents with no repeats, including null and empty ones, are unchanged.
    Long texts are searched in full, and empty input produces empty output.
    """
    deduped = remove_repeats(_pack_extra_columns(docs), whole_characters=True).filter(
        "size(spans) = 0 OR length(kept) > 0"
    )
    has_repeats = F.size("spans") > 0
    deduped_text = F.col("kept").cast("string")
    updates = {"text": F.when(has_repeats, deduped_text).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        n_chars = F.when(has_repeats, F.length(deduped_text)).otherwise(
            F.col("others.n_chars")
        )
        updates["others"] = F.col("others").withField("n_chars", n_chars)
    return _unpack_extra_columns(deduped.withColumns(updates), docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each language's token count is proportional to the square root of its original share.

    The corpus size is preserved. Language is inferred from the text, so a document needs no ``lang`` value. All words
    of a long text are counted, null and empty texts are sampled at the average rate, and empty input produces empty
    output.
    """
    return fit_mixture(
        docs, DomainClassifier.fit(sample_domain_examples(docs, "lang"))
    ).resample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``.

    An existing column with either name is kept and prefixed with ``input_`` until its name is unique. Null and empty
    texts have no tokens, long texts are encoded in full, and empty input produces empty output.
    """
    for name in ("token_ids", "n_tokens"):
        unique_name = name
        existing_names = {column.lower() for column in docs.columns}
        while unique_name in existing_names:
            unique_name = f"input_{unique_name}"
        docs = docs.withColumnRenamed(name, unique_name)
    return (
        encode(docs, load_tokenizer())
        .withColumn("n_tokens", F.size("token_ids").cast("bigint"))
        .drop("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_domains),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir), name)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting non-text columns in ``others`` to avoid collisions with operator outputs."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_extra_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    columns = {name: F.col("others")[name].alias(name) for name in docs.columns} | {
        "text": F.col("text")
    }
    return rows.select(*columns.values())
