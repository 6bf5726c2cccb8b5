"""Jobs that apply each corpus operator to a whole table in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.sql_text import sql_array, sql_double
from halfstar.llm.alignment import TokenAlignment
from halfstar.llm.byte_pairs import round_trip
from halfstar.llm.encoders import JsonEncoder, SentencePieceEncoder
from halfstar.llm.grid_join import embedding_components
from halfstar.llm.inputs import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_MODEL_FILE,
    sample_domain_examples,
    is_held_out,
    load_tokenizer,
    read_corpus_table,
    get_tokenizer_path,
    load_training_labels,
)
from halfstar.llm.jaccard import JaccardJoin
from halfstar.llm.languages import fit_language_model, identify_languages
from halfstar.llm.mixing import DomainClassifier, fit_mixture
from halfstar.llm.neighbours import ForestIndex
from halfstar.llm.quality import fit_quality_model, score_quality, with_quality_features
from halfstar.llm.repeat_index import RepeatIndex
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.token_store import TokenStore
from halfstar.llm.toxicity import fit_toxicity_model, score_toxicity
from halfstar.llm.url_rules import apply_url_rules
from halfstar.llm.whitening import fit_whitening, has_finite_embedding
from halfstar.sources.scratch import materialize, new_scratch_path

# URL rules to use when no rules table is provided.
DEFAULT_URL_RULES = """
    SELECT * FROM (VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    ) AS rules(host, path, verdict)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. A third of the labels are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    features = materialize(
        with_quality_features(docs).select("doc_id", "features"), "quality-features"
    )
    model = fit_quality_model(
        features, load_training_labels(spark, data_dir, "quality")
    )
    return score_quality(features, model).select(
        "doc_id", is_held_out("quality"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A fifth of the labels are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        "doc_id",
        is_held_out("toxic"),
        "score",
        "predicted",
        F.size("clauses").alias("n_clauses"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language count. A quarter of them are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out("lang")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    return round_trip(
        read_corpus_table(spark, data_dir, "documents"), load_tokenizer(vocabulary)
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, delivery: int = 0
) -> DataFrame:
    """Remove previously seen 100-byte substrings and return each document's removal counts and remaining-text digest.

    If ``index_dir`` is set, the documents are added to that index as batch ``delivery`` and are also deduplicated
    against all earlier batches.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = (
        RepeatIndex(spark, index_dir).deliver(docs, delivery)
        if index_dir
        else remove_repeats(docs)
    )
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and connected component at Jaccard similarity >= 0.8."""
    return JaccardJoin.of(read_corpus_table(spark, data_dir, "documents")).components()


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, connected component and keep flag at cosine similarity >= 0.95."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return ForestIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: str | None = None
) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. ``rules`` is an optional Parquet path."""
    rules_df = spark.read.parquet(rules) if rules else spark.sql(DEFAULT_URL_RULES)
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    domain: str = "lang",
    temperature: float = 2.0,
    weights: Sequence[str] = (),
) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate that gives every domain its target token share.

    ``weights`` sets the targets, such as ``web=6 books=3``. If omitted, small domains are upsampled by ``temperature``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    targets = {
        name: float(weight)
        for name, _, weight in (entry.rpartition("=") for entry in weights)
    }
    mixture = fit_mixture(
        docs,
        DomainClassifier.fit(sample_domain_examples(docs, domain)),
        targets or None,
        temperature,
    )
    posteriors = "CAST(map_entries(posteriors) AS array<struct<domain: string, posterior: double>>) AS posteriors"
    return mixture.assign(docs).selectExpr(
        "doc_id", "source", "n_tokens", posteriors, "rate", "n_copies"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to bit-packed files, then read back each document's stream offset, token count and checksum."""
    encoder = JsonEncoder.load(tokenizer or get_tokenizer_path(BYTE_LEVEL_FILE))
    docs = read_corpus_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, output_dir or new_scratch_path(spark, "tokens"), encoder, end_id
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and return alignment and link frequency statistics."""
    alignment = TokenAlignment.of(
        read_corpus_table(spark, data_dir, "documents"),
        JsonEncoder.load(
            tokenizer or get_tokenizer_path(BYTE_LEVEL_FILE), reads_special_tokens=False
        ),
        SentencePieceEncoder.load(
            piece_model or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ),
        keep_groups_as=lambda groups: F.when(groups == "", "").otherwise(
            F.sha2(groups, 256)
        ),
    )
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return alignment.documents().selectExpr(
        "bigint(doc_id) AS doc_id", *metric_cols, "groups AS groups_sha256"
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_components: int = 32,
    scale: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per vector and principal component.

    Each element ``c`` is quantized to ``x = floor(scale * c) + zero_point``. Given ``n`` vectors with per-dimension
    sums ``S``, a vector's ``deviation`` is the exact sum of ``(n * x - S)**2``, or null on 64-bit overflow.
    ``explained`` is the component's explained variance ratio, and ``identity_error`` measures how far the covariance
    of ``whitened`` is from the identity. Vectors are dropped if they are null or contain an element that is null,
    non-finite or too large to quantize.
    """
    valid = (
        read_corpus_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .filter(has_finite_embedding())
    )
    valid = valid.filter(
        f"forall(embedding, c -> abs({scale} * double(c)) < {sql_double(2**62)})"
    )
    dimension = valid.agg(F.max(F.size("embedding"))).first()[0] or 0
    padded = f"concat(CAST(embedding AS array<double>), array_repeat(0D, {dimension} - size(embedding)))"
    quantized = F.expr(f"transform({padded}, c -> floor({scale} * c) + {zero_point})")
    vectors = materialize(valid.withColumn("embedding", quantized), "quantized")

    whitening = fit_whitening(vectors, n_components)
    elements = vectors.select(F.posexplode("embedding").alias("axis", "x"))
    sums = dict(
        elements.groupBy("axis").agg(F.sum(F.col("x").cast("decimal(20, 0)"))).collect()
    )
    # Split S into n * quotient + remainder to avoid unnecessary overflow in intermediate values.
    divmods = sql_array(
        "array({}L, {}L)".format(*divmod(int(sums[axis]), whitening.n))
        for axis in range(dimension)
    )
    diff_fn = f"(x, part) -> try_subtract(try_multiply({whitening.n}L, try_subtract(x, part[0])), part[1])"
    diffs = f"zip_with(embedding, CAST({divmods} AS array<array<bigint>>), {diff_fn})"
    deviation = F.expr(
        f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    )
    whitened = whitening.transform(vectors.withColumn("deviation", deviation))
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).selectExpr(
        "vec_id",
        "at + 1 AS component",
        f"{whitening.n}L AS n",
        "deviation",
        "whitened",
        f"CAST({sql_array(map(sql_double, whitening.explained))} AS array<double>)[at] AS explained",
        f"{sql_double(whitening.identity_error(vectors))} AS identity_error",
    )
