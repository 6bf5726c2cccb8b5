"""Byte-level token alignment between two tokenizers, per document and across a corpus.

Token boundaries shared by both tokenizers split a text into *groups*. Each token from the first tokenizer, ``a``, is
*linked* to every token from the second, ``b``, in its group. Tasks process one block of documents at a time using Arrow
kernels, joins and aggregations. Each block pre-aggregates its id pair counts; Spark sums them and joins the totals back
to the blocks that contain each pair. This avoids a per-token shuffle and puts no size limit on the pair table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    list_array,
    cache_per_worker,
    value_lengths,
    with_arrow_columns,
)
from halfstar.llm.encoders import Encode, Encoder, prepend_space
from halfstar.llm.rows import materialize_and_cleanup
from halfstar.operators.joins import lookup

# Performance tuning only; these don't affect the result.
BYTES_PER_BLOCK = 2 << 20
MAX_ENUMERATED_LINKS = 64

SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
)
# Linked pairs are dictionary-encoded per block: the block's first row stores ``pairs``, and each document stores
# indices into it (``places``) and the link count for each index (``times``).
BLOCK_SCHEMA = "block bigint, places binary, times binary, pairs array<struct<a: int, b: int, n_docs: bigint>>"


@dataclass(frozen=True)
class TokenAlignment:
    """Aligned documents of a corpus, plus ``pair_counts`` with one row per linked pair of token ids ``a`` and ``b``.

    ``n_docs`` is the pair's document frequency. ``is_best`` marks the pairs with the highest ``n_docs`` for each ``a``.
    """

    aligned: DataFrame
    pair_counts: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        encoder_a: Encoder,
        encoder_b: Encoder,
        keep_groups_as: Callable[[Column], Column] = lambda groups: groups,
        bytes_per_block: int = BYTES_PER_BLOCK,
    ) -> TokenAlignment:
        """Align both tokenizations of each full ``text``, prefixed with a space. Reads only ``doc_id`` and ``text``.

        A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to round-trip it.
        Every row is treated as a document, even with a null or duplicate id. Links in large groups are counted without
        being enumerated, so a very long text can be a single group. Empty input produces no documents and no pairs.

        :param keep_groups_as: transform applied before storing ``groups``, which is several times the size of the text.
        """
        texts = docs.select(
            "doc_id", F.coalesce(F.try_validate_utf8("text"), F.lit("")).alias("text")
        )
        schema = f"{SUMMARY_SCHEMA}, {BLOCK_SCHEMA}"
        get_encoders = cache_per_worker(
            docs.sparkSession,
            lambda: [_LoadedEncoder.of(encoder_a), _LoadedEncoder.of(encoder_b)],
        )
        aligned = with_arrow_columns(
            texts, _BlockAligner(get_encoders), [F.col("text")], schema, bytes_per_block
        ).drop("text")
        aligned = materialize_and_cleanup(
            aligned.withColumn("groups", keep_groups_as(F.col("groups"))),
            "aligned-tokens",
        )
        counts = (
            aligned.select(F.inline("pairs"))
            .groupBy("a", "b")
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        # Each window partition is bounded by the other tokenizer's vocabulary size.
        is_best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))
        return cls(
            aligned,
            materialize_and_cleanup(
                counts.withColumn("is_best", is_best), "pair-counts"
            ),
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, its token, group and link counts, and its link frequency statistics.

        ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``n_best`` counts the links whose pair has ``is_best`` set.
        ``count_sum`` is the sum of ``n_docs`` over all links, or null on 64-bit overflow.
        """
        block_pairs = self.aligned.select(
            F.col("block").alias("asker"), F.posexplode("pairs").alias("place", "pair")
        )
        pair_stats = lookup(
            block_pairs.select("asker", "place", "pair.a", "pair.b"),
            self.pair_counts,
            ["a", "b"],
            "inner",
        )
        docs = self.aligned.drop("pairs")
        output_template = docs.drop("block", "places", "times").selectExpr(
            "*", "0L AS n_best", "bigint(NULL) AS count_sum"
        )
        return (
            docs.groupBy("block")
            .cogroup(pair_stats.drop("a", "b").groupBy("asker"))
            .applyInArrow(_sum_pair_stats, output_template.schema)
        )


@dataclass(frozen=True)
class _LoadedEncoder:
    """An initialized encoder with lookup tables from token id to token bytes and to the id's decimal string."""

    encode: Encode
    adds_space: bool
    spellings: pa.Array
    digits: pa.Array

    @classmethod
    def of(cls, encoder: Encoder) -> _LoadedEncoder:
        token_bytes = encoder.spellings()
        return cls(
            encoder.start(),
            encoder.adds_space,
            token_bytes,
            pa.array(range(len(token_bytes))).cast(pa.string()),
        )


@dataclass
class _BlockAligner:
    sides: Callable[[], Sequence[_LoadedEncoder]]

    @cached_property
    def _block_ids(self) -> Iterator[int]:
        return count(TaskContext.get().partitionId() << 32)

    def __call__(self, texts: pa.Array) -> list[Sequence]:
        ids = self._encode(texts)
        token_ends = [
            _token_end_offsets(id_lists, encoder.spellings)
            for id_lists, encoder in zip(ids, self.sides())
        ]
        shared_ends = token_ends[0].join(
            token_ends[1],
            "end",
            join_type="inner",
            right_suffix="_b",
            use_threads=False,
        )
        a_offsets, b_offsets = (
            np.append(0, np.sort(shared_ends[name].to_numpy()))
            for name in ("n_so_far", "n_so_far_b")
        )
        groups = list_array(ids[0].values, a_offsets), list_array(
            ids[1].values, b_offsets
        )
        group_offsets = np.searchsorted(a_offsets, ids[0].offsets.to_numpy())

        links = _build_links(*groups, group_offsets)
        pairs = links.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        link_offsets = np.searchsorted(
            links["doc"].to_numpy(), np.arange(len(texts) + 1)
        )
        pair_indices = pc.index_in(links["pair"], pairs["pair"]).to_numpy()
        link_counts = links["n_sum"].to_numpy()
        fields = [
            *np.divmod(pairs["pair"].to_numpy(), 1 << 32),
            pairs["count_all"].to_numpy(),
        ]
        return [
            *map(pc.list_value_length, ids),
            np.diff(group_offsets),
            np.diff(lengths_to_offsets(link_counts)[link_offsets]),
            _format_groups(self.sides(), groups, group_offsets),
            np.full(len(texts), next(self._block_ids)),
            binary_array(pair_indices, link_offsets),
            binary_array(link_counts, link_offsets),
            list_array(
                pa.StructArray.from_arrays(fields, ["a", "b", "n_docs"]),
                [0] + [len(pairs)] * len(texts),
            ),
        ]

    def _encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode the texts with both tokenizers. A text gets no ids if either tokenizer fails to round-trip it."""
        prefixed_texts = prepend_space(texts)
        is_valid, ids = pc.greater(pc.binary_length(texts), 0), []
        for encoder in self.sides():
            ids.append(encoder.encode(texts if encoder.adds_space else prefixed_texts))
            data, offsets = to_bytes_and_offsets(
                encoder.spellings.take(pc.list_flatten(ids[-1]))
            )
            decoded = binary_array(data, offsets[ids[-1].offsets.to_numpy()])
            is_valid = pc.and_(
                is_valid, pc.equal(decoded, prefixed_texts.cast(decoded.type))
            )
        return [
            pc.if_else(is_valid, id_lists, pa.scalar([], id_lists.type))
            for id_lists in ids
        ]


def _token_end_offsets(ids: pa.Array, token_bytes: pa.Array) -> pa.Table:
    """Return each token's ``end`` join key (packed document index and end byte offset) and the running token count."""
    doc_indices = pc.list_parent_indices(ids)
    cumulative_bytes = pc.cumulative_sum(
        pc.binary_length(token_bytes).cast(pa.int64()).take(pc.list_flatten(ids))
    )
    doc_starts = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(ids.offsets)
    end_keys = pc.add(
        pc.shift_left(doc_indices, 32),
        pc.subtract(cumulative_bytes, doc_starts.take(doc_indices)),
    )
    return pa.table(
        {
            "end": end_keys,
            "n_so_far": np.arange(1, len(doc_indices) + 1, dtype=np.int32),
        }
    )


def _build_links(
    a_groups: pa.Array, b_groups: pa.Array, group_offsets: np.ndarray
) -> pa.Table:
    """Return the link count ``n_sum`` for each ``doc`` and id ``pair``, sorted by ``doc``."""
    doc_indices = pc.list_parent_indices(list_array(a_groups, group_offsets))
    is_large = value_lengths(a_groups) * value_lengths(b_groups) > MAX_ENUMERATED_LINKS
    tables = []
    for link_fn, mask in ((_enumerate_links, ~is_large), (_aggregate_links, is_large)):
        group_indices, a_ids, b_ids, counts = link_fn(
            a_groups.filter(mask), b_groups.filter(mask)
        )
        pair_keys = pc.add(pc.shift_left(a_ids.cast(pa.int64()), 32), b_ids)
        tables.append(
            pa.table(
                {
                    "doc": pc.take(doc_indices.filter(mask), group_indices),
                    "pair": pair_keys,
                    "n": counts,
                }
            )
        )
    links = pa.concat_tables(tables).group_by(["doc", "pair"], use_threads=False)
    return links.aggregate([("n", "sum")]).sort_by("doc")


def _enumerate_links(a_groups: pa.Array, b_groups: pa.Array) -> tuple:
    """Return the group index, both token ids and a count of 1 for every link."""
    group_indices = pc.list_parent_indices(a_groups)
    linked_b_ids = b_groups.take(group_indices)
    a_indices = pc.list_parent_indices(linked_b_ids)
    ones = np.ones(len(a_indices), np.int64)
    return (
        group_indices.take(a_indices),
        pc.list_flatten(a_groups).take(a_indices),
        pc.list_flatten(linked_b_ids),
        ones,
    )


def _aggregate_links(a_groups: pa.Array, b_groups: pa.Array) -> tuple:
    """Like :func:`_enumerate_links`, but pre-aggregate ids per group so the vocabulary sizes bound the join."""

    def count_ids(groups: pa.Array) -> pa.Table:
        tokens = pa.table(
            {"group": pc.list_parent_indices(groups), "id": pc.list_flatten(groups)}
        )
        return tokens.group_by(["group", "id"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    a_counts = count_ids(a_groups)
    b_counts = count_ids(b_groups)
    joined = a_counts.join(
        b_counts, "group", join_type="inner", right_suffix="_b", use_threads=False
    )
    return (
        joined["group"],
        joined["id"],
        joined["id_b"],
        pc.multiply(joined["count_all"], joined["count_all_b"]),
    )


def _format_groups(
    encoders: Sequence[_LoadedEncoder],
    groups: Sequence[pa.Array],
    group_offsets: np.ndarray,
) -> pa.Array:
    id_strings = (
        list_array(encoder.digits.take(ids.values), ids.offsets)
        for encoder, ids in zip(encoders, groups)
    )
    a_text, b_text = (pc.binary_join(id_lists, ",") for id_lists in id_strings)
    return pc.binary_join(
        list_array(pc.binary_join_element_wise(a_text, b_text, "|"), group_offsets), ";"
    )


def _sum_pair_stats(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the corpus-level pair statistics in ``answers`` over the links of each document in a block."""
    answers = answers.sort_by("place")
    (pair_indices, offsets), (link_counts, _) = (
        to_bytes_and_offsets(docs[name].combine_chunks())
        for name in ("places", "times")
    )
    pair_indices, link_counts, offsets = (
        pair_indices.view(np.int32),
        link_counts.view(np.int64),
        offsets // 4,
    )

    def sum_per_doc(pair_values: pa.ChunkedArray) -> pa.Array:
        values = pair_values.to_numpy()[pair_indices]
        # The cumulative sum may overflow and wrap around, but differences that fit in 64 bits remain exact.
        approx_sums = np.diff(
            np.append(0, np.cumsum(link_counts * values.astype(float)))[offsets]
        )
        return pa.array(
            np.diff(lengths_to_offsets(link_counts * values)[offsets]),
            mask=approx_sums >= 2.0**63,
        )

    result = docs.drop_columns(["block", "places", "times"]).append_column(
        "n_best", sum_per_doc(answers["is_best"])
    )
    return result.append_column("count_sum", sum_per_doc(answers["n_docs"]))
