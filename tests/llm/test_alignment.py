import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from halfstar.llm import jobs
from halfstar.llm.alignment import TokenAlignment
from halfstar.llm.encoders import JsonEncoder, SentencePieceEncoder
from halfstar.llm.inputs import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from tests.llm.support import DOCS_SCHEMA, SYLLABLES, piece_model, generate_prose
from tests.support import NO_BROADCAST_CONF, assert_same_rows, settings


@cache
def byte_level() -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a, b = byte_level().encode(
        f" {text}", add_special_tokens=False
    ), piece_model().encode(text)
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in piece_model().id_to_piece(b)
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    # A byte-level token has one character per byte, so its string length equals its byte length.
    b_ends = {end: n for n, end in enumerate(accumulate(map(len, b_bytes), initial=0))}
    boundaries = [
        (n, b_ends[end])
        for n, end in enumerate(accumulate(map(len, a.tokens), initial=0))
        if end in b_ends
    ]
    a = a.ids
    return [
        (a[a_start:a_end], b[b_start:b_end])
        for (a_start, b_start), (a_end, b_end) in zip(boundaries, boundaries[1:])
    ]


def align_brute_force(docs: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document rows and token-pair rows."""
    groups_by_doc = [get_alignment_groups(text) for _, text in docs]
    links_by_doc = [Counter() for _ in docs]
    for groups, link_counts in zip(groups_by_doc, links_by_doc):
        for a_ids, b_ids in groups:
            link_counts.update(
                {
                    (a, b): m * n
                    for a, m in Counter(a_ids).items()
                    for b, n in Counter(b_ids).items()
                }
            )
    pair_counts = Counter(pair for link_counts in links_by_doc for pair in link_counts)
    max_counts = Counter()
    rows = []
    for (a, _), n in pair_counts.items():
        max_counts[a] = max(max_counts[a], n)
    for (doc_id, _), groups, link_counts in zip(docs, groups_by_doc, links_by_doc):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        n_best = sum(
            n
            for pair, n in link_counts.items()
            if pair_counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n * pair_counts[pair] for pair, n in link_counts.items())
        rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                link_counts.total(),
                serialized,
                n_best,
                count_sum,
            )
        )
    return rows, [
        (*pair, n, n == max_counts[pair[0]]) for pair, n in pair_counts.items()
    ]


def test_edge_case_texts_across_blocks_match_brute_force(spark, table):
    rng = random.Random(0)
    texts = [
        generate_prose(rng, 4, language) for language in SYLLABLES for _ in range(30)
    ]
    texts += [None, "", " ", "lost ▁ space", "<|endoftext|> <s>", "🙂漢\0\r\n\t  x "]
    texts += ["?" * 50_001, generate_prose(rng, 3000)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs_df = table(
        [(*row, 1, 2) for row in rows], f"{DOCS_SCHEMA}, block int, groups int"
    ).repartition(3)
    encoders = JsonEncoder.load(
        get_tokenizer_path(BYTE_LEVEL_FILE), False
    ), SentencePieceEncoder.load(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    expected_docs, expected_pairs = align_brute_force(rows)
    assert (
        max(row[4] for row in expected_docs) > 10**7
        and sum(row[1] == 0 for row in expected_docs) == 3
    )
    with settings(spark, NO_BROADCAST_CONF):
        alignment = TokenAlignment.of(docs_df, *encoders, bytes_per_block=1000)
        assert_same_rows(alignment.documents(), expected_docs)
    assert_same_rows(alignment.pair_counts, expected_pairs)


def test_token_alignments_job_matches_brute_force(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    rows, _ = align_brute_force(
        list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    )
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in rows
    ]
    assert_same_rows(jobs.token_alignments(spark, str(data_root / "sf0.001")), expected)
