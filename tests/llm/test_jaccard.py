import logging
import random
import re
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs, jobs_sql, shingles
from halfstar.llm.jaccard import JaccardJoin
from halfstar.llm.shingles import shingle_profiles, shingle_sets
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_corpus_sql,
    smallest_linked,
    generate_words,
)
from tests.support import assert_same_rows


def shingles_of(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÄä \t\n\x0b\x1c\xa0\0", max_size=30), max_size=6))
def test_hashing_preserves_shingle_set_sizes_and_intersections(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    hashed_sets = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    expected_sets = list(map(shingles_of, texts))
    assert [stop - start for start, stop in zip(offsets, offsets[1:])] == list(
        map(len, expected_sets)
    )
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(expected_sets, 2)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)

    def apply_random_edits(base_words: list[str], n_edits: int) -> list[str]:
        edited_words = list(base_words)
        for position in rng.sample(range(len(base_words)), n_edits):
            edited_words[position] = f"edit{rng.random()}"
        return edited_words

    cluster, chain, boundary, shared = (
        [f"{word}{n}" for n, word in enumerate(generate_words(rng, 150))]
        for _ in range(4)
    )
    word_lists = [
        *(apply_random_edits(cluster, rng.randint(1, 4)) for _ in range(150)),
        *[cluster[:100]] * 40,
        *(chain[start : start + 44] for start in range(0, 100, 4)),
        *(shared[:60] + generate_words(rng, rng.randint(3, 12)) for _ in range(40)),
        # Same set size and prefix, but the remaining shingles differ too much to match.
        *(
            shared[60 + start : 90 + start] + boundary[100:130]
            for start in (0, 0, 1, 40)
        ),
        *[shared[60:]] * 6,
        # Jaccard similarity exactly at the 0.8 threshold, and just below it.
        *(boundary[:14], boundary[:12], boundary[20:78], boundary[20:67]),
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    long_text = " ".join(generate_words(rng, 60_000))
    all_texts = [
        *map(" ".join, word_lists),
        *edge_cases,
        long_text,
        f"{long_text} more",
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(all_texts)), all_texts))


@pytest.fixture(scope="module")
def join(table, texts):
    rows = [(*row, 0) for row in texts.items()]
    docs_df = table(
        [*rows, *rows[:3], (None, rows[0][1], 0)], f"{DOCS_SCHEMA}, size int"
    )
    return JaccardJoin.of(docs_df.repartition(3), bytes_per_block=200_000)


@pytest.fixture(scope="module")
def similarities(texts):
    doc_shingles = {doc_id: shingles_of(text) for doc_id, text in sorted(texts.items())}
    overlaps = {
        (a, b): len(doc_shingles[a] & doc_shingles[b])
        for a, b in combinations(doc_shingles, 2)
    }
    union_sizes = {
        (a, b): len(doc_shingles[a]) + len(doc_shingles[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: n / union_sizes[pair]
        for pair, n in overlaps.items()
        if n and 5 * n >= 4 * union_sizes[pair]
    }


def test_components_match_brute_force(join, texts, similarities, caplog):
    component_ids = smallest_linked(texts, similarities)
    expected = [
        (doc_id, len(shingles_of(text)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]
    with caplog.at_level(logging.INFO, "halfstar.llm.jaccard"):
        assert_same_rows(join.components(), [*expected, (None, expected[0][1], None)])
    assert caplog.text.count("different clusters") > 1


def test_verified_pairs_scale_linearly_for_near_threshold_documents(table):
    rng = random.Random(1)
    base_words = [f"word{i}" for i in range(150)]
    edit_positions = [rng.sample(range(4, 146), 2) for _ in range(2000)]
    texts = [
        " ".join(
            f"{n}" if position in edit_positions[n] else word
            for position, word in enumerate(base_words)
        )
        for n in range(2000)
    ]

    def run_join(n_docs: int) -> tuple[list, float, float]:
        verify_counts = []

        class CountingJaccardJoin(JaccardJoin):
            def _verify(self, pairs):
                edges_df = super()._verify(pairs)
                verify_counts.append(
                    (pairs.filter("a != b").distinct().count(), edges_df.count())
                )
                return edges_df

        components_df = CountingJaccardJoin.of(
            table(enumerate(texts[:n_docs]), DOCS_SCHEMA)
        ).components()
        return components_df.drop("n_shingles").collect(), *(
            sum(counts) / n_docs for counts in zip(*verify_counts)
        )

    with ThreadPoolExecutor() as pool:
        components, pairs_per_doc, edges_per_doc = zip(
            *pool.map(run_join, (500, 1000, 2000))
        )
    doc_shingles = list(map(shingles_of, texts[:1000]))
    edges = [
        (a, b)
        for a, b in combinations(range(1000), 2)
        if 9 * len(doc_shingles[a] & doc_shingles[b]) >= 8 * 146
    ]
    assert_same_rows(components[1], smallest_linked(range(1000), edges).items())
    assert max(pairs_per_doc) < 4 and len(edges) > 25 * 1000
    assert (
        max(pairs_per_doc) < 1.25 * pairs_per_doc[0]
        and max(edges_per_doc) < 1.25 * edges_per_doc[0]
    )


def test_limiting_fan_out_does_not_change_profiles(table, texts, monkeypatch):
    def collect_profiles() -> list:
        docs_df = table(texts.items(), DOCS_SCHEMA).filter(
            "coalesce(length(text), 0) < 10000"
        )
        return shingle_profiles(
            docs_df, 5, Fraction(4, 5), bytes_per_block=12_000
        ).collect()

    expected = collect_profiles()
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 3)
    assert sorted(collect_profiles()) == sorted(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(join, similarities):
    duplicate_ids = {
        b for (_, b), similarity in similarities.items() if similarity == 1
    }
    expected = [
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if not duplicate_ids.intersection(pair)
    ]
    assert len(expected) > 1000 and any(
        similarity == 0.8 for *_, similarity in expected
    )
    assert_same_rows(join.links(), expected)


def test_near_duplicate_documents_job_matches_reference_sql(spark, data_root):
    result_df = jobs.near_duplicate_documents(spark, str(data_root / "sf0.01"))
    assert_matches_corpus_sql(
        result_df, jobs_sql.NEAR_DUPLICATE_DOCUMENTS, data_root / "sf0.01"
    )
