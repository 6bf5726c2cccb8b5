import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from halfstar.llm.fragments import RepeatedWindowFinder
from halfstar.llm.repeat_index import SORTED_BUCKET_SCAN_CONF, RepeatIndex
from halfstar.sources.store import MissingVersionError
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_prose,
    compute_removal_masks,
    mask_to_spans,
)
from tests.support import get_physical_plan, settings


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"the same words", b"\xff\x01"])).map(
            b"".join
        )
    )
)
def test_fragments_contain_exactly_the_source_text_windows(texts):
    def sorted_windows(strings) -> list[bytes]:
        return sorted(
            text[start : start + 24]
            for text in strings
            for start in range(len(text) - 23)
        )

    fragment_batches = RepeatedWindowFinder(24).spell_fragments(
        [pa.record_batch({"text": pa.array(texts, pa.binary())})]
    )
    assert sorted_windows(
        text for batch in fragment_batches for text in batch["fragment"].to_pylist()
    ) == sorted_windows(texts)


@pytest.fixture(scope="module")
def deliveries():
    """Return batches of texts in which every other generated text shares a passage. Batches reuse document IDs."""
    rng = random.Random(0)
    passage, left, right = (generate_prose(rng, 5, "bb") for _ in range(3))

    def generate_texts(n: int) -> list[str]:
        return [
            generate_prose(rng, 2) + passage * (i % 2) + generate_prose(rng, 2, "cc")
            for i in range(n)
        ]

    # The first left + right is removed entirely, but the windows spanning its boundary are new and must be indexed.
    boundary_text = left[-60:] + right[:60]
    first = [*generate_texts(20), left, right, None, ""]
    second = [*generate_texts(50), left + right, "a" * 500]
    return [first, second, [], [*generate_texts(4), boundary_text, "a" * 100]]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return RepeatIndex(
        spark,
        str(tmp_path_factory.mktemp("index") / "it's here"),
        fragments_per_bucket=64,
    )


@pytest.fixture(scope="module")
def results(table, index, deliveries):
    return [
        index.deliver(table(enumerate(texts), DOCS_SCHEMA), batch_id).collect()
        for batch_id, texts in enumerate(deliveries)
    ]


def test_incremental_deduplication_matches_full_corpus(deliveries, results):
    texts = {
        (n, doc_id): (text or "").encode()
        for n, batch in enumerate(deliveries)
        for doc_id, text in enumerate(batch)
    }
    expected = {
        key: mask_to_spans(mask)
        for key, mask in compute_removal_masks(texts, 100).items()
    }
    assert {
        (n, row.doc_id): list(map(tuple, row.spans))
        for n, rows in enumerate(results)
        for row in rows
    } == expected
    assert expected[3, 4] == [(0, len(texts[3, 4]))]


def test_compaction_merges_only_levels_of_equal_or_smaller_size(index, results):
    first, merged, unchanged, last = (
        index.levels_before(batch_id + 1) for batch_id in range(len(results))
    )
    assert len(merged) == 1 and merged[0].n_fragments > 2 * first[0].n_fragments
    assert merged == unchanged == last[:-1]


def test_level_scan_avoids_shuffle_and_sort_and_skewed_anchor_is_split(
    spark, table, index, results
):
    (level,) = index.levels_before(2)
    with settings(spark, SORTED_BUCKET_SCAN_CONF):
        plan = get_physical_plan(index._scan(level, table([(1,)], "anchor bigint")))
    level_subplan = plan[plan.index("SortMergeJoin") : plan.index("Bucketed: true")]
    assert "Exchange" not in level_subplan and "Sort [" not in level_subplan
    assert index._read(level).filter("part > 0").count() > 0


def test_replaying_a_batch_is_idempotent(table, index, deliveries, results):
    assert sorted(
        index.deliver(table(enumerate(deliveries[3]), DOCS_SCHEMA), 3).collect()
    ) == sorted(results[3])


def test_rejects_glob_path_version_gap_and_min_bytes_mismatch(
    spark, table, index, results
):
    with pytest.raises(ValueError, match="pattern"):
        RepeatIndex(spark, "index[1]")
    with pytest.raises(MissingVersionError):
        index.deliver(table([], DOCS_SCHEMA), 9)
    with pytest.raises(ValueError, match="100 bytes"):
        RepeatIndex(spark, index.versions.location.path, min_bytes=50).deliver(
            table([], DOCS_SCHEMA), 1
        )
