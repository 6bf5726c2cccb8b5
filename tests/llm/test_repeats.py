import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import fragments, jobs, suffix_levels
from halfstar.llm.fragments import RepeatedWindowFinder
from halfstar.llm.repeats import remove_repeats
from halfstar.llm.suffix_levels import SuffixLevels
from tests.llm.support import (
    DOCS_SCHEMA,
    apply_removal_mask,
    generate_prose,
    compute_removal_masks,
    mask_to_spans,
)
from tests.support import assert_same_rows


def test_suffix_levels_detect_all_duplicates_with_logarithmic_level_count(monkeypatch):
    monkeypatch.setattr(suffix_levels, "SCAN_BLOCK", 7)
    rng = np.random.default_rng(0)
    index = SuffixLevels(depth=8)
    seen = set()
    for _ in range(60):
        text = rng.choice(np.array([0, 1, 255], np.uint8), rng.integers(8, 120))
        expected = []
        for start in range(len(text) - 7):
            expected.append(text[start : start + 8].tobytes() in seen)
            seen.add(text[start : start + 8].tobytes())
        assert index.add(text, np.arange(len(text) - 7)).tolist() == expected
        size_classes = [len(level).bit_length() for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    assert len(index) == len(seen)


@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from([b"a", b"\0", b"ab", b"the same words", b"\xff\x01"])
        ).map(b"".join)
    ),
    length=st.sampled_from([8, 13, 24, 50]),
    step=st.integers(1, 50),
)
def test_sharding_fragments_by_core_hash_finds_all_repeats(texts, length, step):
    finder = RepeatedWindowFinder(length)
    docs = pa.record_batch(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.binary()),
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fragments, "WINDOWS_PER_SWEEP", 64)
        anchors = [
            row for batch in finder.find_anchors([docs]) for row in batch.to_pylist()
        ]
    hashes = [row["anchor"] for row in anchors]
    positions_by_doc = {}
    for row in anchors:
        if hashes.count(row["anchor"]) > 1:
            positions_by_doc.setdefault(row["doc_id"], []).append(
                {"place": row["place"], "step": min(step, finder.n_offsets)}
            )

    actual = {
        doc_id: np.zeros(len(text), dtype=bool) for doc_id, text in enumerate(texts)
    }
    if positions_by_doc:
        candidates = docs.take(list(positions_by_doc)).append_column(
            "places", pa.array(positions_by_doc.values())
        )
        fragment_table = pa.Table.from_batches(finder.cut_fragments([candidates]))
        core_hashes = [
            hash((row["fragment"] or b"")[row["core_start"] :][: row["core_length"]])
            for row in fragment_table.to_pylist()
        ]
        sharded = fragment_table.append_column("core", [core_hashes]).append_column(
            "shard", [[core_hash % 50 for core_hash in core_hashes]]
        )
        sorted_fragments = sharded.sort_by(
            [(name, "ascending") for name in ("shard", "doc_id", "start")]
        )
        for batch in finder.mark_repeats(sorted_fragments.to_batches(5)):
            for span in batch.to_pylist():
                actual[span["doc_id"]][span["start"] : span["end"]] = True
    expected = compute_removal_masks(dict(enumerate(texts)), length)
    assert {doc_id: mask_to_spans(mask) for doc_id, mask in actual.items()} == {
        k: mask_to_spans(v) for k, v in expected.items()
    }


def test_spans_match_brute_force_with_edge_cases_and_frequent_passage(table):
    rng = random.Random(0)
    passage = generate_prose(rng, 5, "bb")
    line = "x" * 30 + generate_prose(rng, 1)[:40]
    texts = {
        3 * i
        - 200: generate_prose(rng, 2, "bb")
        + [passage, line, ""][i % 3]
        + generate_prose(rng, 2, "cc")
        for i in range(150)
    }
    long_text = generate_prose(rng, 4000)
    texts |= {
        1000: None,
        1001: "",
        1002: "a" * 99,
        1003: "a" * 100,
        1004: "a" * 3000,
        1005: "ab\0" * 500,
    }
    texts |= {
        2**62: long_text,
        1006: long_text[70_000:70_099],
        1007: long_text[65_500:65_600],
        -(2**63): passage[:130],
    }
    texts |= {1008: long_text[:60], 1009: long_text[60:120], 1010: texts[-200]}
    rows = [(doc_id, text, "mine", 1) for doc_id, text in texts.items()]
    rows += [rows[0], rows[0], (None, passage, "mine", 1)]
    docs = table(rows, f"{DOCS_SCHEMA}, marks string, kept int").repartition(3)

    result = {
        row.doc_id: row
        for row in remove_repeats(docs, windows_per_shard=2_000).collect()
    }
    assert len(result) == len(texts) + 1 and {row.marks for row in result.values()} == {
        "mine"
    }
    assert (result[None].spans, result[None].kept) == ([], passage.encode())
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    for doc_id, mask in compute_removal_masks(encoded, 100).items():
        assert list(map(tuple, result[doc_id].spans)) == mask_to_spans(mask), doc_id
        assert result[doc_id].kept == apply_removal_mask(encoded[doc_id], mask)


def test_job_matches_brute_force_on_sample_corpus(spark, data_root):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    expected = [
        (
            doc_id,
            len(mask),
            int(mask.sum()),
            len(mask_to_spans(mask)),
            sha256(apply_removal_mask(texts[doc_id], mask)).hexdigest(),
        )
        for doc_id, mask in compute_removal_masks(texts, 100).items()
    ]
    assert_same_rows(
        jobs.repeated_passages(spark, str(data_root / "sf0.001")), expected
    )
