"""Run every job on tables that are empty, all null, or have duplicate rows and conflicting column names.

All texts are synthetic test data. One is abusive and one is deliberately invalid UTF-8.
"""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.cli import find_jobs
from halfstar.llm import jobs

JOBS = find_jobs([jobs])
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}
# Names that the jobs use for output and intermediate columns.
CONFLICTING_COLUMNS = """n key label score predicted held_out features kept spans rate posteriors n_tokens host path rule verdict
    rank component_id size block row word at lang_pred languages _salt""".split()

SENTENCE = b"The quick brown fox jumps over the lazy dog, and then it runs far away into the woods behind the old mill."
TEXTS = [
    SENTENCE,
    SENTENCE,
    b"",
    None,
    b" \n\t",
    b"123 !!",
    b"You idiot.",
    b"\xff\xfe cut \xc3",
    b"\0",
    b"x" * 300_000,
]
VECTORS = [
    [1, 0],
    [1, 0],
    [2, 0],
    [0, 1],
    [0, 0],
    None,
    [],
    [None, 1],
    [float("nan"), 1],
    [float("inf"), 1],
]
URLS = [
    None,
    b"",
    b"://",
    b"no scheme",
    b"http://EXAMPLE.com/en/x",
    b"http://a.net/es/\xff",
    b"x://" + b"a." * 9000,
]
CORPORA = {
    "empty": dict.fromkeys(SCHEMAS, []),
    "null": {name: [(None,) * len(columns)] * 2 for name, columns in SCHEMAS.items()},
    "odd": {
        "documents": [
            (n, text, [b"en", b"de", None][n % 3], None) for n, text in enumerate(TEXTS)
        ]
        * 2,
        "labels": [(n, n % 2, int(n == 6)) for n in range(12)] * 2,
        "embeddings": list(enumerate(VECTORS)) * 2,
        "pages": list(enumerate(URLS)) * 2,
    },
}
# Jobs that compare rows deduplicate by ID. The others return a result for every input row.
EXPECTED_EDGE_CASE_ROW_COUNTS = dict.fromkeys(JOBS, 2 * len(TEXTS)) | {
    "repeated_passages": len(TEXTS),
    "near_duplicate_documents": len(TEXTS),
    "near_duplicate_embeddings": len(VECTORS),
    "nearest_embeddings": 3,
    "url_verdicts": 2 * len(URLS),
    # Six of the vectors are finite, and there are two components.
    "whitened_embeddings": 2 * 6 * 2,
}


def to_arrow_array(values: list, dtype: pa.DataType) -> pa.Array:
    return (
        pa.array(values, pa.binary()).view(dtype)
        if dtype == pa.string()
        else pa.array(values, dtype)
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {corpus: tmp_path_factory.mktemp(corpus) for corpus in CORPORA}
    for corpus, tables in CORPORA.items():
        for table_name, rows in tables.items():
            fields = enumerate(SCHEMAS[table_name].items())
            columns = {
                column: to_arrow_array([row[i] for row in rows], dtype)
                for i, (column, dtype) in fields
            }
            columns |= dict.fromkeys(
                CONFLICTING_COLUMNS, pa.array(["mine"] * len(rows), pa.string())
            )
            pq.write_table(
                pa.table(columns), data_dirs[corpus] / f"{table_name}.parquet"
            )

    def run_job(job: str, corpus: str) -> list:
        return JOBS[job](spark, str(data_dirs[corpus])).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            (job, corpus): pool.submit(run_job, job, corpus)
            for job in JOBS
            for corpus in CORPORA
        }


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_return_no_rows(results, name):
    assert results[name, "empty"].result() == []


@pytest.mark.parametrize("name", JOBS)
def test_all_null_rows_are_preserved_except_by_knn_and_whitening(results, name):
    assert len(results[name, "null"].result()) == (
        0 if name in ("nearest_embeddings", "whitened_embeddings") else 2
    )


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_rows_produce_valid_results(results, name):
    rows = [row.asDict() for row in results[name, "odd"].result()]
    assert len(rows) == EXPECTED_EDGE_CASE_ROW_COUNTS[name]
    undefined_columns = {
        column
        for row in rows
        for column, value in row.items()
        if value in (None, "mine") or value != value
    }
    assert undefined_columns <= {"rule", "source"}
