from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from halfstar.operators.upsert import split_into_batches, upsert
from halfstar.sources.filesystem import Location
from halfstar.sources.scratch import (
    RotatingScratch,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from halfstar.sources.store import (
    MissingVersionError,
    MixedVersionsError,
    SchemaMismatchError,
    Store,
)
from tests.support import NO_BROADCAST_CONF, assert_same_rows, collect_rows, settings


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store [1]"), stamp="first run")


def make_failing_df(spark):
    return spark.range(4, numPartitions=1).selectExpr(
        "IF(id < 3, id, raise_error('stopped half way')) AS id"
    )


def test_overwrite_replaces_only_target_table(spark, store):
    store.write_all({"a": spark.range(2), "b": lambda: spark.range(1)})
    store.write("a", spark.range(5, 6))
    assert collect_rows(store.read("a")) == [(5,)]
    assert collect_rows(store.read("b")) == [(0,)]
    assert_same_rows(store.table("a").read(0), [(0,), (1,)])
    assert all("/b/" in path for path in store.read("b").inputFiles())


def test_failed_write_is_not_visible_to_readers(spark, store):
    with pytest.raises(PySparkException):
        store.write("a", make_failing_df(spark))
    assert not store.has_finished(["a"])
    with pytest.raises(MissingVersionError):
        store.read("a")

    store.write("a", spark.range(1))
    spark.range(7).write.parquet(store.table("a").begin().folder.path)
    assert collect_rows(store.read("a")) == [(0,)]


def test_has_finished_requires_all_tables_with_matching_stamp(spark, store):
    store.write("a", spark.range(1))
    assert store.has_finished(["a"])
    assert not store.has_finished(["a", "b"])
    assert not Store(spark, store.root.path, stamp="second run").has_finished(["a"])


def test_read_raises_on_schema_mismatch(spark, store):
    store.write("a", spark.range(1))
    store.read("a", "id int", "id bigint")
    with pytest.raises(SchemaMismatchError):
        store.read("a", "id int")


def test_rewriting_version_supersedes_previous_attempt(spark, store):
    log = store.table("log")
    for version_no, value in [(0, 10), (1, 11), (1, 12)]:
        log.write(spark.range(value, value + 1), version_no)
    assert_same_rows(log.read_all(), [(10,), (12,)])


def test_read_all_skips_uncommitted_attempts_without_listing_every_version(
    spark, store, monkeypatch
):
    log = store.table("log")

    def write_attempt(version_no, value):
        version = log.begin(version_no)
        Path(version.folder.path).mkdir(parents=True)
        part_file = Path(version.folder.path, "part.parquet")
        if value is None:
            part_file.write_bytes(b"torn on purpose")
        else:
            pq.write_table(pa.table({"id": [value]}), part_file)
            version.commit(schema=spark.range(0).schema.jsonValue())

    attempts = {
        0: [None, 0],
        1: [1, None],
        2: [*[-1] * 10, 2],
        **{n: [n] for n in range(3, 40)},
    }
    for version_no, values in (attempts | {40: [-1, 40, None], 41: [None]}).items():
        for value in values:
            write_attempt(version_no, value)
    listed_paths, original_glob = [], Location.glob
    monkeypatch.setattr(
        Location,
        "glob",
        lambda *args: listed_paths.extend(matches := original_glob(*args)) or matches,
    )
    with store.unit() as transaction:
        transaction.write("log", spark.range(41, 42))
        assert_same_rows(log.read_all(), [(n,) for n in range(41)])
    assert listed_paths and not any(".0/" in path for path in listed_paths)
    assert_same_rows(log.read_all(), [(n,) for n in range(42)])


def test_multi_table_commit_is_atomic(spark, store):
    def read_current_ids():
        return [df.first().id for df in store.read_together(["a", "b"]).values()]

    store.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        store.write_all({"a": spark.range(5, 6), "b": make_failing_df(spark)})
    assert read_current_ids() == [0, 0] and len(store.table("a").versions()) == 1
    with store.unit() as transaction:
        transaction.write_all({"a": spark.range(7, 8), "b": spark.range(7, 8)})
        assert read_current_ids() == [0, 0] and transaction.read("a").first().id == 7
    assert read_current_ids() == [7, 7]

    store.write("a", spark.range(1))
    with pytest.raises(MixedVersionsError):
        read_current_ids()


def test_current_version_lookup_avoids_full_listing(store, monkeypatch):
    for version_no in range(3000):
        version_dir = Path(store.root.path, "log", f"v{version_no:08d}.0")
        version_dir.mkdir(parents=True)
        if version_no < 2999:
            (version_dir / "_manifest.json").write_text("{}")
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.delattr(Location, "_matches")
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    assert store.table("log").version().number == 2998 and len(exists_calls) < 40


@pytest.mark.parametrize("session_settings", [{}, NO_BROADCAST_CONF])
def test_stale_or_failed_upsert_leaves_table_unchanged(
    spark, table, store, session_settings
):
    def merge(changes_df):
        with settings(spark, session_settings):
            upsert(store.table("latest"), changes_df, ["id"], ["ts"])

    merge(table([(1, 5), (2, None), (3, 0), (None, 1)], "id bigint, ts bigint"))
    merge(table([(1, 4), (2, -9), (None, 2), (None, 2)], "id bigint, ts bigint"))
    with pytest.raises(Exception, match="stopped half way"):
        merge(make_failing_df(spark).selectExpr("id", "99L AS ts"))
    assert_same_rows(store.read("latest"), [(1, 5), (2, -9), (3, 0), (None, 2)])


def test_batches_cover_full_id_range_without_overlap(table):
    ids = [(-(2**63),), (0,), (0,), (2**63 - 1,)]
    batches = [
        collect_rows(batch_df)
        for batch_df in split_into_batches(table(ids, "id bigint"), "id", 3)
    ]
    assert batches == [ids[:1], ids[1:3], ids[3:]]


def test_scratch_tables_use_shared_folder_and_scope_deletes_only_its_own(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    unscoped_file = get_first_input_file(materialize(spark.range(1), "kept"))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1), "freed"))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))


def test_rotating_scratch_retains_last_two_steps(spark):
    scratch, files = RotatingScratch(spark), []
    for _ in range(4):
        with scratch.step():
            files.append(
                Path(
                    materialize(spark.range(1), "step")
                    .inputFiles()[0]
                    .removeprefix("file:")
                )
            )
    assert [file.exists() for file in files] == [False, False, True, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
