"""Incremental removal of repeated passages from a corpus ingested in batches, without reprocessing earlier batches.

This is a persistent counterpart to the in-memory, log-structured levels of :mod:`halfstar.llm.suffix_levels`. Each
level is a sparse suffix array with materialized suffixes: the distinct fragments of one or more batches, bucketed and
sorted by anchor. A new batch is merge-joined with each level, without shuffling or sorting the level, and only
fragments that share an anchor with the batch are compared further. New fragments form a new level, and levels of
similar size are merged, so each fragment is rewritten O(log n) times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.fragments import SPELLED_SCHEMA, RepeatedWindowFinder
from halfstar.llm.repeats import MIN_BYTES, remove_repeats
from halfstar.llm.rows import (
    compute_num_chunks,
    deduplicate_by_id,
    materialize_and_cleanup,
    temp_column_name,
)
from halfstar.operators.joins import lookup
from halfstar.session import session_defaults
from halfstar.sources.filesystem import Location, escape_glob
from halfstar.sources.store import Version, VersionedFolder

# Bucket sizing only; these don't affect the result. MAX_BUCKETS is Spark's limit.
FRAGMENTS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 100_000

BUCKET_KEY = ["anchor", "part"]
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexLevel(NamedTuple):
    """Metadata for one level of the index.

    ``folder`` holds two tables: ``fragments``, and ``crowded``, which lists the skewed anchors whose fragments are
    salted into ``n_parts`` parts.
    """

    folder: str
    n_fragments: int
    n_buckets: int


class RepeatIndex:
    """A persistent index of every ``min_bytes``-byte substring ingested so far, with one version per batch.

    Fragments overlap, so the uncompressed index is about four times the size of the distinct text. Nothing is deleted
    automatically. Each version's manifest lists the levels it needs; the data of other levels can be removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_bytes: int = MIN_BYTES,
        fragments_per_bucket: int = FRAGMENTS_PER_BUCKET,
    ):
        if escape_glob(root) != root:
            raise ValueError(
                f"Spark can't write buckets to {root}, which it would take for a pattern"
            )
        self.spark = spark
        self.versions = VersionedFolder(Location(spark, root))
        self.windows = RepeatedWindowFinder(min_bytes)
        self.fragments_per_bucket = fragments_per_bucket

    def deliver(
        self, docs: DataFrame, batch_id: int, whole_characters: bool = False
    ) -> DataFrame:
        """Index a batch and return its :func:`remove_repeats` result, treating all earlier batches as preceding text.

        Document ids define the order only within a batch. Nulls and duplicate ids are handled as in
        :func:`remove_repeats`, and a batch may be empty.

        :param batch_id: zero-based sequence number, like a streaming batch id. Reusing the latest id replaces that
            batch, so a retry doesn't match its own text.
        """
        levels = self.levels_before(batch_id)
        docs = deduplicate_by_id(docs, "doc_id")
        # Fragment boundaries depend on row order, so materialize the input to keep it stable across task retries.
        texts = materialize_and_cleanup(
            docs.filter("doc_id IS NOT NULL")
            .select(F.col("text").cast("binary"))
            .dropna(),
            "delivery",
        )
        batch_fragments = materialize_and_cleanup(
            texts.mapInArrow(self.windows.spell_fragments, SPELLED_SCHEMA).distinct(),
            "fragments",
        )
        anchors = batch_fragments.select("anchor").distinct()
        with session_defaults(self.spark, SORTED_BUCKET_SCAN_CONF):
            scans = (self._scan(level, anchors) for level in levels)
            candidates = materialize_and_cleanup(
                reduce(DataFrame.union, scans, batch_fragments.limit(0)),
                "related-fragments",
            )

        earlier = candidates.selectExpr("fragment AS text")
        result = remove_repeats(
            docs, self.windows.length, whole_characters, earlier=earlier
        )
        new_fragments = materialize_and_cleanup(
            batch_fragments.join(candidates, "fragment", "anti").select(
                *batch_fragments.columns
            ),
            "new-fragments",
        )
        version = self.versions.begin(batch_id)
        version.commit(
            min_bytes=self.windows.length,
            levels=self._add(levels, new_fragments, version),
        )
        return result

    def levels_before(self, batch_id: int) -> list[IndexLevel]:
        """Return the levels that the given batch is matched against, largest first."""
        if batch_id == 0:
            return []
        manifest = self.versions.version(batch_id - 1).manifest
        if manifest["min_bytes"] != self.windows.length:
            raise ValueError(
                f"the index holds strings of {manifest['min_bytes']} bytes, not {self.windows.length}"
            )
        return [IndexLevel(*fields) for fields in manifest["levels"]]

    def _scan(self, level: IndexLevel, anchors: DataFrame) -> DataFrame:
        """Return the level's fragments whose anchor is in ``anchors``."""
        join_keys = anchors.join(self._crowded(level), "anchor", "left")
        join_keys = join_keys.selectExpr(
            "anchor", "explode(sequence(0L, coalesce(n_parts, 1) - 1)) AS part"
        )
        return (
            self._read(level)
            .join(join_keys.hint("merge"), BUCKET_KEY, "semi")
            .drop("part")
        )

    def _add(
        self, levels: Sequence[IndexLevel], fragments: DataFrame, version: Version
    ) -> list[IndexLevel]:
        """Add ``fragments`` as a new level and return the updated levels. Cascading merges share a single write."""
        levels = list(levels)
        n_fragments = fragments.count()
        if not n_fragments:
            return levels
        while (
            levels and levels[-1].n_fragments.bit_length() <= n_fragments.bit_length()
        ):
            level_to_merge = levels.pop()
            fragments = fragments.union(self._read(level_to_merge).drop("part"))
            n_fragments = n_fragments + level_to_merge.n_fragments
        n_buckets = min(
            compute_num_chunks(n_fragments, self.fragments_per_bucket) + 1, MAX_BUCKETS
        )
        level = IndexLevel(
            version.folder.path.rpartition("/")[2], n_fragments, n_buckets
        )
        self._write(level, fragments)
        return [*levels, level]

    def _write(self, level: IndexLevel, fragments: DataFrame) -> None:
        n_parts = F.ceil(F.col("n") * 8 / self.fragments_per_bucket).alias("n_parts")
        anchor_counts = fragments.groupBy("anchor").agg(F.count("*").alias("n"))
        anchor_counts.select("*", n_parts).filter("n_parts > 1").write.parquet(
            self._path(level, "crowded")
        )
        skewed_anchors = self._crowded(level)

        salted = lookup(
            fragments, skewed_anchors.drop("n"), "anchor", counts=skewed_anchors
        )
        salted = salted.selectExpr(
            "anchor",
            "pmod(xxhash64(fragment), coalesce(n_parts, 1)) AS part",
            "fragment",
        )
        writer = (
            salted.repartition(level.n_buckets, *BUCKET_KEY)
            .write.bucketBy(level.n_buckets, *BUCKET_KEY)
            .sortBy(*BUCKET_KEY)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=self._path(level, "fragments"))

    def _read(self, level: IndexLevel) -> DataFrame:
        key = ", ".join(BUCKET_KEY)
        with self._table_name() as name:
            self.spark.sql(
                f"""CREATE TABLE {name} (anchor bigint, part bigint, fragment binary) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {level.n_buckets} BUCKETS LOCATION :path""",
                args={"path": self._path(level, "fragments")},
            )
            return self.spark.table(name)

    def _crowded(self, level: IndexLevel) -> DataFrame:
        return self.spark.read.parquet(self._path(level, "crowded"))

    def _path(self, level: IndexLevel, table: str) -> str:
        return (self.versions.location / level.folder / table).qualified().path

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table leaves its files intact.
        """
        name = temp_column_name("level")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
