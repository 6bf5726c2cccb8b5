"""Versioned Parquet storage for job results, with atomic commits.

Nothing is overwritten or deleted. Each write goes to a new folder and is committed by writing its manifest::

    <store>/<table>/v00000002.0/part-*.parquet
    <store>/<table>/v00000002.0/_manifest.json

A job that fails midway therefore leaves the previous version readable. The suffix after the dot is the attempt number:
rewriting a version, as a restarted stream does, supersedes earlier attempts. A table supports one writer at a time.

Related tables, such as the parts of a split, are written as a commit group (``unit``). Their versions are committed
only once the group's marker file exists in ``<store>/_units``, so they all become visible atomically.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.concurrency import run_concurrently
from halfstar.sources.filesystem import Location, escape_glob
from halfstar.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

MANIFEST_FILE = "_manifest.json"
COMMIT_GROUPS_FOLDER = "_units"
VERSION_PATTERN = "v[0-9]*.[0-9]*"


class MissingVersionError(FileNotFoundError):
    """The required table version was never written or never committed."""


class SchemaMismatchError(ValueError):
    """A stored table's schema doesn't match the expected schema."""


class MixedVersionsError(RuntimeError):
    """Tables that must be read together belong to different commit groups."""


@dataclass(frozen=True)
class Version:
    number: int
    folder: Location
    unit: str | None = None

    @cached_property
    def manifest(self) -> dict[str, Any]:
        return json.loads((self.folder / MANIFEST_FILE).read_text())

    def commit(self, **manifest: Any) -> None:
        """Write the manifest, making the version visible or staging it for its commit group. Call this last."""
        (self.folder / MANIFEST_FILE).create_text(
            json.dumps({**manifest, "unit": self.unit})
        )

    def is_complete(self) -> bool:
        if not (self.folder / MANIFEST_FILE).exists():
            return False
        group_id = self.manifest.get("unit")
        return (
            group_id in (None, self.unit)
            or (self.folder.parent.parent / COMMIT_GROUPS_FOLDER / group_id).exists()
        )


class VersionedFolder:
    """A folder of versions of any file-based artifact, numbered consecutively from 0.

    :param unit: the id of the open commit group. New versions belong to it, and its staged versions are readable here.
    """

    def __init__(self, location: Location, unit: str | None = None):
        self.location = location
        self.spark = location.spark
        self.unit = unit

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(filter(None, map(self._complete, range(self.next_number()))))

    def newest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version, or None. If ``before`` is given, consider only lower version numbers."""
        end = (
            _find_first_missing_version(lambda number: self._version(number, 0))
            if before is None
            else before
        )
        return next(filter(None, map(self._complete, reversed(range(end)))), None)

    def version(self, number: int | None = None) -> Version:
        """Return a committed version, by default the latest."""
        version = self.newest() if number is None else self._complete(number)
        if not version:
            description = "version" if number is None else f"version {number}"
            raise MissingVersionError(
                f"{self.location.path} has no complete {description}"
            )
        return version

    def next_number(self) -> int:
        latest = self.newest()
        return latest.number + 1 if latest else 0

    def begin(self, number: int | None = None) -> Version:
        """Return a new write attempt, with an unused folder, for the given version or by default the next one."""
        if number and not self._version(number - 1, 0).folder.exists():
            raise MissingVersionError(
                f"{self.location.path} lacks the version before {number}"
            )
        number = self.next_number() if number is None else number
        return self._version(
            number, _find_first_missing_version(partial(self._version, number))
        )

    def _version(self, number: int, attempt: int) -> Version:
        return Version(number, self.location / f"v{number:08d}.{attempt}", self.unit)

    def _complete(self, number: int) -> Version | None:
        get_attempt = partial(self._version, number)
        return next(
            filter(
                Version.is_complete,
                map(
                    get_attempt,
                    reversed(range(_find_first_missing_version(get_attempt))),
                ),
            ),
            None,
        )


def _find_first_missing_version(get_version: Callable[[int], Version]) -> int:
    """Return the first index whose folder doesn't exist, using exponential search (O(log n) existence checks)."""
    low, high = 0, 0
    while get_version(high).folder.exists():
        low, high = high + 1, 2 * high + 1
    return bisect_left(
        range(high), True, low, key=lambda index: not get_version(index).folder.exists()
    )


class Table(VersionedFolder):
    """A versioned Parquet table. Versions are either full snapshots (:meth:`read`) or appends (:meth:`read_all`)."""

    def write(
        self,
        df: DataFrame,
        number: int | None = None,
        options: Mapping[str, Any] | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Write a version with the given Parquet options, record ``metadata`` in its manifest, and read it back."""
        version = self.begin(number)
        df.write.options(**options or {}).parquet(version.folder.path)
        version.commit(schema=df.schema.jsonValue(), **metadata)
        log.info("wrote %s", version.folder.path)
        return self.scan(version)

    def read(self, number: int | None = None) -> DataFrame:
        return self.scan(self.version(number))

    def read_all(self) -> DataFrame:
        """Read all committed versions. Only rewritten versions are listed here; Spark discovers the rest by glob."""
        latest = self.version()
        latest_folder = latest.folder.path.rpartition("/")[2]
        rewritten_folders = sorted(
            (
                path.split("/")[0]
                for path in self.location.glob(f"v[0-9]*.[1-9]*/{MANIFEST_FILE}")
            ),
            key=len,
        )
        latest_attempts = {
            folder_name.partition(".")[0]: folder_name
            for folder_name in [*rewritten_folders, latest_folder]
            if folder_name <= latest_folder
        }
        # Filtering on the file path prunes files from other attempts before they are opened.
        folder_col = F.element_at(F.split("_metadata.file_path", "/"), -2)
        is_only_attempt = (
            folder_col.endswith(".0")
            & (folder_col < latest_folder)
            & ~F.substring_index(folder_col, ".", 1).isin(*latest_attempts)
        )
        return self.scan(latest, VERSION_PATTERN).filter(
            is_only_attempt | folder_col.isin(*latest_attempts.values())
        )

    def scan(self, version: Version, pattern: str | None = None) -> DataFrame:
        """Read a version. If ``pattern`` is given, read all matching folders using that version's schema."""
        path = (
            f"{escape_glob(self.location.path)}/{pattern}"
            if pattern
            else escape_glob(version.folder.path)
        )
        return self.spark.read.schema(
            StructType.fromJson(version.manifest["schema"])
        ).parquet(path)


class Store:
    """A folder of named tables.

    :param root: the root folder; defaults to a new folder in scratch space.
    :param stamp: a fingerprint of the run's inputs and settings, recorded with each table that the store writes.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, stamp: str | None = None
    ):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "store"))
        self.stamp = stamp
        self._unit: str | None = None

    def table(self, name: str) -> Table:
        return Table(self.root / name, self._unit)

    @contextmanager
    def unit(self) -> Iterator[Store]:
        """Open a commit group, yielding a store whose writes are committed atomically only if the block succeeds.

        Until then, the writes are visible only through the yielded store. A nested group joins the outer one.
        """
        if self._unit:
            yield self
            return
        group_store = Store(self.spark, self.root.path, self.stamp)
        group_store._unit = uuid.uuid4().hex
        yield group_store
        (self.root / COMMIT_GROUPS_FOLDER / group_store._unit).create_text("")

    def read(self, name: str, *accepted_schemas: str) -> DataFrame:
        """Read the latest version of a table. If schemas are given, it must match one of them exactly."""
        return self.read_together([name], *accepted_schemas)[name]

    def read_together(
        self, names: Sequence[str], *accepted_schemas: str
    ) -> dict[str, DataFrame]:
        """Like :meth:`read`, but for several tables. Raises if they belong to different commit groups."""
        expected_schemas = {
            StructType.fromDDL(ddl).simpleString() for ddl in accepted_schemas
        }
        tables, group_ids = {}, set()
        for name in names:
            version = self.table(name).version()
            tables[name] = self.table(name).scan(version)
            if (
                expected_schemas
                and (actual_schema := tables[name].schema.simpleString())
                not in expected_schemas
            ):
                raise SchemaMismatchError(
                    f"table {name} holds {actual_schema} instead of {accepted_schemas[0]}"
                )
            group_ids.add(version.manifest.get("unit"))
        if len(group_ids) > 1:
            raise MixedVersionsError(
                f"the tables {', '.join(names)} in {self.root.path} weren't written together"
            )
        return tables

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table and read it back."""
        return self.table(name).write(df, stamp=self.stamp)

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write several tables in one commit group. Pass a callable if building a DataFrame triggers Spark actions."""

        def write_table(unit: Store, name: str) -> DataFrame:
            df_or_factory = tables[name]
            return unit.write(
                name,
                (
                    df_or_factory
                    if isinstance(df_or_factory, DataFrame)
                    else df_or_factory()
                ),
            )

        with self.unit() as unit:
            return dict(
                zip(
                    tables,
                    run_concurrently(
                        self.spark,
                        [partial(write_table, unit, name) for name in tables],
                    ),
                )
            )

    def has_finished(self, names: Sequence[str]) -> bool:
        """Return whether every table has a committed version and the latest one matches this store's ``stamp``."""
        if self.stamp is None:
            return False
        versions = (self.table(name).newest() for name in names)
        return all(
            version and version.manifest.get("stamp") == self.stamp
            for version in versions
        )
