"""Jobs that ingest raw zip archives and text files."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import run_concurrently
from halfstar.operators.audits import audit_archives
from halfstar.operators.catalog import enrich_with_catalog, reconcile_entries
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    UnpackedArchives,
    read_archive_folder,
)
from halfstar.sources.scratch import materialize
from halfstar.sources.store import Store
from halfstar.sources.tables import FACT_COLUMNS, read_table, small_table
from halfstar.sources.text import (
    STATUS_LOADED,
    check_rating_lines,
    list_file_names,
    parse_catalog_lines,
    parse_rating_lines,
    read_lines,
)

# Larger backlogs are loaded in multiple batches.
FILES_PER_LOAD = 20_000
LINE_ORIGIN = ("file_name", "line", "status")


def archive_lines(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the rating and catalog members of a directory of zip archives as numbered lines.

    Corrupt archives produce no lines and are recorded in the ``broken_archives`` table.
    """
    archives = UnpackedArchives(read_archive_folder(spark, archive_dir))
    Store(spark, output_dir).write("broken_archives", archives.broken())
    return archives.lines(RATINGS_MEMBER, MOVIES_MEMBER).select(
        "archive_id", "member", "line_no", "line"
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archive is corrupt, incomplete or a duplicate, and count its lines."""
    return audit_archives(read_table(spark, data_dir, "rating_archives"))


def scan_ratings(spark: SparkSession, rating_dir: str) -> DataFrame:
    """Parse a directory of rating files into four typed columns, with nulls for unparseable values."""
    return parse_rating_lines(read_lines(spark, rating_dir))


def scan_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Parse a directory of catalog files into ID, title and genres, one row per line."""
    return parse_catalog_lines(read_lines(spark, catalog_dir)).drop("line")


def load_text_files(
    spark: SparkSession,
    rating_dir: str,
    catalog_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally load rating files into a fact table, and return every line loaded or rejected so far.

    Valid lines are enriched with title and genres and appended to ``facts``; invalid lines go to ``rejected_lines``.
    Files are tracked by name, and those already in ``loaded_files`` are skipped. A catalog ID with conflicting
    entries is treated as missing from the catalog and reported in ``catalog_conflicts``.
    """
    store = Store(spark, output_dir)
    fact_table, rejected_table, manifest = map(
        store.table, ("facts", "rejected_lines", "loaded_files")
    )
    catalog_df = materialize(
        reconcile_entries(parse_catalog_lines(read_lines(spark, catalog_dir))),
        "catalog",
    )
    store.write(
        "catalog_conflicts",
        catalog_df.filter("n_entries > 1").select("item_id", "n_entries"),
    )
    # List files before reading, so that a late-arriving file is never marked as loaded without being read.
    files_df = list_file_names(spark, rating_dir)
    lines_df = read_lines(spark, rating_dir)

    for batch_id in count(manifest.next_number()):
        pending_df = (
            files_df.join(manifest.read_all(), "file_name", "anti")
            if batch_id
            else files_df
        )
        batch_files = pending_df.orderBy("file_name").limit(FILES_PER_LOAD).collect()
        if batch_files or not batch_id:
            new_lines_df = lines_df.filter(
                F.col("file_name").isin([row.file_name for row in batch_files])
            )
            checked_df = materialize(check_rating_lines(new_lines_df), "checked-lines")
            write_tasks = [
                partial(
                    fact_table.write,
                    enrich_with_catalog(
                        checked_df.filter(f"status = '{STATUS_LOADED}'"), catalog_df
                    ),
                    batch_id,
                ),
                partial(
                    rejected_table.write,
                    checked_df.filter(f"status != '{STATUS_LOADED}'").select(
                        *LINE_ORIGIN
                    ),
                    batch_id,
                ),
            ]
            run_concurrently(spark, write_tasks)
            # Commit the manifest last: a restart before this point reuses the batch ID and supersedes partial output.
            manifest.write(
                small_table(spark, batch_files, "file_name string"), batch_id
            )
        if len(batch_files) < FILES_PER_LOAD:
            all_lines_df = fact_table.read_all().unionByName(
                rejected_table.read_all(), allowMissingColumns=True
            )
            return all_lines_df.select(*LINE_ORIGIN, *FACT_COLUMNS)
