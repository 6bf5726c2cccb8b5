"""End-to-end tests of the study, from archives to the final RMSE. The archives and their defects are synthetic."""

import shutil
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from halfstar import cli
from halfstar.plans import holdouts, serving, study
from halfstar.plans.selection_sql import MODEL_COMPARISON
from halfstar.sources.store import SchemaMismatchError, Store
from halfstar.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, build_zip

RATINGS = [
    (user, item, min(5.0, rating / 2 + item % 3 + user % 2), ts)
    for user, item, rating, ts in brute_force.generate_random_ratings(
        1500, n_users=300, n_items=60
    )
    if rating > 0.5
]
CATALOG = {
    item: (f"Movie {item} ({1990 + item % 4})", "ABC"[item % 3]) for item in range(55)
}


def lines(rows):
    return "\n".join("::".join(map(str, row)) for row in rows).encode()


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    outdated_movies = [(item, "Outdated (1900)", "Z") for item in range(5)]
    current_movies = [
        *outdated_movies,
        *((item, *entry) for item, entry in CATALOG.items()),
        ("id", "title", "genres"),
    ]
    invalid_ratings = [(1, 2, "NA", 3), (1, 2, 0, 3), (1, 2)]
    older_archive = build_zip(
        ("a/ratings.dat", lines(RATINGS[:500] + invalid_ratings)),
        ("a/movies.dat", lines(outdated_movies * 20)),
    )
    (folder / "9.zip").write_bytes(older_archive)
    (folder / "10.zip").write_bytes(
        build_zip(
            ("ratings.dat", lines(RATINGS[500:])), ("movies.dat", lines(current_movies))
        )
    )
    (folder / "11.zip").write_bytes(b"not a zip")
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, archive_dir, tmp_path_factory):
    """Interrupt a study in its last stage, resume it from the CLI, and return its store and result rows."""
    folder = tmp_path_factory.mktemp("study")

    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "summarize_error", interrupt)
        study.study_end_to_end(spark, archive_dir, str(folder / "out"), seed=7)
    options = {
        "archive-dir": archive_dir,
        "output-dir": folder / "out",
        "seed": 7,
        "result": folder / "rows",
    }
    cli.main(
        ["study_end_to_end", *(f"--{name}={value}" for name, value in options.items())]
    )
    return (
        Store(spark, str(folder / "out")),
        spark.read.parquet(str(folder / "rows")).collect(),
    )


def add_model_keys(rows, *splits):
    return [
        {
            **row.asDict(),
            "release_year": row.title and int(row.title[-5:-1]),
            "rating_month": datetime.fromtimestamp(row.ts, UTC).month,
        }
        for row in rows
        if row.split in splits
    ]


def test_valid_ratings_are_joined_with_latest_catalog_entry(finished):
    store, rows = finished
    assert_same_rows(
        [row[:6] for row in rows],
        [(*row, *CATALOG.get(row[1], (None, None))) for row in RATINGS],
    )
    assert collect_rows(store.read("broken_archives").select("archive_id")) == [(11,)]
    reason_counts = Counter(
        row.reason for row in store.read("rejected_lines").collect()
    )
    assert reason_counts == {"bad_number": 2, "off_scale": 1, "bad_shape": 1}


def test_restart_reruns_only_incomplete_stage(finished):
    store, _ = finished
    upstream_tables = (
        *study.PREPARATION_TABLES,
        *study.EXPLORATION_TABLES,
        *study.SPLIT_TABLES,
        *study.COMPARISON_TABLES,
    )
    n_versions = {
        name: len(store.table(name).versions())
        for name in (*upstream_tables, *study.FINAL_TABLES)
    }
    assert n_versions == dict.fromkeys(n_versions, 1)
    n_attempts = {name: len(store.root.glob(f"{name}/v*")) for name in n_versions}
    assert n_attempts == {**n_versions, "model": 2, "validation_predictions": 2}


def test_final_models_reuse_study_splits_and_are_served_from_its_store(
    spark, table, archive_dir, finished, tmp_path
):
    store, study_rows = finished
    rows = study.study_final_models(
        spark, archive_dir, store.root.path, seed=7
    ).collect()
    assert_same_rows(*([row[:8] for row in result] for result in (rows, study_rows)))
    assert len(store.table("train").versions()) == 1

    train = add_model_keys(rows, "train")
    validation = add_model_keys(rows, "validation")
    dev = add_model_keys(rows, "train", "test", "dropped")
    item_model = brute_force.fit(dev, 4.75, ["item_id"])
    residuals = [{**row, "rating": row["rating"] - item_model(row)} for row in train]
    residual_model = brute_force.fit(residuals, 4.75, brute_force.KEYS[1:4], mu=0)
    mu = sum(row["rating"] for row in train) / len(train)
    models = {
        "published": brute_force.fit(
            dev, rows[0].lam, mu=mu, ignored=("rating_month", "genres")
        ),
        "mixed": lambda row: (
            None
            if residual_model(row) is None
            else item_model(row) + residual_model(row)
        ),
        "consistent": brute_force.fit(dev, 4.75),
    }
    requests = [
        (request_id, row["user_id"], row["item_id"], row["ts"], None)
        for request_id, row in enumerate(validation)
    ]
    table(requests, SCHEMAS["score_requests"]).write.parquet(
        str(tmp_path / "score_requests.parquet")
    )
    metrics = {row.model: row for row in store.read("final_models").collect()}
    for variant, predict in models.items():
        expected = [brute_force.clamp(predict(row)) for row in validation]
        assert [row[f"prediction_{variant}"] for row in validation] == pytest.approx(
            expected
        )
        assert (metrics[variant].n, metrics[variant].n_missing) == (
            len(expected),
            expected.count(None),
        )
        model_name = None if variant == "published" else study.FINAL_MODELS[variant]
        scored_df = serving.batch_scoring(
            spark, str(tmp_path), model_dir=store.root.path, model_name=model_name
        )
        assert [row.prediction for row in sorted(scored_df.collect())] == pytest.approx(
            expected
        )


def test_separate_prepare_and_report_jobs_match_end_to_end_study(
    spark, archive_dir, finished, tmp_path
):
    store, rows = finished
    prepared_rows = study.prepare_datasets(
        spark, archive_dir, str(tmp_path), seed=7
    ).collect()
    assert_same_rows(
        *(
            [row[:6] for row in result if row.split == "validation"]
            for result in (prepared_rows, rows)
        )
    )
    assert [row.stratum for row in prepared_rows] == brute_force.assign_strata(
        [row.rating for row in prepared_rows]
    )
    quotas = {
        stratum: -(-n // 10)
        for stratum, n in Counter(row.stratum for row in prepared_rows).items()
    }
    assert Counter(row.stratum for row in prepared_rows if row.drawn) == quotas
    assert_same_rows(
        study.report_on_datasets(spark, str(tmp_path), seed=7),
        collect_rows(store.read("results")),
    )


def test_report_from_store_compares_models_on_default_split(spark, odd_dir, tmp_path):
    split_df = holdouts.train_test_split(spark, odd_dir)
    for table_name, split_name in (("ratings", "train"), ("tuning_ratings", "test")):
        split_df.filter(split_df.split == split_name).drop(
            "stratum", "split"
        ).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    shutil.copy(Path(odd_dir, "movies.parquet"), tmp_path)

    report_df = study.report_from_store(spark, odd_dir)
    assert_matches_sql(
        report_df.filter("step < 9").drop("mu"), MODEL_COMPARISON, tmp_path
    )
    tuned, final = report_df.filter("step >= 8").collect()
    assert (final.method, final.mu, final.lam) == ("Final", tuned.mu, tuned.lam)


def test_report_raises_on_schema_mismatch(spark, tmp_path):
    Store(spark, str(tmp_path)).write("dev", spark.range(1))
    with pytest.raises(SchemaMismatchError):
        study.report_on_datasets(spark, str(tmp_path))
