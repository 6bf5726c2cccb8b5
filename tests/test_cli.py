from pathlib import Path

import pytest

from halfstar import cli
from halfstar.sources.tables import read_tables

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_cli_exposes_every_job_with_typed_options():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.find_jobs())
    options = parser.parse_args(
        [
            "stratified_sample",
            "--data-dir",
            "tables",
            "--fraction",
            "0.5",
            "--seed",
            "3",
        ]
    )
    assert (options.data_dir, options.fraction, options.seed) == ("tables", 0.5, 3)


def test_readme_lists_every_job():
    assert [name for name in cli.find_jobs() if f"`{name}`" not in README] == []


def test_readme_example_runs(spark, odd_dir, capsys):
    ratings, validation, movies = read_tables(
        spark, odd_dir, "ratings", "validation_ratings", "movies"
    )
    example = README.split("```python")[1].split("```")[0]
    exec(example, {"ratings": ratings, "validation": validation, "movies": movies})
    assert "points" in capsys.readouterr().out


def test_cli_prints_job_result(spark, odd_dir, capsys):
    cli.main(["rating_histogram", "--data-dir", odd_dir])
    assert "bin_center" in capsys.readouterr().out


def test_rejects_table_with_missing_column(spark, tmp_path):
    data_dir = tmp_path / "my tables"
    spark.range(1).selectExpr("id AS item_id", "'Vorn' AS title").write.parquet(
        str(data_dir / "movies.parquet")
    )
    with pytest.raises(ValueError, match="movies lacks the columns genres"):
        cli.main(["top_titles", "--data-dir", str(data_dir)])
