from pyspark.sql import functions as F

from halfstar import cli
from halfstar.llm import jobs
from halfstar.llm.rows import (
    SHUFFLE_CLEANUP_SETTING,
    sample_by_hash,
    deduplicate_by_id,
    materialize_and_cleanup,
)


def test_deduplicate_by_id_handles_arbitrary_columns_and_keeps_null_ids(spark):
    df = spark.sql(
        "SELECT *, map(1, n) AS row FROM VALUES (2, 1), (1, 1), (1, 1), (5, NULL), (5, NULL) AS t(n, id)"
    )
    df = df.withColumn("least.n", F.lit("mine"))
    deduplicated_df = deduplicate_by_id(df, "id")
    assert deduplicated_df.columns == df.columns
    assert sorted(deduplicated_df.collect(), key=str) == [
        (1, 1, {1: 1}, "mine"),
        *[(5, None, {1: 5}, "mine")] * 2,
    ]


def test_sample_by_hash_matches_full_sort_regardless_of_partitioning(spark):
    expected = spark.range(20_000).orderBy(F.xxhash64("id")).limit(300).collect()
    assert (
        sample_by_hash(spark.range(20_000).repartition(5), "id", 300).collect()
        == expected
    )
    assert sample_by_hash(spark.range(7), "id", 300).count() == 7


def test_materialize_and_cleanup_restores_session_config(spark):
    assert materialize_and_cleanup(spark.range(3).repartition(2), "three").count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_jobs_are_exposed_as_cli_commands():
    assert len(cli.find_jobs([jobs])) == 13
    args = cli.build_parser([jobs]).parse_args(
        ["mixing_rates", "--data-dir=corpus", "--temperature=3"]
    )
    assert (args.job, args.temperature) == (jobs.mixing_rates, 3.0)
