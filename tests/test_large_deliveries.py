from halfstar.operators import upsert
from halfstar.sources.store import Store
from tests.support import assert_same_rows, settings


def test_upsert_too_large_to_broadcast_skips_merging_most_unaffected_rows(
    spark, tmp_path, monkeypatch
):
    target_table = Store(spark, str(tmp_path)).table("latest")
    target_table.write(
        spark.range(0, 9000, 1, 2).selectExpr("nullif(id, 0) AS id", "1L AS ts")
    )
    changes_df = spark.range(0, 10_000, 10, 2).selectExpr(
        "int(nullif(id, 0)) AS id", "IF(id % 20 = 0, 2L, 0L) AS ts"
    )
    original_fn = upsert.greatest_per_key
    merged_counts = []
    monkeypatch.setattr(
        upsert,
        "greatest_per_key",
        lambda df, *args: merged_counts.append(df.count()) or original_fn(df, *args),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        result_df = upsert.upsert(target_table, changes_df, ["id"], ["ts"])
    ids = [*range(9000), *range(9000, 10_000, 10)]
    assert_same_rows(
        result_df, [(n or None, 2 if n % 20 == 0 else int(n < 9000)) for n in ids]
    )
    assert merged_counts[0] < 3000
