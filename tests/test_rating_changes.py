from halfstar.streaming.keyed_state import compute_rating_changes
from tests.support import assert_same_rows

EVENTS_SCHEMA = (
    "user_id bigint, item_id bigint, ts bigint, event_id bigint, rating double"
)
LARGE_BIGINT = 2**62 + 1


def test_user_item_pairs_sharing_a_state_row_are_updated_independently(
    spark, table, tmp_path
):
    def process_events(events):
        table(events, EVENTS_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        changes_df = compute_rating_changes(
            spark.readStream.schema(EVENTS_SCHEMA).parquet(str(tmp_path / "feed")), 1
        )
        output_rows = []
        writer = changes_df.writeStream.foreachBatch(
            lambda batch_df, _: output_rows.extend(batch_df.collect())
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
        return output_rows

    first_batch = [
        (1, 7, 5, 1, 3.0),
        (1, 7, 5, 2, 4.0),
        (2, 7, None, 3, 1.0),
        (1, LARGE_BIGINT, 5, 4, 2.0),
        (None, None, 5, 5, 0.5),
    ]
    assert_same_rows(
        process_events(first_batch),
        [(7, None, 4.0), (7, None, 1.0), (LARGE_BIGINT, None, 2.0), (None, None, 0.5)],
    )
    second_batch = [
        (1, 7, 4, 9, 1.0),
        (2, 7, -1, 0, 5.0),
        (1, LARGE_BIGINT, 6, 6, None),
        first_batch[-1],
    ]
    assert_same_rows(
        process_events(second_batch), [(7, 1.0, 5.0), (LARGE_BIGINT, 2.0, None)]
    )
