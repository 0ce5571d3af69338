import pytest
from pyspark.sql import functions as F


def test_current_is_idempotent_and_ignores_older_deliveries(spark, odd_dir):
    from tablelearn.sources.levels import Levels
    from tablelearn.sources.observations import merge_deliveries, ObservationStore

    store = ObservationStore(spark, odd_dir)
    state = store.state()
    raw = store.raw()
    # Merging the same deliveries again, or deliveries a day older, changes nothing.
    older = raw.withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 1 DAY"))
    again = merge_deliveries(merge_deliveries(state, raw, store.levels), older, store.levels)
    cols = state.columns
    assert again.select(*cols).exceptAll(state.select(*cols)).count() == 0
    assert state.select(*cols).exceptAll(again.select(*cols)).count() == 0


def test_replay_fails_on_missing_predictor(spark, sf_small):
    from tablelearn.operators.features import FeatureLayout

    df = spark.read.parquet(f"{sf_small}/scoring_batch.parquet").drop("f03")
    with pytest.raises(ValueError):
        FeatureLayout(tuple(f"f{j:02d}" for j in range(1, 11))).replay(df, "row_id")
