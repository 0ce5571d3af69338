"""Observation ingest: raw deliveries to one current, validated row per obs_id.

Deliveries of an observation may repeat exactly, arrive late, or be revised
by a later delivery with the same obs_id. The *current* version of an
observation is its delivery with the greatest ``ingested_at``; rows equal in
``(obs_id, ingested_at)`` are copies of one delivery. The current version is
then validated: an observation whose current delivery fails validation goes
to quarantine with its reason, and an older valid delivery never stands in
for it.

The latest-delivery step is a hash aggregation keyed by ``obs_id`` with
map-side partial aggregation (``max_by``), so a source that sends a large
share of all rows does not concentrate work in one task: the key is the
observation, not the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import finite
from ..session import fingerprint, path_exists, store_dir
from .levels import Levels, normalise_label
from .tables import FEATURES, OBSERVATIONS_SCHEMA, read_table, table_path

COLUMNS = [f.name for f in OBSERVATIONS_SCHEMA.fields]

MISSING_FEATURE = "missing_feature"
NON_FINITE_FEATURE = "non_finite_feature"
NEGATIVE_WEIGHT = "negative_weight"


def rejection_reason() -> Column:
    """First failing check of a delivery, or null when it is valid."""
    any_null = F.lit(False)
    any_nonfinite = F.lit(False)
    for f in FEATURES:
        any_null = any_null | F.col(f).isNull()
        any_nonfinite = any_nonfinite | ~finite(f)
    return (
        F.when(any_null, F.lit(MISSING_FEATURE))
        .when(any_nonfinite, F.lit(NON_FINITE_FEATURE))
        .when(F.coalesce(F.col("weight") < 0, F.lit(False)), F.lit(NEGATIVE_WEIGHT))
    )


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """One row per obs_id: its delivery with the greatest ingested_at."""
    payload = [c for c in COLUMNS if c != "obs_id"]
    return raw.groupBy("obs_id").agg(
        F.max_by(F.struct(*payload), "ingested_at").alias("d")
    ).select("obs_id", *[F.col("d")[c].alias(c) for c in payload])


def with_state_columns(latest: DataFrame, levels: Levels) -> DataFrame:
    """Normalise labels against the declared levels and attach the reason."""
    return latest.withColumn("label", levels.restrict(normalise_label("label"))).withColumn(
        "reason", rejection_reason()
    )


def merge_deliveries(state: DataFrame, batch: DataFrame, levels: Levels) -> DataFrame:
    """Upsert a batch of raw deliveries into a state of latest deliveries.

    The state holds one row per obs_id (valid or not) with its reason.
    Deliveries older than the stored one change nothing; equal timestamps
    are copies of the stored delivery. The merge is idempotent.
    """
    incoming = with_state_columns(latest_deliveries(batch.select(*COLUMNS)), levels)
    cols = COLUMNS + ["reason"]
    both = state.select(*cols).unionByName(incoming.select(*cols))
    payload = [c for c in cols if c != "obs_id"]
    return both.groupBy("obs_id").agg(
        F.max_by(F.struct(*payload), "ingested_at").alias("d")
    ).select("obs_id", *[F.col("d")[c].alias(c) for c in payload])


class ObservationStore:
    """Materialised ingest state for one observations input.

    The state table (one row per obs_id, latest delivery, with its rejection
    reason) is written once per input version under the session's store and
    read back by every job, which cuts lineage and avoids recomputing the
    deduplication for each model.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        fp = fingerprint(
            spark, table_path(folder, "observations"), table_path(folder, "label_levels")
        )
        self.path = f"{store_dir(spark)}/observations/{fp}/state"
        self._levels: Levels | None = None

    @property
    def levels(self) -> Levels:
        if self._levels is None:
            self._levels = Levels.from_table(read_table(self.spark, self.folder, "label_levels"))
        return self._levels

    def raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "observations")

    def state(self) -> DataFrame:
        if not path_exists(self.spark, self.path + "/_SUCCESS"):
            built = with_state_columns(latest_deliveries(self.raw()), self.levels)
            built.write.mode("overwrite").parquet(self.path)
        return self.spark.read.parquet(self.path)

    def current(self) -> DataFrame:
        """Valid current rows, the training table of every model job."""
        return self.state().filter(F.col("reason").isNull()).select(*COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.state().filter(F.col("reason").isNotNull()).select(
            "obs_id", "ingested_at", "reason"
        )


def ingest_audit(raw: DataFrame) -> DataFrame:
    """Per-source counts of what the ingest saw.

    Copies share ``(obs_id, ingested_at)``, so distinct deliveries are the
    distinct pairs. The raw rows are shuffled once by obs_id; the pair and
    observation aggregations reuse that partitioning, and the final per-source
    aggregation is partial (map-side) so a hot source costs no more than others.
    """
    late = F.col("ingested_at") > F.col("recorded_at") + F.expr("INTERVAL 24 HOURS")
    pairs = (
        raw.repartition("obs_id")
        .groupBy("obs_id", "ingested_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("source_id").alias("source_id"),
            F.first(late.cast("int")).alias("late"),
            F.first(F.struct(rejection_reason().alias("reason"))).alias("r"),
        )
    )
    per_obs = pairs.groupBy("obs_id").agg(
        F.first("source_id").alias("source_id"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum("late").alias("late"),
        F.max_by(F.col("r"), "ingested_at")["reason"].alias("current_reason"),
    )
    return (
        per_obs.groupBy("source_id")
        .agg(
            F.sum("rows").alias("deliveries"),
            (F.sum("rows") - F.sum("pairs")).alias("exact_repeats"),
            (F.sum("pairs") - F.count(F.lit(1))).alias("revisions"),
            F.sum("late").cast("bigint").alias("late"),
            F.count(F.lit(1)).alias("observations"),
            F.count_if(F.col("current_reason").isNotNull()).alias("rejected"),
        )
        .withColumn("current", F.col("observations") - F.col("rejected"))
    )


def feature_quality(current_or_latest: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: counts of null, NaN and infinite cells and whether it is usable.

    One aggregation pass computes all counts; the per-column rows are then
    produced with ``stack`` on the single-row result.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(F.isnan(col)).alias(f"{c}__nan"),
            F.count_if(col == F.lit(float("inf"))).alias(f"{c}__pinf"),
            F.count_if(col == F.lit(float("-inf"))).alias(f"{c}__ninf"),
        ]
    wide = current_or_latest.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__null`, `{c}__nan`, `{c}__pinf`, `{c}__ninf`" for c in columns
    )
    long = wide.selectExpr(
        "n",
        f"stack({len(columns)}, {stack_args}) as (column_name, n_null, n_nan, n_pos_inf, n_neg_inf)",
    )
    usable = (F.col("n") - F.col("n_null") - F.col("n_nan") - F.col("n_pos_inf") - F.col("n_neg_inf")) >= 2
    long = long.withColumn("numeric", F.lit(True)).withColumn("ok", F.col("numeric") & usable)
    from pyspark.sql import Window

    everything = Window.partitionBy(F.lit(0))
    has_predictor = F.lit(len(columns) > 1)
    return long.withColumn(
        "table_ok", F.min(F.col("ok").cast("int")).over(everything).cast("boolean") & has_predictor
    ).select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        F.col("n_null").cast("bigint").alias("n_null"),
        F.col("n_nan").cast("bigint").alias("n_nan"),
        F.col("n_pos_inf").cast("bigint").alias("n_pos_inf"),
        F.col("n_neg_inf").cast("bigint").alias("n_neg_inf"),
        "numeric",
        "ok",
        "table_ok",
    )
