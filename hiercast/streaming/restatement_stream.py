"""Restatements read as a stream and upserted into the stored units table.

Each micro-batch is one upsert (:func:`hiercast.operators.restatements.upsert_batch`):
it rewrites only the series buckets it touches and keeps the newest version
of each series-day, so a replayed micro-batch after a restart changes
nothing.  Unusable rows go to the quarantine table by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiercast.operators import restatements
from hiercast.session import run_dir
from hiercast.sources.tables import RESTATEMENT_SCHEMA, stream_glob


def run_restatement_upserts(
    spark: SparkSession,
    source: str,
    units_path: str,
    valid_ids: DataFrame,
    days: list[int],
    buckets: int,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start (or resume) the upsert stream; returns the started query."""
    feed = spark.readStream.schema(RESTATEMENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stream_glob(source))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        restatements.upsert_batch(
            batch.sparkSession, units_path, batch, valid_ids, days, buckets, run_dir(spark, "restatement-staging"), quarantine_path
        )

    q = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="5 minutes")
    return q.start()
