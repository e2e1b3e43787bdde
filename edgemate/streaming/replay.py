"""Backfill a streaming job from a table of historical input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, percentile_approx

from edgemate import settings
from edgemate.session import ROCKSDB_STATE_STORE_CONFIG, clone_session
from edgemate.sources import folders
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob

DEFAULT_NUM_DELIVERIES = 3


def with_delivery(
    table: DataFrame,
    folder: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
    arrival: str = "xxhash64(*)",
) -> tuple[DataFrame, int]:
    """Return ``table`` with a zero-based ``delivery`` column, and the number of deliveries.

    Rows are split into roughly equal ranges of the integer SQL expression ``arrival``. The first
    call stores the bounds in ``folder`` so that a restarted job splits the table the same way.
    """
    bounds_table = VersionedTable(
        table.sparkSession, f"{folder}/delivery_bounds", "ends ARRAY<BIGINT>"
    )
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    arrivals_df = table.withColumn("arrival", expr(arrival))
    bounds_table.upsert(
        0, arrivals_df.agg(percentile_approx("arrival", quantiles).alias("ends"))
    )
    upper_bounds = bounds_table.read().first().ends or []
    delivery_sql = " + ".join(
        ["0", *(f"int(arrival > {bound})" for bound in upper_bounds[:-1])]
    )
    return arrivals_df.withColumn("delivery", expr(delivery_sql)).drop("arrival"), len(
        upper_bounds
    )


def _create_stream_session(spark: SparkSession, row_count: int) -> SparkSession:
    """Clone the session with the number of state partitions sized for the data.

    Spark never coalesces state partitions, and each one commits its own files in every batch.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // settings.task_rows(spark)
    )
    overrides = {
        settings.SHUFFLE_PARTITIONS: min(
            num_partitions, settings.shuffle_partitions(spark)
        )
    }
    return clone_session(
        spark, ROCKSDB_STATE_STORE_CONFIG | spark.conf.getAll | overrides
    )


def replay(
    job: StreamJob,
    table: DataFrame,
    arrival: str = "xxhash64(*)",
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay a table through the job's ``inbox`` folder, one delivery at a time.

    The job runs after each delivery until it has caught up, so every batch but the first resumes
    from the checkpoint. An interrupted replay is safe to rerun: it completes the in-progress batch
    and writes only the missing deliveries.
    """
    spark, inbox = job.spark, f"{job.folder}/inbox"
    folders.mkdirs(spark, inbox)
    reader = _create_stream_session(spark, table.count()).readStream.schema(
        table.schema
    )
    stream = reader.parquet(inbox, recursiveFileLookup=True)
    deliveries_df, count = with_delivery(table, job.folder, num_deliveries, arrival)
    missing = [i for i in range(count) if not folders.exists(spark, f"{inbox}/{i:05d}")]
    if len(missing) < count:
        job.catch_up(stream)
    with folders.TemporaryFolder(spark, job.folder, "_deliveries") as staging_path:
        deliveries_df.filter(col("delivery").isin(missing)).write.partitionBy(
            "delivery"
        ).parquet(staging_path)
        for delivery in missing:
            if folders.exists(
                spark, partition_path := f"{staging_path}/delivery={delivery}"
            ):
                folders.move(spark, partition_path, f"{inbox}/{delivery:05d}")
                job.catch_up(stream)
