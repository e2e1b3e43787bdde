"""Spark session setup for the CLI. Library functions use the session passed by the caller."""

from pyspark.sql import SparkSession

# The streaming jobs never drop late data, so their state outgrows the JVM heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking this metric would cost an extra lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RECOMMENDED_CONFIG = ROCKSDB_STATE_STORE_CONFIG | {
    # Iterative jobs repeat the same few plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "edgemate", config: dict[str, str] | None = None
) -> SparkSession:
    """Start a session; the master and shared folder come from ``spark-submit`` or ``config``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_CONFIG | (config or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: dict[str, object]) -> SparkSession:
    """Clone a session with config overrides, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
