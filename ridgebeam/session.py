"""Spark session setup for jobs run from the command line."""

from pyspark.sql import SparkSession

# Applied only if not already set by the cluster or spark-submit.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams keep one state row per permit indefinitely, which is too much for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "ridgebeam") -> SparkSession:
    """Get or create the Spark session. Master, memory and folder settings come from spark-submit."""
    # Recording a Python call site for every column expression triples the time to build a wide plan.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.appName(app_name).getOrCreate()
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
