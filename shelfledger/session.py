"""Spark session setup with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Static settings that must be set at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs repeat many stages, so cache their generated classes to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied only to keys that the cluster configuration leaves unset. These do not affect results.
TUNING_DEFAULTS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shelfledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll([*STARTUP_SETTINGS.items(), *(settings or {}).items()])
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    active_conf = spark.sparkContext.getConf()
    for key, value in TUNING_DEFAULTS.items():
        if not active_conf.contains(key):
            spark.conf.set(key, value)
    return spark
