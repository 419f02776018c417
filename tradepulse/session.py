"""Session settings the jobs are designed for, applied only where the session leaves them unset.

At large scale the jobs rely on adaptive execution (runtime broadcast of small sides, split
skewed shuffle partitions, coalesced small partitions), a UTC session for time output, and a
RocksDB state store for streaming aggregation state that outgrows executor memory.

Scan sizes are targets per task. The number of shuffle partitions is not: adaptive execution
merges small partitions but doesn't split large ones for aggregates. Give
`spark.sql.shuffle.partitions` as an override of about one for each 256 MB that the largest
shuffle moves; 4,000 suits about 1 TB.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings for cluster runs: per-task targets rather than fixed partition counts.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Set each cluster setting the session has not set explicitly; returns what was set.

    Settings already chosen by the session (or in `overrides`, which win) are kept.
    """
    chosen = dict(CLUSTER_SETTINGS)
    chosen.update(overrides or {})
    applied = {}
    for key, value in chosen.items():
        if spark.conf.get(key, None) in (None, "") or (overrides and key in overrides):
            try:
                spark.conf.set(key, value)
            except AnalysisException:
                continue  # a static setting of a running session: left as the cluster set it
            applied[key] = value
    return applied
