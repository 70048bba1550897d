"""A local Spark session configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None, app: str = "foldline") -> SparkSession:
    """Local session with adaptive execution, Arrow and the UI off.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``, where jobs materialize
    tables; on a cluster it is set by the cluster configuration instead.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.driver.memory", "8g")
               # Let the JIT compile large generated methods (multi-class scoring).
               .config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
               .config("spark.executor.extraJavaOptions", "-XX:-DontCompileHugeMethods"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
