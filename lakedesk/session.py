"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from the context, else from ``spark.checkpoint.dir``; where neither
    is set, as in local runs, a folder in the warehouse, which is shared too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    conf = conf or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def iceberg_hadoop_catalog(name: str, warehouse: str) -> dict[str, str]:
    """Session settings that register an Iceberg catalog kept in a Hadoop warehouse folder.

    Needs the Iceberg Spark runtime on the classpath; pass the result to
    ``SparkSession.builder.config(map=...)``.
    """
    return {
        f"spark.sql.catalog.{name}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{name}.type": "hadoop",
        f"spark.sql.catalog.{name}.warehouse": warehouse,
    }
