"""Opening a corpus folder, which holds `documents.parquet` and `labels.parquet`, for a job."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import tillhouse

# Spark's default batch sizes are row counts that assume rows much smaller than documents.
TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_session(spark: SparkSession) -> None:
    """Apply `TEXT_SPARK_CONF` where unset, and let workers import an uninstalled checkout."""
    for name, value in TEXT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths.append(str(Path(tillhouse.__file__).parents[1]))
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def load_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Set up the session with `configure_session` and read the corpus documents."""
    configure_session(spark)
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def load_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `quality` labels (0 or 1) for a subset of the documents, keyed by `doc_id`."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")
