"""Helpers that the text operators share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from granary.session import work_dir

# Rows are whole documents here, so Arrow batches are kept to few rows and bytes. A
# longer text makes a batch by itself.
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = "8m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, with Arrow batches small enough for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table in the folder that all executors share."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start from the files."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
