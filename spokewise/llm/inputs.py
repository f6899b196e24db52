"""Read corpus tables and locate tokenizer files for the jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from spokewise.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split by ``doc_id``, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def resolve_tokenizer_path(path: str) -> str:
    """Return ``path`` if the file exists, otherwise resolve it relative to ``$TOKENIZER_DIR``."""
    return (
        path
        if os.path.isfile(path)
        else os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    )
