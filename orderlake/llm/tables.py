"""Readers of the corpus tables and the default tokenizer folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as it is."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spare_name() -> str:
    """A name that no column of a caller's table has."""
    return f"made_{uuid.uuid4().hex}"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or, by default, in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
