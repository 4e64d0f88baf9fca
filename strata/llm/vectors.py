"""Shared helpers for embeddings: which vectors count, and matrices from Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table as ``vec_id, label, embedding``."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return df.select("vec_id", "label", "embedding")


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    """A list column whose lists are equally long, as rows of doubles."""
    values = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(table.num_rows, -1)


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))
