"""Embeddings as columns and as matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, concat, expr, lit, size


def is_valid_embedding() -> Column:
    """Whether ``embedding`` has a direction: all its components are finite, and not all zero."""
    finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return expr(f"({finite} AND exists(embedding, x -> x != 0)) IS TRUE")


def pad_embeddings(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Fill each ``embedding`` up with zeros."""
    zero = lit(0).cast(vectors.schema["embedding"].dataType.elementType)
    zeros = array_repeat(zero, dimensions - size("embedding"))
    return vectors.withColumn("embedding", concat("embedding", zeros))


def as_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """At least one embedding, all of one length, as rows of doubles."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def lengths(matrix: np.ndarray) -> np.ndarray:
    """The length of each row, none of them zero, even if its square is too small or large."""
    scales = np.abs(matrix).max(axis=1)
    return scales * np.linalg.norm(matrix / scales[:, None], axis=1)


def as_unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """``as_matrix`` with rows of length one. They are scaled first, so no square overflows."""
    matrix = as_matrix(embeddings)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
