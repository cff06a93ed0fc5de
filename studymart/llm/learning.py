"""Shared classifier utilities: bounded training samples, sparse matrices and an optimiser."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, create_map, lit, pmod, xxhash64

from studymart.llm.texts import sizes_to_bounds, list_array, struct_array

SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"
MAX_CLASSES = 256


def _sampling_key() -> Column:
    """Hash ``doc_id`` to [0, 1) so that sampling is deterministic across task retries."""
    return pmod(xxhash64(col("doc_id").cast("long")), 2**52) / 2**52


def downsample(df: DataFrame, limit: int, label_col: str | None = None) -> DataFrame:
    """Sample about ``limit`` rows with a non-null id, stratified equally by ``label_col``."""
    df = df.filter(col("doc_id").isNotNull())
    stratum = col(label_col) if label_col else lit("all")
    counts = df.groupBy(stratum).count().take(MAX_CLASSES + 1)
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has over {MAX_CLASSES} values")
    if not counts:
        return df
    rates = [
        lit(item) for value, n in counts for item in (value, limit / len(counts) / n)
    ]
    return df.filter(_sampling_key() < create_map(*rates)[stratum])


def sample_at_most(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows in a pseudorandom order independent of partitioning."""
    return df.orderBy(_sampling_key(), xxhash64(*df.columns)).limit(limit)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labels and broadcast-join them to their documents' ``text``."""
    sampled_labels = sample_at_most(downsample(labels, limit).distinct(), limit)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format, with row ``i`` stored at ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> SparseRows:
        columns, values = rows.combine_chunks().flatten()
        bounds = sizes_to_bounds(columns.value_lengths().to_numpy())
        return cls(columns.flatten().to_numpy(), values.flatten().to_numpy(), bounds)

    def to_arrow(self) -> pa.StructArray:
        return struct_array(
            columns=list_array(self.columns.astype(np.int32), self.bounds),
            values=list_array(self.values.astype(np.float32), self.bounds),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[index], self.bounds[index + 1])
        return self.columns[entries], self.values[entries]

    def select(self, row_mask: np.ndarray) -> SparseRows:
        entry_mask = row_mask[self.owners]
        bounds = sizes_to_bounds(np.diff(self.bounds)[row_mask])
        return SparseRows(self.columns[entry_mask], self.values[entry_mask], bounds)

    def unit_length(self) -> SparseRows:
        norms = np.sqrt(np.bincount(self.owners, self.values**2, len(self)))
        return SparseRows(self.columns, self.values / norms[self.owners], self.bounds)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        products = self.values * weights[self.columns]
        return np.bincount(self.owners, products, len(self)).astype(float)

    def transposed_dot(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.owners], n_columns
        )


class Adam:
    """An Adam optimiser that updates a parameter array in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._n_steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float, l1: float = 0.0) -> None:
        """Apply one Adam update, followed by a proximal step for the ``l1`` penalty."""
        self._n_steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = learning_rate / (
            np.sqrt(self._square / (1 - 0.99**self._n_steps)) + 1e-12
        )
        updated = self._parameters - step_size * self._mean / (1 - 0.9**self._n_steps)
        self._parameters[...] = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1, 0
        )
