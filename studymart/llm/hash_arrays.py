"""Lookup tables from 64-bit hashes to counters, stored as sorted arrays that workers memory-map.

A table has one Arrow file per hash range, written by the task that aggregated that range.
Memory-mapped files live in the page cache, so workers on the same machine share one copy and load
only the pages they access.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from studymart.llm.packets import deduplicate_records
from studymart.llm.texts import sizes_to_bounds, list_array, is_run_start
from studymart.sources import files
from studymart.sources.scratch import new_scratch_path

# A hash's top 16 bits select the shard, and the next 16 a bucket (run) in it. Neither is stored.
MAX_SHARDS = _N_RUNS = 1 << 16


@dataclass(frozen=True)
class ModelFolder:
    """A model directory in shared storage. Executors map a local copy unless it is mounted."""

    uri: str

    @classmethod
    def create(cls, spark: SparkSession, label: str) -> ModelFolder:
        uri = files.qualify_path(spark, new_scratch_path(spark, label))
        files.make_folder(spark, uri)
        return cls(uri)

    @property
    def _is_mounted(self) -> bool:
        return self.uri.startswith("file:")

    def write(self, name: str, arrays: dict[str, np.ndarray]) -> None:
        """Write a file atomically so that task retries are safe."""
        uri = self.uri.removeprefix("file:").replace("s3a://", "s3://")
        fs, folder = FileSystem.from_uri(uri)
        batch = pa.record_batch(
            {key: list_array(a, [0, len(a)]) for key, a in arrays.items()}
        )
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, f"{folder}/{name}")

    def publish(self, spark: SparkSession) -> None:
        """Make the completed directory available to memory-map on current and future executors."""
        if not self._is_mounted:
            spark.sparkContext.addFile(self.uri, recursive=True)

    def local_path(self, name: str) -> str:
        if self._is_mounted:
            return f"{self.uri.removeprefix('file:')}/{name}"
        return SparkFiles.get(f"{PurePosixPath(self.uri).name}/{name}")


@lru_cache(maxsize=1 << 14)
def _memory_map_arrays(path: str) -> dict[str, np.ndarray]:
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _get_run_index(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).view(np.int64) & (_N_RUNS - 1)


@dataclass(frozen=True)
class ShardedCounterTable:
    """A sharded table that stores ``n_counters`` non-negative integers per key.

    Keys are truncated to the ``stored_as`` dtype. With 32 bits and a million keys per shard, the
    false positive rate is 4 in a billion. Counter rows are deduplicated within each shard.
    """

    folder: ModelFolder
    name: str
    n_shards: int
    n_counters: int
    stored_as: type = np.uint32

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 48).view(np.int64) * self.n_shards >> 16

    def write_shard(self, shard: int, keys: np.ndarray, counters: np.ndarray) -> None:
        """Write a shard. ``keys`` must be distinct, and ``counters`` has one column per key."""
        buckets = _get_run_index(keys)
        remainders = keys.astype(self.stored_as)
        order = np.argsort(remainders)
        order = order[np.argsort(buckets[order].astype(np.uint16), kind="stable")]
        rows = np.ascontiguousarray(_downcast(counters).T)
        row_bytes = (
            rows.ravel()
            .view(np.uint8)
            .reshape(len(keys), rows.itemsize * self.n_counters)
        )
        values, codes = deduplicate_records(row_bytes)
        arrays = {
            "runs": _downcast(sizes_to_bounds(np.bincount(buckets, minlength=_N_RUNS))),
            "keys": remainders[order],
            "codes": _downcast(codes)[order],
            "values": values.ravel().view(rows.dtype),
        }
        self.folder.write(f"{self.name}-{shard}.arrow", arrays)

    def _shard(self, shard: int) -> dict[str, np.ndarray]:
        return _memory_map_arrays(self.folder.local_path(f"{self.name}-{shard}.arrow"))

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first counter and the key count of each distinct counter row in a shard."""
        arrays = self._shard(shard)
        return arrays["values"][:: self.n_counters].astype(np.int64), np.bincount(
            arrays["codes"]
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a counter column per distinct key (0 if missing) and each key's column index."""
        query_keys, column_indices = np.unique(keys, return_inverse=True)
        counters = np.zeros((self.n_counters, len(query_keys)), np.int64)
        shards = self.shard_of(query_keys)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(shards)).tolist(), len(query_keys)]
        ):
            arrays = self._shard(int(shards[start]))
            if len(arrays["keys"]):
                counters[:, start:end] = self._search(arrays, query_keys[start:end])
        return counters, column_indices

    def _search(
        self, arrays: dict[str, np.ndarray], query_keys: np.ndarray
    ) -> np.ndarray:
        """Fetch counters by a vectorised binary search of each bucket for the last key <= query."""
        keys = arrays["keys"]
        buckets = _get_run_index(query_keys)
        remainders = query_keys.astype(self.stored_as)
        position = arrays["runs"][buckets].astype(np.int64)
        size = arrays["runs"][buckets + 1].astype(np.int64) - position
        while (half := size >> 1).any():
            position += half * (keys.take(position + half, mode="clip") <= remainders)
            size -= half
        is_found = (size > 0) & (keys.take(position, mode="clip") == remainders)
        values = arrays["values"].reshape(-1, self.n_counters)
        return (
            values.take(arrays["codes"].take(position, mode="clip"), axis=0).T
            * is_found
        )
