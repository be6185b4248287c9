"""Spark runtime helpers: scratch directories, partition sizing, caching and concurrent actions."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from troygram.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
TASK_INPUT_SETTING = "spark.troygram.fileBytesPerTask"

# Once decompressed and expanded to a full calendar, the data is about 30x its size on disk.
_DEFAULT_TASK_INPUT_SIZE = "8m"
_MAX_SAMPLED_FILES = 500

_BYTES_PER_UNIT = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}

Result = TypeVar("Result")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    scratch_dir = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return scratch_dir


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="troygram-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back so the result survives executor loss."""
    path = f"{create_scratch_dir(rows.sparkSession, prefix)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which should be tuned to the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_task_count(spark: SparkSession) -> int:
    """Return the baseline task count for a scan or shuffle under Spark's default partitioning."""
    return min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def repartition_by_input_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the size of the input files.

    Spark sizes tasks by compressed shuffle input, which is a poor estimate of the memory needed to
    sort or explode the rows. Small or non-file inputs still use Spark's default partition count.
    """
    n_tasks = estimate_task_count(rows)
    if n_tasks <= get_default_task_count(rows.sparkSession):
        return rows.repartition(*keys)
    return rows.repartition(n_tasks, *keys)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to process the input files at the target task size."""
    bytes_per_task = _parse_bytes(
        rows.sparkSession.conf.get(TASK_INPUT_SETTING, _DEFAULT_TASK_INPUT_SIZE)
    )
    return math.ceil(_estimate_input_bytes(rows) / bytes_per_task)


def _estimate_input_bytes(rows: DataFrame) -> float:
    """Return the total input file size, extrapolated from a sample if there are many files."""
    paths = sorted(map(unquote, rows.inputFiles()))
    if not paths:
        return 0
    sampled_paths = paths[:: math.ceil(len(paths) / _MAX_SAMPLED_FILES)]
    sampled_bytes = sum(
        FileSystem(rows.sparkSession, path).size(path) for path in sampled_paths
    )
    return sampled_bytes * len(paths) / len(sampled_paths)


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce a scan, since each partition builds a sketch and one task must merge them all."""
    return rows.coalesce(get_shuffle_partitions(rows.sparkSession))


def fits_broadcast(materialized: DataFrame) -> bool:
    """Return whether a materialized table's files fit within the session's broadcast threshold."""
    spark = materialized.sparkSession
    threshold = _parse_bytes(spark.conf.get(BROADCAST_SETTING))
    sizes = (
        FileSystem(spark, path).size(path)
        for path in map(unquote, materialized.inputFiles())
    )
    return all(total <= threshold for total in accumulate(sizes, initial=0))


def _parse_bytes(size: str) -> int:
    """Parse a size setting such as '10MB' or '-1' into bytes."""
    amount, unit = re.match(r"\s*(-?\d+)([kmgt]?)", size.lower()).groups()
    return int(amount) * _BYTES_PER_UNIT[unit]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that a small job does not leave executors idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
