"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects them
from executor loss, and gives the optimizer accurate sizes for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.sources.filesystem import get_fs_and_path

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_call_materializations: ContextVar[list[DataFrame]] = ContextVar("steps_of_call")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leafline-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str, keep: bool = True) -> str:
    """Return a unique path under the shared checkpoint directory.

    If ``keep`` is false, also create the directory and register it for deletion when Spark exits.
    """
    scratch_dir = f"{_get_scratch_root(spark)}/leafline-{label}-{uuid.uuid4().hex}"
    if not keep:
        fs, path = get_fs_and_path(spark, scratch_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return scratch_dir


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new scratch directory, deleted when Spark exits, and read it back."""
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(spark, "step", keep=False)
    df.write.mode("append").parquet(scratch_dir, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(scratch_dir)
    _materialized_dirs[materialized_df] = scratch_dir
    _call_materializations.get([]).append(materialized_df)
    return materialized_df


def replace_materialized(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the next iteration, then delete ``previous_df``'s scratch files."""
    materialized_df = materialize(df)
    _delete_materialized(previous_df)
    return materialized_df


def frees_its_steps(function: Callable) -> Callable:
    """Decorate ``function`` to delete its materialized intermediates when it returns.

    A DataFrame result is materialized first, so it does not depend on the deleted files.
    """

    @wraps(function)
    def wrapper(*args, **kwargs):
        token = _call_materializations.set(intermediates := [])
        try:
            result = function(*args, **kwargs)
        finally:
            _call_materializations.reset(token)
        if isinstance(result, DataFrame):
            result = materialize(result)
        for df in intermediates:
            _delete_materialized(df)
        return result

    return wrapper


def _delete_materialized(df: DataFrame) -> None:
    if scratch_dir := _materialized_dirs.pop(df, None):
        fs, path = get_fs_and_path(df.sparkSession, scratch_dir)
        fs.delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary hidden path under ``parent`` for staging files before renaming them."""
    fs, path = get_fs_and_path(
        spark, staging_dir := f"{parent}/.leafline-{uuid.uuid4().hex}"
    )
    try:
        yield staging_dir
    finally:
        fs.delete(path, True)


def enable_exchange_reuse(df: DataFrame) -> DataFrame:
    """Add an optimization barrier so that branches of one plan share ``df``'s scan and shuffles.

    Spark reuses an exchange only if the subplans below it are identical. The ``stack`` generator
    blocks branch-specific predicate pushdown and column pruning, which would make them differ.
    """
    return df.select(F.stack(F.lit(1), *df.columns).alias(*df.columns))
