"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardgauge.config import require
from cardgauge.sources.files import Location

_owned_scratch_folders: set[str] = set()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder shared by all executors and return its URI. It is deleted on application exit."""
    folder = Location(
        spark, f"{_get_shared_scratch_root(spark)}/cardgauge-{uuid4().hex}"
    )
    folder.make_temporary_folder()
    _owned_scratch_folders.add(folder.absolute())
    return folder.absolute()


def is_own_scratch(location: Location) -> bool:
    """Return whether ``location`` is inside a folder that this process created with ``scratch_folder``."""
    return location.absolute().startswith(
        tuple(f"{folder}/" for folder in _owned_scratch_folders.copy())
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in scratch space and read it back.

    Unlike a cache, the staged copy survives executor loss, truncates the lineage, and lets each
    reader scan only the columns it needs.
    """
    folder = scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder}/rows")
    staged_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _staged_paths[staged_df] = folder
    return staged_df


def restage(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Stage ``df``, then delete any staged files of ``previous_df`` so that chained calls keep only one copy."""
    staged_df = stage(df)
    if folder := _staged_paths.pop(previous_df, None):
        Location(df.sparkSession, folder).remove_temporary_folder()
    return staged_df


def stage_and_count(df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Stage ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    staged_df = stage(
        df.observe(observation, F.expr(f"count_if({condition}) AS matching"))
    )
    return staged_df, observation.get["matching"]


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    is_local_mode = sc.master.startswith("local")
    require(
        is_local_mode, "set spark.checkpoint.dir to a folder that all executors share"
    )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardgauge-"))
    return sc.getCheckpointDir()
