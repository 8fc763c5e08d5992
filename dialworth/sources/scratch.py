"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is stored here outlives the executor that computed it, and is removed again when the
application ends.
"""

import tempfile
import uuid

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dialworth.sources import filesystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="dialworth-"))
    return configured_dir or sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, owned_dir: str) -> None:
    file_system, hadoop_path = filesystem.resolve_path(spark, owned_dir)
    file_system.deleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_file = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    _remove_at_exit(df.sparkSession, checkpoint_file.get())
    return checkpointed_df


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute an aggregate metric, such as a row count, in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def discard_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete an RDD checkpoint created by this run. Call only once nothing will read it again."""
    if checkpoint_file := rdd.getCheckpointFile():
        file_system, hadoop_path = filesystem.resolve_path(spark, checkpoint_file)
        file_system.delete(hadoop_path, True)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory accessible to all executors."""
    path = f"{get_checkpoint_dir(spark)}/dialworth-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = filesystem.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    _remove_at_exit(spark, path)
    return path


class ScratchTable:
    """A temporary Parquet table in a dedicated scratch directory.

    Slower to write than a checkpoint, but later scans benefit from column pruning, and iterative
    jobs can free the storage between iterations.
    """

    def __init__(self, df: DataFrame) -> None:
        self._spark = df.sparkSession
        self._folder = create_scratch_dir(self._spark, "table")
        df.write.parquet(f"{self._folder}/rows")
        self.rows = self._spark.read.schema(df.schema).parquet(f"{self._folder}/rows")

    def discard(self) -> None:
        file_system, hadoop_path = filesystem.resolve_path(self._spark, self._folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)
