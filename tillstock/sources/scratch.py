"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the
planner its true size, so that Spark broadcasts it exactly when it is small.
"""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tillstock.sources.filesystem import Location


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstock-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted when the Spark application exits."""
    return Location(spark, _get_scratch_root(spark)).new_session_folder(prefix)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet so it can be reused without recomputation."""
    path = f"{scratch_folder(df.sparkSession, prefix)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_count(
    df: DataFrame, prefix: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows, or those matching ``condition``, in the same pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    staged_df = stage(df.observe(observation, count_expr.alias("rows")), prefix)
    return staged_df, observation.get["rows"]
