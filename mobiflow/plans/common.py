"""Shared pieces of the jobs: input loading and work folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mobiflow.session import scratch_path
from mobiflow.sources.files import Fs
from mobiflow.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str, verify: bool = False) -> DataFrame:
    return read_table(spark, data_dir, name, verify)


def work_dir(spark: SparkSession, label: str) -> str:
    """Create and return a new folder under the shared work folder."""
    path = scratch_path(spark, label)
    fs = Fs(spark, path)
    fs.fs.mkdirs(fs.path(path))
    return path
