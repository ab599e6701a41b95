"""Fitted models kept under the shared folder, so that no job fits the same model twice.

A model is found by its settings and by a digest of the rows it was fitted to.
It is saved in a folder of its own and then named by a small table, so a model
that is half written is never read.
"""

from __future__ import annotations

import hashlib
import pickle
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, functions as F

from loadledger.ml.tuning import TunedModel
from loadledger.session import job_dir
from loadledger.sources.tables import read_written


def rows_digest(rows: DataFrame) -> str:
    """A digest of the rows of a table in any order, from its columns' texts."""
    row = F.xxhash64(*[F.col(c).cast("string") for c in rows.columns])
    other = F.xxhash64(F.lit(1), *[F.col(c).cast("string") for c in rows.columns])
    total = rows.agg(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.sum(other.cast("decimal(38,0)"))).first()
    return " ".join(map(str, total))


def _name(rows: DataFrame, settings: str) -> str:
    key = hashlib.sha256(f"{settings}\n{rows_digest(rows)}".encode()).hexdigest()
    return f"{job_dir(rows.sparkSession, 'models')}/{key}"


def stored_model(rows: DataFrame, settings: str, fit: Callable[[DataFrame], MLWritable]) -> MLWritable:
    """The model that ``fit`` gives for ``rows``, from the store if it was fitted before.

    ``settings`` tells models apart that are fitted to the same rows.
    """
    spark, name = rows.sparkSession, _name(rows, settings)
    if (known := read_written(spark, name)) is not None and (first := known.first()) is not None:
        return PipelineModel.load(first.path).stages[0]
    model = fit(rows)
    path = f"{job_dir(spark, 'models')}/{uuid.uuid4().hex}"
    PipelineModel([model]).save(path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("ignore").parquet(name)
    return model


def stored_trees(rows: DataFrame, settings: str, fit: Callable[[DataFrame], TunedModel]) -> TunedModel:
    """As :func:`stored_model`, for a model of trees, which is small enough for one cell of its table."""
    spark, name = rows.sparkSession, _name(rows, settings)
    if (known := read_written(spark, name)) is not None and (first := known.first()) is not None:
        return pickle.loads(first.model)
    model = fit(rows)
    spark.createDataFrame([(pickle.dumps(model),)], "model binary").coalesce(1).write.mode("ignore").parquet(name)
    return model
