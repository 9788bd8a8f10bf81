"""Batch inference with user-supplied models: Spark ML pipelines or pickled estimators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pandas_udf, struct, when

from liftwatch.operators.filling import impute_with_well_mean, with_well_means
from liftwatch.schema import SENSOR_HEADERS, SHORT_CODES
from liftwatch.settings import PICKLE_BYTES
from liftwatch.sources.storage import exists

PICKLE_SUFFIXES = (".pkl", ".pickle")

_COLUMN_BY_ALIAS = {
    alias: name
    for aliases in (SENSOR_HEADERS, SHORT_CODES)
    for name, alias in aliases.items()
}

# Adds an ``outputs`` struct column to a DataFrame that has a ``features`` struct column.
PredictFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredModel:
    """Adapts a saved single-output model to the `NeighbourModel` interface.

    ``declared`` holds the model's own feature names, and ``features`` the matching columns in the same order.
    """

    declared: Sequence[str]
    features: Sequence[str]
    predict: PredictFn

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> StoredModel:
        """Load the model at ``path``. Each of its features must resolve to one of ``columns``."""
        feature_names, predict = _load_model(spark, path)
        if missing := [
            name for name in feature_names if not _resolve_feature_column(name, columns)
        ]:
            raise ValueError(
                f"The model {path} needs {', '.join(missing)}, which this role can't give it"
            )
        return cls(
            feature_names,
            [_resolve_feature_column(name, columns) for name in feature_names],
            predict,
        )

    def estimate(
        self,
        df: DataFrame,
        inputs: Sequence[Column],
        name: str,
        where: Column | None = None,
    ) -> DataFrame:
        features = struct(
            *(
                value.alias(feature)
                for value, feature in zip(inputs, self.declared, strict=True)
            )
        )
        prediction = when(
            lit(True) if where is None else where,
            col("outputs.prediction").cast("double"),
        )
        return self.predict(df.withColumn("features", features)).select(
            *df.columns, prediction.alias(name)
        )

    def classify(
        self, df: DataFrame, inputs: Sequence[Column], where: Column | None = None
    ) -> DataFrame:
        output_cols = {
            "prediction": col("prediction").cast("int"),
            "votes": lit(None).cast("int"),
        }
        return self.estimate(df, inputs, "prediction", where).withColumns(output_cols)


def score(df: DataFrame, path: str, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns with the model's ``prediction``, or ``prediction_0``, ``prediction_1`` and so on.

    The model is either a Spark ML pipeline that starts with a VectorAssembler, as saved by the training
    jobs, or a pickled scikit-learn-style estimator with ``feature_names_in_`` and ``predict``.
    Unpickling can execute arbitrary code, so only load trusted files.
    """
    feature_names, predict = _load_model(df.sparkSession, path)
    return predict(with_features(df, feature_names)).select(*keep, "outputs.*")


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` struct in the model's feature order, imputing nulls and using 0 for missing columns.

    A feature may be given by column name, export header or short code. On half-hourly data it resolves to
    the channel's slope. Discharge pressure falls back to ``pressure_estimate`` if its column is missing.
    """
    sources = {
        feature: _resolve_feature_column(feature, df.columns) for feature in features
    }
    resolved_cols = [source for source in sources.values() if source]
    if not resolved_cols:
        raise ValueError(
            f"The table has none of the model's features: {', '.join(features)}"
        )
    values = (
        (impute_with_well_mean(source) if source else lit(0.0)).alias(feature)
        for feature, source in sources.items()
    )
    return with_well_means(df, resolved_cols).select(
        *df.columns, struct(*values).alias("features")
    )


def _resolve_feature_column(feature: str, columns: Sequence[str]) -> str | None:
    name = _COLUMN_BY_ALIAS.get(feature, feature)
    candidates = (
        name,
        f"{name}_slope",
        "pressure_estimate" if name == "discharge_psi" else None,
    )
    return next((candidate for candidate in candidates if candidate in columns), None)


def _load_model(spark: SparkSession, path: str) -> tuple[list[str], PredictFn]:
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no model at {path}")
    return (
        _load_pickle(spark, path)
        if path.lower().endswith(PICKLE_SUFFIXES)
        else _load_pipeline(path)
    )


def _load_pipeline(path: str) -> tuple[list[str], PredictFn]:
    pipeline = PipelineModel.load(path)

    def predict(df: DataFrame) -> DataFrame:
        scored_df = pipeline.transform(
            df.select(struct("*").alias("_kept"), "features.*")
        )
        return scored_df.select("_kept.*", struct("prediction").alias("outputs"))

    return pipeline.stages[0].getInputCols(), predict


def _load_pickle(spark: SparkSession, path: str) -> tuple[list[str], PredictFn]:
    file_row = (
        spark.read.format("binaryFile")
        .load(path)
        .where(col("length") <= PICKLE_BYTES.of(spark))
        .first()
    )
    if file_row is None:
        raise ValueError(
            f"{path} is empty or too large to broadcast; raise {PICKLE_BYTES.key} or store a pipeline"
        )
    broadcast_pickle = spark.sparkContext.broadcast(bytes(file_row.content))
    model = pickle.loads(broadcast_pickle.value)
    features = [
        str(name) for name in getattr(model, "best_estimator_", model).feature_names_in_
    ]
    # Spark needs the UDF's return schema up front, so infer it from one sample prediction on the driver.
    sample = np.asarray(model.predict(pd.DataFrame(0.0, index=[0], columns=features)))
    output_cols = (
        ["prediction"]
        if sample.ndim == 1
        else [f"prediction_{i}" for i in range(sample.shape[1])]
    )
    output_type = {"f": "double", "i": "bigint", "u": "bigint", "b": "boolean"}.get(
        sample.dtype.kind, "string"
    )

    @pandas_udf(
        f"struct<{', '.join(f'{name}: {output_type}' for name in output_cols)}>"
    )
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        estimator = pickle.loads(broadcast_pickle.value)
        for batch in batches:
            yield pd.DataFrame(
                np.asarray(estimator.predict(batch)), columns=output_cols
            )

    return features, lambda df: df.withColumn("outputs", predict("features"))
