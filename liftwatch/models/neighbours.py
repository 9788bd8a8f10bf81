"""k-NN models for pressure, rate and failure, each backed by a table of labelled examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from liftwatch.functions.numbers import count_true, or_zero, sum_of
from liftwatch.models.finder import KnnQuery
from liftwatch.models.search import with_neighbours
from liftwatch.schema import SLOPES
from liftwatch.sources.tables import read_table

N_NEIGHBOURS = 5

PRESSURE_FEATURES = ("amps", "intake_psi", "intake_temp", "motor_temp", "vibration")
RATE_FEATURES = ("amps", "frequency", "intake_psi", "discharge_psi")
# The staged jobs estimate the rate from temperatures instead of frequency and discharge pressure.
STAGED_RATE_FEATURES = ("amps", "intake_psi", "intake_temp", "motor_temp")


@dataclass(frozen=True)
class NeighbourModel:
    """Predicts ``label`` from the ``k`` nearest examples, breaking ties by the smaller ``example_id``.

    ``inputs`` holds one column expression per feature. Rows that have a null input or don't satisfy
    ``where`` are skipped and get a null prediction.
    """

    examples: DataFrame
    features: tuple[str, ...]
    label: str
    k: int = N_NEIGHBOURS

    def estimate(
        self,
        df: DataFrame,
        inputs: Sequence[Column],
        name: str,
        where: Column | None = None,
    ) -> DataFrame:
        """Add the neighbours' mean label as column ``name``, summing in sorted order for deterministic rounding."""
        labelled_df = self._with_labels(df, inputs, where)
        mean = try_divide(sum_of(map(or_zero, self._labels())), size("_labels"))
        return labelled_df.withColumn(name, mean).drop("_labels")

    def classify(
        self, df: DataFrame, inputs: Sequence[Column], where: Column | None = None
    ) -> DataFrame:
        """Add the most frequent neighbour label as ``prediction``, with its ``votes``. Ties go to the smallest."""
        labels = self._labels()
        # Labels are sorted, so counting forward from a label's first occurrence gives its full vote count.
        votes = [
            when(
                label.isNotNull(),
                count_true([lit(True), *map(label.eqNullSafe, labels[i + 1 :])]),
            )
            for i, label in enumerate(labels)
        ]
        votes_df = self._with_labels(df, inputs, where).withColumn(
            "_votes", array(*votes)
        )
        top_label = get(
            "_labels", array_position("_votes", array_max("_votes")).cast("int") - 1
        )
        return votes_df.select(
            *df.columns,
            top_label.alias("prediction"),
            array_max("_votes").alias("votes"),
        )

    def _with_labels(
        self, df: DataFrame, inputs: Sequence[Column], where: Column | None
    ) -> DataFrame:
        if where is not None:
            inputs = [when(where, value) for value in inputs]
        query = KnnQuery(self.features, self.k, order=("example_id",))
        neighbours_df = with_neighbours(df, self.examples, query, [self.label], inputs)
        return neighbours_df.withColumn(
            "_labels", sort_array(col("neighbours")[self.label])
        ).drop("neighbours")

    def _labels(self) -> list[Column]:
        return [get("_labels", i) for i in range(self.k)]


def build_pressure_model(spark: SparkSession, data_dir: str) -> NeighbourModel:
    return NeighbourModel(
        _examples(spark, data_dir, "pressure_examples"),
        PRESSURE_FEATURES,
        "discharge_psi",
    )


def build_rate_model(
    spark: SparkSession, data_dir: str, features: tuple[str, ...] = RATE_FEATURES
) -> NeighbourModel:
    return NeighbourModel(_examples(spark, data_dir, "rate_examples"), features, "rate")


def build_failure_model(spark: SparkSession, data_dir: str) -> NeighbourModel:
    return NeighbourModel(
        _examples(spark, data_dir, "failure_examples"), SLOPES, "failure"
    )


def _examples(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    examples = read_table(spark, data_dir, table)
    if examples.isEmpty():
        raise ValueError(f"The table {table} in {data_dir} has no examples")
    return examples
