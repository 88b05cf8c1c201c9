"""Linear models on categorical features, with an optional correction for high-cardinality groups.

Every feature value, including "unknown", gets an L2-regularized weight. Rare values shrink towards
zero, so null and unseen inputs fall back to the average. Feature cardinality is not limited.
Logistic regression is fitted with L-BFGS. For linear regression, Spark solves the normal equations
in one pass when there are few features, and otherwise reaches the same optimum with L-BFGS.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit, zeroifnull

from waybill.operators.skew import join_lookup
from waybill.storage import Store

LAYER = "models"
_MAX_CATEGORIES = 2**31 - 1
_MAX_ITERATIONS = 1_000
# Regularization strength: a weight or correction backed by this many rows shrinks by about half.
PRIOR_ROWS = 4.0


@dataclass(frozen=True)
class Estimator:
    """A model's label and feature definitions. The trained model is stored under `name`.

    `label`, the features in `traits` and `group` are SQL expressions over the input rows.
    """

    name: str
    label: str
    traits: Mapping[str, str]
    is_probability: bool = False
    # Each group is corrected by its smoothed mean residual, stored in a table instead of as weights.
    group: str | None = None

    def _inputs(self, df: DataFrame) -> DataFrame:
        tokens = [
            concat(
                lit(f"{name}="), coalesce(F.expr(expr).cast("string"), lit("unknown"))
            )
            for name, expr in self.traits.items()
        ]
        return df.withColumns(
            {"traits": array(*tokens), "group": F.expr(self.group or "''")}
        )

    def train(self, df: DataFrame, store: Store) -> PipelineModel | None:
        """Fit and save the model, or return None if `df` is empty. Scans `df` several times."""
        row_count = df.count()
        if not row_count:
            return None
        solver_cls = LogisticRegression if self.is_probability else LinearRegression
        solver = solver_cls(
            regParam=PRIOR_ROWS / row_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        encoder = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_MAX_CATEGORIES
        )
        train_df = self._inputs(df).withColumn(
            "label", F.expr(self.label).cast("double")
        )
        model = Pipeline(stages=[encoder, solver]).fit(train_df)
        model.write().overwrite().save(store.path(LAYER, self.name))
        if self.group:
            mean_residual = F.sum(col("label") - col("prediction")) / (
                count("*") + PRIOR_ROWS
            )
            corrections_df = (
                model.transform(train_df)
                .groupBy("group")
                .agg(mean_residual.alias("correction"))
            )
            store.write(LAYER, f"{self.name}_corrections", corrections_df)
        return model

    def load(self, store: Store) -> PipelineModel:
        """Load the model saved by `train`."""
        return PipelineModel.load(store.path(LAYER, self.name))

    def predict(
        self, df: DataFrame, model: PipelineModel | None, store: Store
    ) -> DataFrame:
        """Add a `prediction` column to `df`. It is null only if `model` is None."""
        if model is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        scored_df = model.transform(self._inputs(df))
        prediction = col("prediction")
        if self.is_probability:
            prediction = 1 - vector_to_array("probability")[0]
        if self.group:
            scored_df = join_lookup(
                scored_df, store.read(LAYER, f"{self.name}_corrections"), "group"
            )
            prediction += zeroifnull("correction")
        return scored_df.select(*df.columns, prediction.alias("prediction"))
