"""Learned models over flight lines: cancellation risk and arrival delay.

Both are Spark ML pipelines (categorical indexing, one-hot encoding,
a linear model), trained on flights dated before a cut-off date and
applied to later ones.  Fitting runs as distributed passes over the
training rows; the fitted pipeline is saved so new messages can be scored
with ``PipelineModel.load``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.lines import flight_date, to_decimal
from aerotally.operators.messages import distinct_values, fld
from aerotally.plans.common import messages
from aerotally.streaming.runs import new_run_folder

TRAIN_BEFORE = "2026-03-23"
CATEGORICAL = ("carrier", "origin", "dest", "day_of_week")


def _complete_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct lines with exactly twelve fields and a real flight date."""
    cols = {name: fld(name) for name in CATEGORICAL}
    cols.update(
        flight_date=flight_date(fld("flight_date")),
        n_fields=F.size("fields"),
        cancel=to_decimal(fld("cancelled")),
        dep_delay=to_decimal(fld("dep_delay")),
        arr_delay=to_decimal(fld("arr_delay")),
    )
    df = distinct_values(messages(spark, tables), cols)
    return df.where((F.col("n_fields") == 12) & F.col("flight_date").isNotNull())


def _encoder(numeric: tuple[str, ...] = (), categorical: tuple[str, ...] = CATEGORICAL) -> list:
    indexed = [f"{c}_idx" for c in categorical]
    onehot = [f"{c}_vec" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, *onehot], outputCol="features"),
    ]


def _split(df: DataFrame, cut: str):
    before = F.col("flight_date") < F.lit(cut).cast("date")
    return df.where(before), df.where(~before)


# Candidate feature sets for the cancellation model, simplest first.
FEATURE_SETS = (
    ("carrier",),
    ("carrier", "origin"),
    ("carrier", "origin", "dest"),
    ("carrier", "origin", "dest", "day_of_week"),
)


def weighted_rows(flights: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Flights with equal features and label as one row weighted by their
    number.  The weighted likelihood equals the per-flight one, and the
    row count is bounded by the category space, not by traffic.  (Spark
    scales features by a variance that reads weights as reliabilities, so
    the L2 penalty lands marginally differently than on per-flight rows.)"""
    return flights.groupBy(*features, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_cancellation_pipeline(flights: DataFrame, features: tuple[str, ...]) -> PipelineModel:
    """Categorical encoding indexed on the flights themselves (most
    frequent code first), then logistic regression on weighted rows."""
    encode = Pipeline(stages=_encoder(categorical=features)).fit(flights)
    rows = encode.transform(weighted_rows(flights, features))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01)
    return PipelineModel(stages=[*encode.stages, lr.fit(rows)])


def fit_cancellation_model(train: DataFrame, holdout_share: float = 0.2) -> PipelineModel:
    """Pick the feature set that ranks the most recent training flights
    best (area under ROC on the last ``holdout_share`` of training dates),
    then refit it on all training rows.  Cancellations cluster on a few
    days, so a rich model can learn those days instead of lasting effects;
    validating forward in time guards against that."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    cut = train.select(F.percentile_approx(F.unix_date("flight_date"), 1 - holdout_share)).first()[0]
    early = train.where(F.unix_date("flight_date") < cut)
    late = train.where(F.unix_date("flight_date") >= cut)
    judge = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", weightCol="weight")
    best, best_auc = FEATURE_SETS[0], -1.0
    if not early.isEmpty() and late.select("label").distinct().count() == 2:
        for features in FEATURE_SETS:
            model = fit_cancellation_pipeline(early, features)
            auc = judge.evaluate(model.transform(weighted_rows(late, features)))
            if auc > best_auc + 1e-3:
                best, best_auc = features, auc
    return fit_cancellation_pipeline(train, best)


def cancellation_classifier(spark: SparkSession, tables: str, model_path: str | None = None,
                            train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Cancellation probability of later flights from carrier, airports and
    weekday, learned on earlier flights; the model is saved."""
    df = _complete_lines(spark, tables).where(F.col("cancel").isin(0, 1)).withColumn(
        "label", F.col("cancel").cast("double")
    ).persist()  # read by every candidate fit
    train, score = _split(df, train_before)
    model = fit_cancellation_model(train)
    model.write().overwrite().save(model_path or f"{new_run_folder(spark, 'cancellation_classifier')}/model")
    scored = model.transform(score)
    return scored.select(
        "line", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )


def fit_delay_model(train: DataFrame) -> PipelineModel:
    lr = LinearRegression(featuresCol="features", labelCol="arr_delay", loss="huber", maxIter=100, regParam=0.0)
    return Pipeline(stages=[*_encoder(("dep_delay",)), lr]).fit(train)


def arrival_delay_regressor(spark: SparkSession, tables: str, model_path: str | None = None,
                            train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Arrival delay of later completed flights from departure delay,
    carrier, route and weekday, learned on earlier flights; saved."""
    df = _complete_lines(spark, tables).where(
        (F.col("cancel") == 0) & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
    ).persist()  # read by every optimiser pass
    train, score = _split(df, train_before)
    model = fit_delay_model(train)
    model.write().overwrite().save(model_path or f"{new_run_folder(spark, 'arrival_delay_regressor')}/model")
    return model.transform(score).select("line", "arr_delay", "prediction")
