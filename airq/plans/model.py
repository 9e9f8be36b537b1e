"""Model jobs: split, fit, predict, evaluate, and per-station and iterative fits.

The model is ordinary least squares of ``calculated_aqi`` on the ten scaled
features with an intercept.  Rows with a NULL label or feature are dropped
first.  The label comes from the same hour as the features (the change rate
even contains it), so the model describes, it does not forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airq.operators import regression as reg
from airq.plans.features import FEATURE_COLUMNS, build_features_from, feature_frame
from airq.plans.common import Inputs
from airq.schemas import LABEL, SCALED_FEATURES
from airq.session import new_output_path

SEED = 42
TEST_FRACTION = 0.2


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12-column feature table (not written)."""
    inputs = Inputs(spark, tables_dir)
    return build_features_from(inputs.current, inputs.bands)[0]


def complete(df: DataFrame) -> DataFrame:
    """Feature rows whose label and features are all present."""
    return reg.complete_rows(df, LABEL, reg.feature_columns(df))


def split(df: DataFrame) -> DataFrame:
    """Complete feature rows with ``is_test`` (seeded 80/20 split)."""
    return reg.holdout_split(complete(df), "id", TEST_FRACTION, SEED)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and is_test for every complete feature row; exactly ceil(0.2 n) test rows."""
    rows = complete(features(spark, tables_dir))
    return reg.holdout_split(rows.select("id"), "id", TEST_FRACTION, SEED)


def fitted(df_split: DataFrame) -> dict[str, float]:
    """Coefficients fitted on the training rows only."""
    feats = reg.feature_columns(df_split)
    return reg.fit_linear(df_split.where(~F.col("is_test")), feats, LABEL)


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficient of each scaled feature, fitted on the training rows."""
    s = split(features(spark, tables_dir))
    return reg.coefficients_frame(spark, fitted(s))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = split(features(spark, tables_dir))
    return reg.predict(s, fitted(s))


def predict_aqi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction for every complete feature row, with its label and split."""
    return predictions(spark, tables_dir).select("id", LABEL, "prediction", "is_test")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, MAE and R-squared of the predictions on the test rows."""
    test = predictions(spark, tables_dir).where(F.col("is_test"))
    return reg.regression_metrics(test, LABEL).withColumnRenamed("rows", "test_rows")


def train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training rows and report held-out error: n_train, n_test, mse, mae, r2."""
    scored = predictions(spark, tables_dir)
    test = F.col("is_test")
    err = F.col(LABEL) - F.col("prediction")
    agg = scored.agg(
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.avg(F.when(test, err * err)).alias("mse"),
        F.avg(F.when(test, F.abs(err))).alias("mae"),
        F.var_pop(F.when(test, F.col(LABEL))).alias("_vy"),
    )
    r2 = reg.r2_from(F.col("mse"), F.col("_vy"), F.col("n_test"))
    return agg.select("n_train", "n_test", "mse", "mae", r2.alias("r2"))


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test pairs plus the identity line's ends, from the label over all feature rows."""
    all_rows = features(spark, tables_dir)
    s = split(all_rows)
    scored = reg.predict(s, fitted(s)).where(F.col("is_test"))
    bounds = all_rows.agg(F.min(LABEL).alias("axis_min"), F.max(LABEL).alias("axis_max")).first()
    return scored.select(
        "id",
        F.col(LABEL).alias("actual"),
        F.col("prediction").alias("predicted"),
        F.lit(bounds["axis_min"]).cast("double").alias("axis_min"),
        F.lit(bounds["axis_max"]).cast("double").alias("axis_max"),
    )


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of label and scaled features."""
    rows = complete(features(spark, tables_dir))
    return reg.correlations(rows, [LABEL, *SCALED_FEATURES])


def fit_linear_per_station(spark: SparkSession, tables_dir: str, min_rows: int = 12) -> DataFrame:
    """A least-squares model per station with at least ``min_rows`` complete rows, and its fit."""
    df, _ = feature_frame(spark, tables_dir)
    rows = complete(df.select("station_id", *FEATURE_COLUMNS))
    return reg.fit_per_group(rows, ["station_id"], list(SCALED_FEATURES), LABEL, min_rows)


def fit_linear_iterative(spark: SparkSession, tables_dir: str, max_passes: int = 200, tol: float = 1e-9) -> DataFrame:
    """The same model fitted by MLlib's L-BFGS solver, one distributed pass per iteration."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = split(features(spark, tables_dir)).where(~F.col("is_test"))
    feats = list(SCALED_FEATURES)
    assembled = VectorAssembler(inputCols=feats, outputCol="_x").transform(train)
    model = LinearRegression(
        featuresCol="_x", labelCol=LABEL, solver="l-bfgs", maxIter=max_passes, tol=tol,
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True,
    ).fit(assembled)
    coefs = {"intercept": float(model.intercept), **{f: float(b) for f, b in zip(feats, model.coefficients)}}
    return reg.coefficients_frame(spark, coefs)


def residual_outliers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k test rows with the largest absolute error (smaller id first on ties)."""
    test = predictions(spark, tables_dir).where(F.col("is_test"))
    err = F.abs(F.col(LABEL) - F.col("prediction"))
    top = test.select("id", LABEL, "prediction", err.alias("abs_error")).orderBy(
        F.col("abs_error").desc(), F.col("id").asc()
    ).limit(k)
    # The window sees at most k rows: the limit above is a per-partition top-k merged once.
    rank = F.row_number().over(Window.orderBy(F.col("abs_error").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", LABEL, "prediction", "abs_error")


def unseen_station_error(spark: SparkSession, tables_dir: str, min_train_rows: int = 100) -> DataFrame:
    """Per station, the errors of a model that has seen all other stations but not this one."""
    df, _ = feature_frame(spark, tables_dir)
    path = new_output_path(spark, "complete_rows")
    complete(df.select("station_id", *FEATURE_COLUMNS)).write.parquet(path)
    rows = spark.read.parquet(path)
    scored = rows.join(reg.fit_without_group(rows, "station_id", SCALED_FEATURES, LABEL), "station_id")
    prediction = F.col("intercept")
    for i, c in enumerate(SCALED_FEATURES):
        prediction = prediction + F.col("coef")[i] * F.col(c)
    error = F.when(F.col("train_rows") >= min_train_rows, prediction - F.col(LABEL))
    return scored.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.first("train_rows").alias("train_rows"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
