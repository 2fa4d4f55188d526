"""Learned jobs over the migrated tables, with Spark ML.

* ``predict_product_category``: a text classifier (token counts and
  naive Bayes) trained on labelled products, predicting every product.
* ``forecast_daily_revenue``: a linear model of daily recorded revenue on
  trend and weekday, projecting the next weeks.
* ``receipt_amount_anomalies``: robust statistics learned per shopper and
  over the basket-to-total relation, flagging receipts far from both.

Feature extraction and fitting run as Spark ML stages over DataFrames;
only the fitted models (a few vectors) live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.retail import MONEY, line_amount
from lakeload.operators.sizing import measured_broadcast

# Letters and digits of any script form tokens; everything else separates.
TOKEN_SEPARATORS = r"[^\p{L}\p{N}]+"


# Added to each term's count in a category, so that a word not seen there doesn't rule it out.  It is
# small because it counts once for each of many columns, most of which no category uses.
SMOOTHING = 1e-4


def _product_text(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        F.concat_ws(" ", F.coalesce("name", F.lit("")), F.coalesce("description", F.lit(""))).alias("text"),
        F.lower(F.trim("category")).alias("label"),
    )


def fit_category_model(labelled: DataFrame, width: int = 1 << 18) -> PipelineModel:
    """Tokens -> hashed term counts -> multinomial naive Bayes.

    Raw counts, not TF-IDF: the telling words are common ones used more
    often in some categories, which inverse document frequency would
    silence.  Terms are hashed to ``width`` columns, so none is cut off and
    the model's size does not depend on how many there are.
    """
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_SEPARATORS, toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=width),
            StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip"),
            NaiveBayes(featuresCol="features", labelCol="y", smoothing=SMOOTHING, modelType="multinomial"),
        ]
    ).fit(labelled)


def _predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predict with the fitted stages; the label indexer is left out so rows
    without a label (the ones to predict) are kept."""
    labels = next(st.labels for st in model.stages if isinstance(st, StringIndexerModel))
    scoring = PipelineModel([st for st in model.stages if not isinstance(st, StringIndexerModel)])
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_label.transform(scoring.transform(rows))


def predict_product_category(products: DataFrame) -> DataFrame:
    """Predicted category for every product, learned from those with one.

    The label is the category trimmed and lower-cased; features come only
    from name and description.  Predictions are always a trained label, and
    NULL if no product has one.
    """
    rows = _product_text(products)
    labelled = rows.where(F.col("label").isNotNull())
    if labelled.isEmpty():
        return rows.select("product_id", F.lit(None).cast("string").alias("predicted_category"))
    model = fit_category_model(labelled)
    return _predict(model, rows).select(
        "product_id", "predicted_category"
    )


def category_holdout_accuracy(products: DataFrame, train_share: float = 0.8, seed: int = 7) -> float:
    """Accuracy on a random held-out share of labelled products."""
    labelled = _product_text(products).where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([train_share, 1 - train_share], seed=seed)
    model = fit_category_model(train)
    scored = _predict(model, test)
    row = scored.agg(
        F.count_if(F.col("predicted_category") == F.col("label")).alias("hit"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return row["hit"] / max(row["n"], 1)


def daily_recorded_revenue(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(F.col("sold_at").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy(F.to_date("sold_at").alias("sale_date"))
        .agg(F.sum("total_amount").cast("double").alias("revenue"))
    )


def _calendar_features(df: DataFrame, origin) -> DataFrame:
    return df.withColumns(
        {
            "t": F.datediff("sale_date", F.lit(origin)).cast("double"),
            "weekday": F.dayofweek("sale_date").cast("double"),
        }
    )


def forecast_daily_revenue(receipts: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily recorded revenue for the ``horizon_days`` after the last sale day.

    A linear regression on a time trend and one-hot weekday, fitted on the
    daily totals (one row per day, so the fit is small whatever the data).
    Returns the forecast date, the predicted revenue and the model's
    residual standard error as a spread; no rows if there are no sales.
    """
    daily = daily_recorded_revenue(receipts)
    bounds = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).first()
    origin, last = bounds["lo"], bounds["hi"]
    if last is None:
        return daily.sparkSession.createDataFrame([], "forecast_date date, forecast_revenue double, spread double")
    features = Pipeline(
        stages=[
            OneHotEncoder(inputCol="weekday", outputCol="weekday_vec", dropLast=True),
            VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features"),
        ]
    )
    train = _calendar_features(daily, origin)
    fitted_features = features.fit(train)
    model = LinearRegression(labelCol="revenue", regParam=0.0).fit(fitted_features.transform(train))
    spread = float(model.summary.rootMeanSquaredError)
    future = daily.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("sale_date")
    )
    scored = model.transform(fitted_features.transform(_calendar_features(future, origin)))
    return scored.select(
        F.col("sale_date").alias("forecast_date"),
        F.round("prediction", 2).alias("forecast_revenue"),
        F.lit(round(spread, 2)).alias("spread"),
    )


def receipt_amount_anomalies(
    receipts: DataFrame, lines: DataFrame, z_limit: float = 4.0, min_history: int = 5
) -> DataFrame:
    """Receipts whose recorded total looks abnormal, with the reasons.

    Learned from the receipts themselves: per shopper, the median total and
    its median absolute deviation (robust to the outliers being sought);
    per receipt, the sum of its lines.  A receipt is flagged when its total
    is negative, differs from its line sum by more than a tenth of it (and a
    unit), or lies over ``z_limit`` robust deviations from its shopper's
    median with at least ``min_history`` receipts behind it.  Medians come
    from counts of equal totals, so a shopper with a huge share of the receipts
    is reduced to its distinct totals before the shuffle.
    """
    sums = lines.groupBy("receipt_id").agg(
        F.sum(line_amount()).cast(MONEY).alias("line_sum"), F.count(F.lit(1)).alias("line_count")
    )
    known = receipts.where(F.col("total_amount").isNotNull())
    totals = (
        known.where(F.col("shopper_id").isNotNull())
        .groupBy("shopper_id", F.col("total_amount").cast("double").alias("total"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    medians = totals.groupBy("shopper_id").agg(
        F.percentile("total", 0.5, F.col("n")).alias("median"), F.sum("n").alias("history")
    )
    spread = (
        totals.join(medians, "shopper_id")
        .groupBy("shopper_id", "median", "history")
        .agg(F.percentile(F.abs(F.col("total") - F.col("median")), 0.5, F.col("n")).alias("mad"))
    )
    # Stored first, so that the join can split a shopper with very many receipts.
    stats, _ = measured_broadcast(spread, row_bytes=48)
    scored = (
        known.join(sums, "receipt_id", "left")
        .join(stats, "shopper_id", "left")
        .withColumn(
            "robust_z",
            F.when(
                (F.col("history") >= min_history) & (F.col("mad") > 0),
                F.abs(F.col("total_amount").cast("double") - F.col("median")) / (1.4826 * F.col("mad")),
            ),
        )
    )
    gap = F.abs(F.col("total_amount") - F.col("line_sum"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("total_amount") < 0, F.lit("negative_total")),
            F.when(
                F.col("line_sum").isNotNull() & (gap > F.greatest(F.lit(1), F.abs(F.col("line_sum")) * 0.1)),
                F.lit("total_differs_from_lines"),
            ),
            F.when(F.col("robust_z") > z_limit, F.lit("unusual_for_shopper")),
        )
    )
    return (
        scored.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select(
            "receipt_id",
            "shopper_id",
            "total_amount",
            "line_sum",
            F.round("median", 2).alias("shopper_median"),
            F.round("robust_z", 2).alias("robust_z"),
            "reasons",
        )
    )
