"""Predict the probability of a next-day price change with logistic regression.

Features are deliberately coarse. Observations with identical features are aggregated before fitting, so the
optimiser iterates over a few thousand weighted rows regardless of the number of prices.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    last,
    lead,
    lit,
    log,
    when,
)

from pricewatch.plans.models.artifacts import report_scores, save_model
from pricewatch.plans.prices.cleaning import build_price_timelines, item_timeline_window
from pricewatch.plans.prices.dynamics import with_previous_price
from pricewatch.schemas import ITEM_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize, generate_folder_path

FEATURES = ("category_code", "change_rate", "last_move", "stance")


def with_features(clean_prices: DataFrame) -> DataFrame:
    """Add point-in-time features to each clean price, using only that day and earlier ones.

    ``change_rate`` buckets the item's change frequency, ``last_move`` encodes the type and age of its last
    change, and ``stance`` flags a large deviation from its mean, as caused by a promotion or a scaling error.
    """
    history_window = item_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_changed = expr("price != previous_price")
    change_type = expr(
        "CASE WHEN price < 0.88 * previous_price THEN 'drop' WHEN price < previous_price THEN 'cut' "
        "WHEN price * 0.88 > previous_price THEN 'jump' WHEN price > previous_price THEN 'rise' END"
    )
    with_history = with_previous_price(clean_prices).withColumns(
        {
            "rate": (count_if(has_changed).over(history_window) + 0.3)
            / (count("*").over(history_window) + 5),
            "move": last(change_type, ignorenulls=True).over(history_window),
            "age": datediff(
                "run_date",
                F.max(when(has_changed, col("run_date"))).over(history_window),
            ),
            "gap": log("price") - avg(log("price")).over(history_window),
        }
    )
    return with_history.selectExpr(
        *clean_prices.columns,
        "string(floor(2 * ln(rate))) AS change_rate",
        "coalesce(concat(move, floor(log2(age + 1))), 'never') AS last_move",
        "CASE WHEN abs(gap) > 1 THEN 'wild' WHEN gap < -0.1 THEN 'low' ELSE 'usual' END AS stance",
    )


def fit_change_model(training: DataFrame) -> PipelineModel:
    """Fit on distinct combinations of the features and ``changed``, weighted by ``count``."""
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 12
        ),
        LogisticRegression(
            weightCol="count",
            probabilityCol="chances",
            regParam=1e-3,
            maxIter=20,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(
        training.withColumn("label", col("changed").cast("double"))
    )


def predict_changes(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` of a next-day price change to rows from ``with_features``."""
    return model.transform(features).select(
        *features.columns, vector_to_array("chances")[1].alias("probability")
    )


def _aggregate_daily_counts(clean_prices: DataFrame) -> DataFrame:
    """Count clean prices by day, features and the ``changed`` label (null if not observed the next day).

    Only an item's last day-to-day transition can be scored later, so only that row keeps its item key.
    """
    item_window = item_timeline_window()
    seen_next_day = lead("run_date").over(item_window) == date_add("run_date", 1)
    outcome_cols = {
        "changed": when(seen_next_day, lead("price").over(item_window) != col("price")),
        "is_last_step": seen_next_day & lead("run_date", 2).over(item_window).isNull(),
    }
    item_key_cols = [
        when(col("is_last_step"), col(column)).alias(column)
        for column in ITEM_KEY
        if column not in FEATURES
    ]
    return (
        with_features(clean_prices)
        .withColumns(outcome_cols)
        .groupBy("run_date", *FEATURES, "changed", *item_key_cols)
        .count()
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC (ties count half) from at most one aggregated row per feature combination."""
    class_counts = predictions.groupBy("probability").agg(
        expr("double(count_if(changed)) AS hits"),
        expr("double(count_if(NOT changed)) AS misses"),
    )
    cumulative_window = Window.orderBy("probability").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return class_counts.withColumn(
        "outranked", F.sum("misses").over(cumulative_window) - col("misses") / 2
    ).selectExpr(
        "try_divide(sum(hits * outranked), sum(hits) * sum(misses)) AS area_under_roc",
        "sum(hits) / sum(hits + misses) AS changed_share",
        "sum(probability * (hits + misses)) / sum(hits + misses) AS mean_probability",
    )


def price_change_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a next-day price change model on earlier days, and predict the changes on the latest day."""
    output_dir = output_dir or generate_folder_path(spark, "change-model")
    daily_counts = materialize(
        _aggregate_daily_counts(
            build_price_timelines(read_table(spark, data_dir, "price_staging"))
        )
    )
    holdout_date = date_sub(lit(daily_counts.agg(F.max("run_date")).first()[0]), 1)
    labelled = daily_counts.filter("changed IS NOT NULL")
    history = labelled.filter(col("run_date") < holdout_date)
    held_out = labelled.filter(col("run_date") == holdout_date)
    training = materialize(
        history.groupBy(*FEATURES, "changed").agg(F.sum("count").alias("count"))
    )
    class_counts = dict(training.groupBy("changed").sum("count").collect())
    if len(class_counts) == 2:
        model = fit_change_model(training)
        save_model(spark, model, output_dir)
        predictions = predict_changes(held_out, model)
    else:
        # A classifier needs both classes; fall back to Laplace's rule of succession.
        base_rate = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
        predictions = held_out.withColumn("probability", lit(base_rate))
    predictions = materialize(predictions.select(*ITEM_KEY, "changed", "probability"))
    report_scores(_evaluate_predictions(predictions), output_dir)
    return predictions
