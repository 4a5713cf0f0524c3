"""Impute a product's price in a city where it was not observed.

The log price is the log of the category's national median plus a product effect shared by all countries, a city
effect and a city-category effect (``shelf_effect``). Each effect is fitted in turn to the residuals of the
others (backfitting). Each is a table with one row per key, so the model grows with the data and stays
distributed.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    crc32,
    expr,
    lit,
    log,
    percentile_approx,
)

from pricewatch.functions.numeric import bounded_exp
from pricewatch.operators.joins import lookup
from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.plans.models.artifacts import report_scores
from pricewatch.plans.prices.cleaning import compute_median_prices
from pricewatch.schemas import CATEGORY_KEY, CITY_KEY, ITEM_KEY, PRODUCT_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import SnapshotTable, publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path


class Effect(NamedTuple):
    key: tuple[str, ...]
    # Pseudo-count of items that shrinks the effect towards zero.
    shrinkage: float


EFFECTS = {
    "product_effect": Effect(PRODUCT_KEY, 0.05),
    "city_effect": Effect(CITY_KEY, 1.0),
    "shelf_effect": Effect((*CITY_KEY, "category_code"), 3.0),
}
_BACKFIT_ITERATIONS = 2
_HOLDOUT_MODULUS = 10

# Maps "baseline" to the table of medians, and each effect name to its table.
PriceModel = Mapping[str, DataFrame]


def fit_price_model(items: DataFrame) -> PriceModel:
    """Fit the baseline and effects. Expects one positive ``price`` per item."""
    medians = exact_quantiles(items, CATEGORY_KEY, "price", {"baseline": 0.5}).drop(
        "n_values"
    )
    model = {"baseline": materialize(medians)}
    for name, effect in [*EFFECTS.items()] * _BACKFIT_ITERATIONS:
        partial_model = {
            component: table for component, table in model.items() if component != name
        }
        shrunk_residual = expr("sum(ln(price) - ln(predicted))") / (
            count("*") + effect.shrinkage
        )
        model[name] = materialize(
            predict_prices(items, partial_model)
            .groupBy(*effect.key)
            .agg(shrunk_residual.alias(name))
        )
    return model


def predict_prices(items: DataFrame, model: PriceModel) -> DataFrame:
    """Add ``baseline`` and ``predicted``, dropping items with no baseline for their country and category."""
    joined = lookup(items, model["baseline"], CATEGORY_KEY, "inner")
    log_price = log("baseline")
    for name, effect in EFFECTS.items():
        if name in model:
            joined = lookup(joined, model[name], effect.key)
            log_price += coalesce(name, lit(0.0))
    return joined.withColumn("predicted", bounded_exp(log_price)).drop(*EFFECTS)


def save_price_model(model: PriceModel, output_dir: str) -> None:
    """Save all model components in one table, so that readers never mix components from different fits."""
    model_table = model["baseline"]
    for name in EFFECTS:
        model_table = model_table.unionByName(model[name], allowMissingColumns=True)
    publish_snapshot(model_table, f"{output_dir}/model")


def load_price_model(spark: SparkSession, output_dir: str) -> PriceModel:
    model_table = SnapshotTable(spark, f"{output_dir}/model").read()
    keys = {
        "baseline": CATEGORY_KEY,
        **{name: effect.key for name, effect in EFFECTS.items()},
    }
    return {
        name: model_table.filter(col(name).isNotNull()).select(*key, name)
        for name, key in keys.items()
    }


def _median_error(estimate_col: str) -> Column:
    return percentile_approx(F.abs(log(estimate_col) - log("actual")), 0.5).alias(
        f"{estimate_col}_error"
    )


def price_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the imputation model, and return predicted and baseline prices for a 10% holdout set of items."""
    output_dir = output_dir or generate_folder_path(spark, "price-model")
    items = materialize(
        compute_median_prices(read_table(spark, data_dir, "price_staging"))
    )
    is_held_out = crc32(concat("city_code", "name")) % _HOLDOUT_MODULUS == 0
    model = fit_price_model(items.filter(~is_held_out))
    save_price_model(model, output_dir)
    predictions = predict_prices(items.filter(is_held_out), model)
    predictions = materialize(
        predictions.selectExpr(*ITEM_KEY, "price AS actual", "baseline", "predicted")
    )
    scores = predictions.agg(
        count("*").alias("n_held_out"),
        _median_error("predicted"),
        _median_error("baseline"),
    )
    report_scores(scores, output_dir)
    return predictions
