"""Model tests covering holdout accuracy, data leakage, reloading saved models and insufficient training data."""

import math
import random
import statistics
import zlib
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from pricewatch.plans.models import (
    categories,
    forecast,
    imputation,
    propensity,
    segments,
)
from pricewatch.plans.models.artifacts import load_model, read_scores
from pricewatch.schemas import CATEGORY_KEY, CITY_KEY, COUNTRY_PRODUCT_KEY
from pricewatch.sources.versioned import SnapshotTable
from tests.brute_force.common import group_by, get_key
from tests.columns import with_schema_check
from tests.samples import january_date
from tests.support import InputTables, assert_rows_equal, collect_rows, median_prices


def make_staged_row(city, category, name, price, day=10):
    item = {
        "country": "MEX",
        "city_code": city,
        "category_code": category,
        "name": name,
    }
    return {**item, "row_id": day, "run_date": january_date(day), "price": price}


INVALID_ROWS = [
    make_staged_row("0", "0", "Sal", price, day=20) for price in (None, math.nan, 0.0)
] + [make_staged_row(None, "0", None, 1.0)]


@pytest.fixture
def run_twice(spark, tmp_path, output):
    """Check for leakage by rerunning a job with perturbed holdout values and asserting predictions are unchanged."""

    def run(job, table, rows, perturbed_rows, label_column):
        original_tables = InputTables(tmp_path / "honest")
        perturbed_tables = InputTables(tmp_path / "tampered")
        original_tables.add(table, rows)
        perturbed_tables.add(table, perturbed_rows)
        result_df = job(spark, original_tables.path, output)
        assert_rows_equal(
            job(spark, perturbed_tables.path).drop(label_column),
            collect_rows(result_df),
            tolerance=1e-6,
        )
        return collect_rows(result_df), read_scores(spark, output), original_tables

    return run


def test_predicts_category_from_product_name(spark, run_twice, output):
    rng = random.Random(1)
    category_codes = {"Leche": "005", "Crema": "005", "Manzana": "018", "Jabón": "122"}
    names = [
        (product, f"{product} fino, Marca{rng.randrange(200)}, caja")
        for product in category_codes
        for _ in range(60)
    ]
    rows = [
        make_staged_row("0", category_codes[product], name, 1.0)
        for product, name in names
    ]
    rows += [
        make_staged_row("0", None, "MANZNA  roja", 1.0),
        make_staged_row("0", None, "", 1.0),
        make_staged_row("0", "005", None, 1.0),
    ]

    def is_held_out(row):
        return (
            row["name"]
            and row["category_code"]
            and zlib.crc32(row["name"].encode()) % 5 == 0
        )

    perturbed_rows = [
        {**row, "category_code": "999"} if is_held_out(row) else row for row in rows
    ]
    predictions, scores, _ = run_twice(
        categories.category_from_name, "price_staging", rows, perturbed_rows, "label"
    )
    predicted_by_name = {row["name"]: row["predicted"] for row in predictions}
    assert (
        predicted_by_name.pop("MANZNA  roja") == "018"
        and predicted_by_name.pop("") in category_codes.values()
    )
    assert predicted_by_name == {
        row["name"]: row["category_code"] for row in rows if is_held_out(row)
    }
    assert scores == {"n_held_out": len(predicted_by_name), "accuracy": 1.0}
    unseen_df = categories.with_terms(
        spark.createDataFrame([("jabon neutro",)], "name string")
    )
    assert load_model(spark, output).transform(unseen_df).first()["predicted"] == "122"


def test_imputation_outperforms_category_median_baseline(spark, run_twice, output):
    rng = random.Random(2)
    rows = [
        make_staged_row(
            str(city),
            str(product % 3),
            f"P{product}",
            (1 + product) * (1 + city / 20) * rng.uniform(0.98, 1.02),
        )
        for city in range(20)
        for product in rng.sample(range(60), 30)
    ]

    def is_held_out(row):
        return zlib.crc32(f"{row['city_code']}{row['name']}".encode()) % 10 == 0

    perturbed_rows = [
        {**row, "price": 1e6} if is_held_out(row) else row for row in rows
    ]
    predictions, scores, tables = run_twice(
        imputation.price_imputation,
        "price_staging",
        rows + INVALID_ROWS,
        perturbed_rows,
        "actual",
    )
    train_by_category = group_by(
        (item for item in median_prices(tables) if not is_held_out(item)), CATEGORY_KEY
    )
    assert len(predictions) == sum(map(is_held_out, rows))
    for row in predictions:
        assert row["baseline"] == statistics.median(
            item["price"] for item in train_by_category[get_key(row, CATEGORY_KEY)]
        )
    error = statistics.median_low(
        abs(math.log(row["predicted"] / row["actual"])) for row in predictions
    )
    assert (
        scores["predicted_error"] == pytest.approx(error)
        and error < 0.2 * scores["baseline_error"]
    )
    items_df = spark.createDataFrame(predictions).drop("baseline", "predicted")
    assert_rows_equal(
        imputation.predict_prices(items_df, imputation.load_price_model(spark, output)),
        predictions,
    )


def test_frequently_changing_prices_have_higher_propensity(spark, run_twice, output):
    rng, rows = random.Random(3), []
    for item in range(400):
        price = 10.0
        change_probability = [0.03, 0.4][item % 2]
        for day in range(1, 13):
            price += rng.random() < change_probability
            rows += [make_staged_row("0", str(item % 2), f"P{item}", price, day)] * (
                rng.random() < 0.95
            )
    perturbed_rows = [
        {**row, "price": 1.0} if row["run_date"] == january_date(12) else row
        for row in rows
    ]
    job = propensity.price_change_propensity
    predictions, scores, _ = run_twice(
        job, "price_staging", rows + INVALID_ROWS, perturbed_rows, "changed"
    )

    last_two_days = group_by(
        (row for row in rows if row["run_date"] >= january_date(11)), ["name"]
    )
    changes = {
        name: days[0]["price"] != days[1]["price"]
        for (name,), days in last_two_days.items()
        if len(days) == 2
    }
    assert {row["name"]: row["changed"] for row in predictions} == changes
    positives, negatives = (
        [row["probability"] for row in predictions if row["changed"] is label]
        for label in (True, False)
    )
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert scores["area_under_roc"] == pytest.approx(auc) and auc > 0.7
    assert 0.5 < scores["mean_probability"] / scores["changed_share"] < 2
    assert load_model(spark, output).stages


def test_forecast_intervals_meet_coverage_and_width_thresholds(run_twice):
    rng, rows = random.Random(4), []
    for series_index in range(200):
        series = {
            "country": "MEX",
            "unit": f"U{series_index}",
            "reference_currency": "USD",
            "source": "bank",
        }
        value = 17.0
        volatility = rng.choice([0, 0.001, 0.005, 0.01])
        for day in range(1 if series_index else 25, 31):
            value *= math.exp(rng.gauss(0, volatility))
            observed_value = (
                value * rng.choice([100, math.nan, 0])
                if day < 30 and rng.random() < 0.03
                else value
            )
            ingest_metadata = {
                "obs_id": len(rows),
                "run_date": january_date(day),
                "staged_at": datetime(2024, 1, day),
            }
            rows.append(
                {
                    **series,
                    **ingest_metadata,
                    "source_date": january_date(day),
                    "value": observed_value,
                }
            )
    perturbed_rows = [
        (
            {**row, "value": 1.0}
            if row["unit"] != "U0" and row["run_date"].day == 30
            else row
        )
        for row in rows
    ]
    predictions, scores, _ = run_twice(
        forecast.fx_next_rate_forecast,
        "fx_observations",
        rows,
        perturbed_rows,
        "actual",
    )

    assert len(predictions) == 199 and all(
        0 < row["low"] <= row["predicted"] <= row["high"] < 25 for row in predictions
    )
    coverage = statistics.mean(
        row["low"] <= row["actual"] <= row["high"] for row in predictions
    )
    assert scores["coverage"] == pytest.approx(coverage) and coverage > 0.8
    assert (
        statistics.median(math.log(row["high"] / row["low"]) for row in predictions)
        < 0.03
    )
    assert scores["capped_error"] < 1.1 * scores["capped_error_of_previous"]


def test_segments_recover_synthetic_clusters(spark, inbox, output):
    rng = random.Random(5)
    rows = [
        make_staged_row(
            str(city),
            str(category),
            "Sal",
            (2 if category == city % 5 else 1) * rng.uniform(0.99, 1.01),
        )
        for city in range(60)
        for category in range(5)
    ]
    inbox.add("price_staging", rows + INVALID_ROWS)
    assignments = collect_rows(
        with_schema_check(segments.city_price_segments)(spark, inbox.path, output)
    )
    clusters = {
        (int(row["city_code"]) % 5, row["segment"], row["n_items"])
        for row in assignments
    }
    assert len(assignments) == 60 and sorted(cluster[1:] for cluster in clusters) == [
        (segment, 5) for segment in range(5)
    ]
    profiles = group_by(
        collect_rows(SnapshotTable(spark, f"{output}/segment_profiles").read()),
        ["segment"],
    )
    max_gaps = [
        max(row["mean_gap"] for row in profile) for profile in profiles.values()
    ]
    assert np.allclose(max_gaps, 0.8 * math.log(2), atol=0.02)


def median_log_error(rows, column):
    return statistics.median(abs(math.log(row[column] / row["actual"])) for row in rows)


def test_price_models_meet_quality_thresholds_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    labelled = [
        row
        for row in collect_rows(
            with_schema_check(categories.category_from_name)(spark, input_dir)
        )
        if row["label"]
    ]
    assert statistics.mean(row["predicted"] == row["label"] for row in labelled) >= 0.5
    imputed = collect_rows(
        with_schema_check(imputation.price_imputation)(spark, input_dir)
    )
    assert median_log_error(imputed, "predicted") <= 0.8 * median_log_error(
        imputed, "baseline"
    )
    propensities = collect_rows(
        with_schema_check(propensity.price_change_propensity)(spark, input_dir)
    )
    positives, negatives = (
        np.array(
            [row["probability"] for row in propensities if row["changed"] is label]
        )
        for label in (True, False)
    )
    assert np.mean(np.sign(positives[:, None] - negatives) + 1) / 2 >= 0.58
    assert 0.5 <= (positives.sum() + negatives.sum()) / len(positives) <= 2


def test_forecast_meets_quality_thresholds_on_sample_data(spark, data_root):
    def compute_capped_error(column):
        return statistics.mean(
            min(0.05, abs(math.log(row[column] / row["actual"]))) for row in rows
        )

    rows = collect_rows(
        with_schema_check(forecast.fx_next_rate_forecast)(
            spark, str(data_root / "sf0.01")
        )
    )
    assert (
        statistics.mean(row["low"] <= row["actual"] <= row["high"] for row in rows)
        >= 0.8
    )
    assert statistics.median(math.log(row["high"] / row["low"]) for row in rows) <= 0.05
    assert compute_capped_error("predicted") <= 1.25 * compute_capped_error("previous")


def test_segments_meet_quality_thresholds_on_sample_data(spark, data_root):
    tables = InputTables(data_root / "sf0.01")
    items = pd.DataFrame(median_prices(tables)).assign(
        log=lambda pdf: np.log(pdf["price"])
    )
    items["gap"] = items["log"] - items.groupby(list(COUNTRY_PRODUCT_KEY))[
        "log"
    ].transform("mean")
    profiles = items.pivot_table("gap", list(CITY_KEY), "category_code", fill_value=0)
    assignments = pd.DataFrame(
        collect_rows(segments.city_price_segments(spark, tables.path))
    ).set_index(list(CITY_KEY))["segment"]
    labels = assignments[profiles.index].to_numpy()
    centroids = profiles.groupby(assignments).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5 and np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        distances[np.arange(len(labels)), labels].sum()
        <= 0.9 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (categories.category_from_name, 1),
        (imputation.price_imputation, 0),
        (propensity.price_change_propensity, 1),
        (segments.city_price_segments, 1),
    ],
)
def test_models_handle_single_item_input(spark, inbox, job, n_rows):
    # The CRC32 of an empty string is 0, so this item is held out and the training set is empty.
    inbox.add(
        "price_staging", [make_staged_row("", "0", "", 1.0, day) for day in (1, 2)]
    )
    assert len(collect_rows(job(spark, inbox.path))) == n_rows
