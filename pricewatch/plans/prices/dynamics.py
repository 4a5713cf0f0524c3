"""Price dynamics: indices, change frequency, promotions, outliers and forward-filled panels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    expr,
    lag,
    lead,
    least,
    lit,
    median,
    row_number,
    unix_date,
    when,
)

from pricewatch.operators.quantiles import exact_quantiles
from pricewatch.plans.prices.cleaning import (
    build_price_timelines,
    item_timeline_window,
    item_window,
)
from pricewatch.schemas import CATEGORY_KEY, ITEM_KEY
from pricewatch.sources.tables import read_table
from pricewatch.sources.versioned import publish_snapshot
from pricewatch.sources.workspace import materialize, generate_folder_path


def _read_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_price_timelines(read_table(spark, data_dir, "price_staging"))


def with_previous_price(daily_prices: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_price`` from the item's previous observation."""
    window = item_timeline_window()
    return daily_prices.withColumns(
        {
            "previous_date": lag("run_date").over(window),
            "previous_price": lag("price").over(window),
        }
    )


def compute_chained_index(daily_prices: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100) per country and category.

    Each ``link`` is the geometric mean of the price ratios of the items present in both a run and the
    category's previous run, so added or removed items do not affect it.
    """
    date_pair_stats = (
        with_previous_price(daily_prices)
        .groupBy(*CATEGORY_KEY, "run_date", "previous_date")
        .agg(
            count("*").alias("n_items"),
            expr("sum(ln(price) - ln(previous_price)) AS log_ratios"),
        )
    )
    category_window = Window.partitionBy(*CATEGORY_KEY).orderBy(unix_date("run_date"))
    previous_run = F.max("run_date").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    links = (
        date_pair_stats.withColumn("is_matched", col("previous_date") == previous_run)
        .groupBy(*CATEGORY_KEY, "run_date")
        .agg(
            expr("sum(if(is_matched, n_items, 0)) AS n_matched"),
            expr("sum(if(is_matched, log_ratios / n_items, 0)) AS log_link"),
        )
    )
    index = 100 * exp(F.sum("log_link").over(category_window))
    return links.select(
        *CATEGORY_KEY,
        "run_date",
        "n_matched",
        exp("log_link").alias("link"),
        index.alias("price_index"),
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily chained price index per country and category."""
    return compute_chained_index(_read_timelines(spark, data_dir))


def compute_change_frequency(daily_prices: DataFrame) -> DataFrame:
    """Count day-over-day price rises and cuts per category, with the median price ratio for each direction."""
    transitions = with_previous_price(daily_prices).filter(
        "datediff(run_date, previous_date) = 1"
    )
    transitions = transitions.select(
        *CATEGORY_KEY,
        expr(
            "CASE WHEN price > previous_price THEN 'rise' WHEN price < previous_price THEN 'cut' END AS move"
        ),
        expr("price / previous_price AS ratio"),
        (row_number().over(item_timeline_window()) == 1).alias("is_first"),
    )
    ratios = materialize(
        transitions.groupBy(*CATEGORY_KEY, "move", "ratio").agg(
            count("*").alias("n"), count_if("is_first").alias("n_first")
        )
    )
    counts = ratios.groupBy(*CATEGORY_KEY).agg(
        expr("sum(n_first) AS n_items"),
        expr("sum(n) AS n_steps"),
        expr("sum(if(move = 'rise', n, 0)) AS n_rises"),
        expr("sum(if(move = 'cut', n, 0)) AS n_cuts"),
    )
    medians = exact_quantiles(
        ratios.filter("move IS NOT NULL"),
        [*CATEGORY_KEY, "move"],
        "ratio",
        {"median": 0.5},
        "n",
    )
    medians = medians.groupBy(*CATEGORY_KEY).agg(
        expr("max(if(move = 'rise', median, NULL)) AS median_rise"),
        expr("max(if(move = 'cut', median, NULL)) AS median_cut"),
    )
    frequencies = counts.withColumn(
        "change_share", expr("(n_rises + n_cuts) / n_steps")
    )
    return frequencies.join(medians, list(CATEGORY_KEY), "left")


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency, direction and size of price changes per category."""
    return compute_change_frequency(_read_timelines(spark, data_dir))


def detect_temporary_offers(daily_prices: DataFrame, max_days: int) -> DataFrame:
    """Find price drops where the next change restores the previous price within ``max_days``."""
    window = item_timeline_window()
    price_periods = with_previous_price(daily_prices).filter(
        "NOT price <=> previous_price"
    )
    price_periods = price_periods.select(
        *ITEM_KEY,
        col("run_date").alias("started_on"),
        lead("run_date").over(window).alias("ended_on"),
        col("previous_price").alias("regular_price"),
        col("price").alias("offer_price"),
        lead("price").over(window).alias("price_after"),
    )
    is_reverted_drop = expr(
        "offer_price < regular_price AND price_after = regular_price"
    )
    return price_periods.filter(
        is_reverted_drop & (datediff("ended_on", "started_on") <= max_days)
    ).drop("price_after")


def price_promotions(
    spark: SparkSession, data_dir: str, max_days: int = 14
) -> DataFrame:
    """Detect promotions: temporary price drops that revert to exactly the previous price."""
    return detect_temporary_offers(_read_timelines(spark, data_dir), max_days)


def detect_price_outliers(
    daily_prices: DataFrame, factor: float, min_prices: int
) -> DataFrame:
    """Find prices over ``factor`` times above or below the item's median, for items with at least ``min_prices`` prices."""
    window = item_window()
    price = col("price")
    median_price = col("usual_price")
    prices_with_stats = daily_prices.select(
        "row_id",
        "price",
        median(price).over(window).alias("usual_price"),
        count("*").over(window).alias("n_prices"),
    )
    direction = when(price > median_price * factor, "high").when(
        price < median_price / factor, "low"
    )
    return (
        prices_with_stats.filter(col("n_prices") >= min_prices)
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor: float = 4.0,
    min_prices: int = 5,
) -> DataFrame:
    """Find mis-scaled prices by comparing each with its item's median price, and publish them for review."""
    output_dir = output_dir or generate_folder_path(spark, "price-outliers")
    return publish_snapshot(
        detect_price_outliers(_read_timelines(spark, data_dir), factor, min_prices),
        f"{output_dir}/flagged",
    )


def build_daily_panel(staging: DataFrame, max_age_days: int) -> DataFrame:
    """Return one row per item and day, forward-filling each observed price for up to ``max_age_days``."""
    prices = build_price_timelines(staging).withColumn(
        "next_date", lead("run_date").over(item_timeline_window())
    )
    last_day = coalesce(
        date_sub("next_date", 1), staging.agg(F.max("run_date")).scalar()
    )
    fill_ranges = prices.withColumn(
        "oldest", least(datediff(last_day, "run_date"), lit(max_age_days))
    )
    filled_prices = fill_ranges.withColumn(
        "age_days", expr("explode(sequence(0, oldest))")
    )
    return filled_prices.selectExpr(
        *ITEM_KEY, "date_add(run_date, age_days) AS day", "price", "age_days"
    )


def price_gap_fill(
    spark: SparkSession, data_dir: str, max_age_days: int = 3
) -> DataFrame:
    """Build a daily price panel from sparse snapshots, forward-filling each item's price over short gaps."""
    return build_daily_panel(read_table(spark, data_dir, "price_staging"), max_age_days)
