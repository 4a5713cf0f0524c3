"""Data quality checks for the rate history and incoming observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, unix_date, when

from pricewatch.defaults import PROTECTED_SOURCES
from pricewatch.operators.conform import all_not_null, require_empty
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.history import HistoryRules, end_day, is_current
from pricewatch.operators.sequences import (
    GroupOrder,
    lead_value,
    group_sum,
    max_before,
    previous,
)
from pricewatch.plans.rates.observations import series_rules, get_valid_observations
from pricewatch.schemas import ARRIVAL_ORDER, SERIES_KEY
from pricewatch.sources.tables import read_table


def get_current_rates(history: DataFrame, rules: HistoryRules) -> DataFrame:
    """Return the latest current version of each key; ``n_current`` above 1 indicates a conflict."""
    current = history.filter(is_current()).select(
        *rules.key, "version_id", "value", "since"
    )
    latest = get_latest_by_key(
        current, rules.key, ["since", "version_id"], n_current=count("*")
    )
    return latest.withColumn("protected", rules.is_protected())


def fx_current_rates(
    spark: SparkSession,
    data_dir: str,
    protected_sources: Sequence[str] = PROTECTED_SOURCES,
) -> DataFrame:
    """Return the current rate for each series, flagging protected sources and conflicts."""
    return get_current_rates(
        read_table(spark, data_dir, "fx_history"), series_rules(protected_sources)
    )


def find_late_observations(observations: DataFrame) -> DataFrame:
    """Find observations dated before the latest date seen so far (``'late'``), or on it with a new value (``'correction'``).

    When merged in arrival order, a late observation can produce an inverted interval and a correction an empty one.
    """
    valid = get_valid_observations(observations)
    with_previous = GroupOrder(valid, SERIES_KEY, ARRIVAL_ORDER).scan(
        valid,
        newest_before=max_before(col("source_date")),
        previous_value=previous("value"),
    )
    classified = with_previous.selectExpr(
        "obs_id",
        "if(source_date < newest_before, 'late', 'correction') AS kind",
        "source_date",
        "newest_before",
        "datediff(newest_before, source_date) AS days_behind",
        "value != previous_value AS changes_value",
    )
    return classified.filter("days_behind > 0 OR (days_behind = 0 AND changes_value)")


def fx_late_observations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List late-arriving observations and same-day corrections; in strict mode, a late arrival fails the job."""
    flagged = find_late_observations(read_table(spark, data_dir, "fx_observations"))
    if strict:
        require_empty(flagged.filter("kind = 'late'"), "Some observations arrived late")
    return flagged


def audit_history(history: DataFrame) -> DataFrame:
    """Return one row per live version and problem. Versions that fail row-level checks skip the cross-version checks."""
    row_problem = (
        when(~all_not_null([*SERIES_KEY, "value", "since"]), "incomplete")
        .when(expr("until < since"), "inverted")
        .when(expr("until = since"), "empty")
    )
    live_versions = history.filter("deleted_at IS NULL").withColumn(
        "problem", row_problem
    )
    valid_versions = live_versions.filter("problem IS NULL").select(
        *SERIES_KEY, "version_id", "since", "until"
    )
    is_open = col("until").isNull()
    start_day = unix_date("since")
    with_series_stats = GroupOrder(
        valid_versions, SERIES_KEY, ["since", "version_id"]
    ).scan(
        valid_versions,
        reached=max_before(end_day()),
        n_open=group_sum(is_open.cast("int")),
        next_version=lead_value("version_id"),
    )
    problems = array(
        when(start_day < col("reached"), "overlap"),
        when(start_day > col("reached"), "gap"),
        when(is_open & (col("n_open") > 1), "many_current"),
        when(expr("next_version IS NULL AND n_open = 0"), "no_current"),
    )
    cross_version_problems = with_series_stats.select(
        "version_id", explode(problems).alias("problem")
    )
    return (
        live_versions.select("version_id", "problem")
        .union(cross_version_problems)
        .filter("problem IS NOT NULL")
    )


def fx_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the rate history for gaps, overlaps, invalid intervals and missing or conflicting current versions."""
    return audit_history(read_table(spark, data_dir, "fx_history"))
