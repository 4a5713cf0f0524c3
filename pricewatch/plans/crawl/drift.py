"""Detect responses whose structure has drifted from their source's baseline.

A source is one rate feed, or one page kind on one portal. Its baseline is built from its earliest runs, using
only responses that yielded rows, so a redesign is detected regardless of its page count or duration.
Sources with the same selectors form a family. Family-level statistics identify the markers that vary with content,
which cannot be inferred from a single feed with one response a day.
"""

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    rank,
    regexp_extract,
    sort_array,
    xxhash64,
)

from pricewatch.functions.dates import utc_time
from pricewatch.functions.status import fetch_succeeded
from pricewatch.functions.structure import ROW_WIDTH_PREFIX, extract_structure_markers
from pricewatch.operators.joins import semi_join, lacking_key, lookup
from pricewatch.plans.crawl.pages import (
    parse_forms,
    parse_home_pages,
    parse_price_lists,
    parse_trees,
)
from pricewatch.plans.rates.extraction import parse_quotes
from pricewatch.plans.rates.layouts import BUILT_IN_LAYOUTS
from pricewatch.sources.tables import read_documents, read_table
from pricewatch.sources.workspace import materialize, self_cleaning

SOURCE_KEY = ("family", "source")
BASELINE_RUNS = 3

_STRUCTURE_KEY = (*SOURCE_KEY, "markers")
_RESPONSE_COLUMNS = (
    *_STRUCTURE_KEY,
    "payload_id",
    "fetched_at",
    "run",
    "page",
    "is_unreadable",
    "gives_rows",
)
# A marker is stable if, when one response has it, another from the same source has it with at least this probability.
_STABLE_MARKER_THRESHOLD = 0.99


def prepare_rate_responses(payloads: DataFrame, feeds: DataFrame) -> DataFrame:
    """Prepare rate responses for ``drift_groups``. Responses whose layout has no extractor count as successfully parsed."""
    quotes = parse_quotes(
        _with_markers(payloads).join(feeds.select("feed_id", "layout"), "feed_id"),
        BUILT_IN_LAYOUTS,
    )
    response_cols = {
        "family": col("layout"),
        "source": format_string("feed %d", "feed_id"),
        "run": col("run_date").cast("string"),
        "page": lit(""),
        "is_unreadable": expr("error <=> 'content'"),
        "gives_rows": expr("NOT error <=> 'content'"),
    }
    return quotes.withColumns(response_cols).select(*_RESPONSE_COLUMNS)


def prepare_portal_responses(pages: DataFrame) -> DataFrame:
    """Prepare portal pages for ``drift_groups``."""

    def parse_responses(
        parse: Callable[[DataFrame], DataFrame], has_rows_expr: str
    ) -> DataFrame:
        response_cols = {
            "family": col("kind"),
            "source": regexp_extract("url", "://([^/?#]*)", 1),
            "run": col("run_id"),
            "page": concat_ws("/", "city_code", "category_code"),
            "is_unreadable": col("error").isNotNull(),
            "gives_rows": expr(f"error IS NULL AND {has_rows_expr}"),
        }
        return (
            parse(_with_markers(pages))
            .withColumns(response_cols)
            .select(*_RESPONSE_COLUMNS)
        )

    responses_by_kind = [
        parse_responses(parse_home_pages, "size(cities) > 0"),
        parse_responses(lambda forms: parse_forms(forms, ["city_form"]), "true"),
        parse_responses(parse_trees, "size(categories) > 0"),
        parse_responses(parse_price_lists, "size(prices) > 0"),
    ]
    return reduce(DataFrame.union, responses_by_kind).dropDuplicates(
        ["run", "payload_id"]
    )


def _with_markers(fetches: DataFrame) -> DataFrame:
    successful_fetches = fetches.filter(fetch_succeeded() & col("body").isNotNull())
    return successful_fetches.withColumn(
        "markers", extract_structure_markers(col("body"))
    )


@self_cleaning
def drift_groups(responses: DataFrame, baseline_runs: int = BASELINE_RUNS) -> DataFrame:
    """Return responses with ``novel`` or ``missing`` markers, assigned to groups by family and both marker lists.

    A source's baseline is the first half of its runs, capped at ``baseline_runs``. A response ``is_harmful`` if
    it yields no rows or its row width changed, which shifts the cells extracted by position. A list that has
    never had rows is expected to lack row markers, so this does not count as drift.
    """
    responses = materialize(responses)
    expected, known, optional = _profile_baseline_markers(
        _build_baseline(responses, baseline_runs)
    )
    structures = materialize(responses.select(*_STRUCTURE_KEY).distinct())
    unknown = lacking_key(
        structures.withColumn("marker", explode("markers")),
        known,
        [*SOURCE_KEY, "marker"],
    )
    novel = (
        lacking_key(unknown, optional, ["family", "marker"])
        .groupBy(*_STRUCTURE_KEY)
        .agg(_collect_sorted_markers().alias("novel"))
    )
    marker_diffs = lookup(
        lookup(structures, expected, SOURCE_KEY, "inner"), novel, _STRUCTURE_KEY
    ).selectExpr(
        *_STRUCTURE_KEY,
        "concat_ws(' ', array_except(usual, markers)) AS missing",
        "concat_ws(' ', novel) AS novel",
    )
    drift_candidates = lookup(
        responses,
        marker_diffs.filter("missing != '' OR novel != ''"),
        _STRUCTURE_KEY,
        "inner",
    )

    first_nonempty_runs = (
        responses.filter("gives_rows")
        .groupBy(*SOURCE_KEY, "page")
        .agg(F.min("run").alias("first_rows"))
    )
    drifted = lookup(
        drift_candidates, first_nonempty_runs, [*SOURCE_KEY, "page"]
    ).filter("novel != '' OR gives_rows OR is_unreadable OR first_rows <= run")
    classification_cols = {
        "group_id": F.hex(xxhash64("family", "missing", "novel")),
        "is_harmful": ~col("gives_rows")
        | concat("missing", "novel").contains(ROW_WIDTH_PREFIX),
    }
    drifted = materialize(drifted.withColumns(classification_cols))
    groups = drifted.groupBy("group_id").agg(
        count("*").alias("group_size"), F.min("fetched_at").alias("first_seen")
    )
    return lookup(drifted, groups, ["group_id"]).select(
        *SOURCE_KEY,
        "run",
        "payload_id",
        *groups.columns,
        "missing",
        "novel",
        "is_unreadable",
        "is_harmful",
    )


def _build_baseline(responses: DataFrame, baseline_runs: int) -> DataFrame:
    """Return each baseline structure with its response count ``n``. A source has about one run per day."""
    valid_responses = responses.filter("gives_rows")
    source_window = Window.partitionBy(*SOURCE_KEY)
    run_limit = greatest(
        least(count("*").over(source_window) / 2, lit(baseline_runs)), lit(1)
    )
    runs = (
        valid_responses.select(*SOURCE_KEY, "run")
        .distinct()
        .withColumn("is_early", rank().over(source_window.orderBy("run")) <= run_limit)
    )
    baseline_responses = semi_join(
        valid_responses, runs.filter("is_early"), [*SOURCE_KEY, "run"]
    )
    return materialize(
        baseline_responses.groupBy(*_STRUCTURE_KEY).agg(
            count("*").cast("double").alias("n")
        )
    )


def _profile_baseline_markers(
    baseline: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the expected (``usual``) markers per source, known markers per source and optional markers per family."""
    totals = baseline.groupBy(*SOURCE_KEY).agg(F.sum("n").alias("total"))
    counts = (
        baseline.withColumn("marker", explode("markers"))
        .groupBy(*SOURCE_KEY, "marker")
        .agg(F.sum("n").alias("n"))
    )
    known = materialize(lookup(counts, totals, SOURCE_KEY))
    families = totals.groupBy("family").agg(count("*").alias("n_sources"))
    # If no source has two responses to compare, a marker is stable only if the whole family has it.
    stability = expr(
        "coalesce(try_divide(sum(n * (n - 1)), sum(n * (total - 1))), count(*) / max(n_sources))"
    )
    markers = (
        lookup(known, families, ["family"])
        .groupBy("family", "marker")
        .agg(stability.alias("steadiness"))
    )
    optional = materialize(markers.filter(col("steadiness") < _STABLE_MARKER_THRESHOLD))
    stable = lacking_key(
        known.filter(col("n") >= _STABLE_MARKER_THRESHOLD * col("total")),
        optional,
        ["family", "marker"],
    )
    # The collected list is bounded: it cannot be much longer than the marker list of a single response.
    expected = stable.groupBy(*SOURCE_KEY).agg(_collect_sorted_markers().alias("usual"))
    return totals.join(expected, list(SOURCE_KEY), "left"), known, optional


def _collect_sorted_markers() -> Column:
    return sort_array(collect_list("marker"))


def detect_layout_drift(
    spark: SparkSession,
    data_dir: str,
    baseline_runs: int = BASELINE_RUNS,
    since: datetime = datetime.min,
) -> DataFrame:
    """Group responses that drifted from their source's baseline structure, so that each group needs a single fix.

    Fix the harmful groups first. Then move ``since`` past the redesign to make the new layout the baseline.
    """
    payloads, pages = (
        read_documents(spark, data_dir, table).filter(
            col("fetched_at") >= utc_time(since)
        )
        for table in ("fx_payloads", "price_pages")
    )
    rate_responses = prepare_rate_responses(
        payloads, read_table(spark, data_dir, "fx_feeds")
    )
    return drift_groups(
        rate_responses.union(prepare_portal_responses(pages)), baseline_runs
    )


def detect_portal_redesigns(
    spark: SparkSession, data_dir: str, baseline_runs: int = BASELINE_RUNS
) -> DataFrame:
    """List portal redesigns, defined as layout drift that persists across consecutive runs of the daily probe.

    The crawls supply the baseline. A redesign ``is_ongoing`` if the latest probe still detected it. An intermittent
    maintenance page does not count as a redesign.
    """
    probes = read_documents(spark, data_dir, "probe_pages")
    responses = materialize(
        prepare_portal_responses(
            read_documents(spark, data_dir, "price_pages").union(probes)
        )
    )
    probe_runs = (
        semi_join(responses, probes.selectExpr("run_id AS run"), ["run"])
        .select(*SOURCE_KEY, "run")
        .distinct()
    )
    ranked_runs = probe_runs.withColumn(
        "age", rank().over(Window.partitionBy(*SOURCE_KEY).orderBy(desc("run")))
    )
    drift_summary = (
        lookup(
            drift_groups(responses, baseline_runs),
            ranked_runs,
            [*SOURCE_KEY, "run"],
            "inner",
        )
        .groupBy(*SOURCE_KEY, "group_id", "missing", "novel")
        .agg(
            F.min("run").alias("first_run"),
            F.max("run").alias("last_run"),
            count("*").alias("n_pages"),
            bool_or("is_harmful").alias("is_harmful"),
            expr("min(age) = 1 AS is_ongoing"),
            expr(
                "arrays_overlap(collect_set(age), collect_set(age + 1)) AS has_lasted"
            ),
        )
    )
    return drift_summary.filter("has_lasted").drop("has_lasted")
