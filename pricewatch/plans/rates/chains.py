"""Derive USD cross rates by following conversion paths through currency quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, try_add, when

from pricewatch.defaults import USD_CURRENCY, OFFICIAL_SOURCE
from pricewatch.functions.numeric import is_finite_positive
from pricewatch.operators.conform import all_not_null
from pricewatch.operators.history import is_current
from pricewatch.operators.joins import lookup
from pricewatch.sources.tables import read_table
from pricewatch.sources.workspace import materialize, self_cleaning


def get_current_official_quotes(history: DataFrame) -> DataFrame:
    """Return one current official ``value`` per unit and reference currency."""
    currency_pair = ["unit", "reference_currency"]
    is_current_official = is_current() & (col("source") == OFFICIAL_SOURCE)
    valid_quotes = history.filter(
        is_current_official
        & all_not_null(currency_pair)
        & is_finite_positive(col("value"))
    )
    return valid_quotes.groupBy(currency_pair).agg(
        max_by("value", "version_id").alias("value")
    )


@self_cleaning
def dollar_chains(quotes: DataFrame) -> DataFrame:
    """Find each quoted unit's shortest conversion path to USD: ``hops``, the next currency ``via`` and ``per_usd``.

    Ties are broken by the smallest ``via``, and all three columns are null when no path exists.

    Each quote is an edge to a ``target``. Each iteration relaxes every edge using its target's best known
    route, as in Bellman-Ford. If the target has only one outgoing edge, the two edges are merged (pointer jumping),
    so edges along a non-branching path double in length each time and long paths converge in few iterations.
    """
    edges = quotes.filter(col("unit") != USD_CURRENCY).selectExpr(
        "unit",
        "reference_currency AS via",
        "reference_currency AS target",
        "1 AS length",
        "value AS factor",
    )
    targets_usd = col("target") == USD_CURRENCY
    edges = edges.withColumns(
        {"hops": when(targets_usd, 1), "per_usd": when(targets_usd, col("factor"))}
    )
    edges = materialize(_extend_legs(edges))
    while not edges.filter("improved").isEmpty():
        edges = materialize(_extend_legs(edges))
    return _select_best_routes(edges).select("unit", "route.*")


def _select_best_routes(edges: DataFrame) -> DataFrame:
    """Return each unit's best known ``route``, plus ``only_leg`` if it has exactly one outgoing edge."""
    return edges.groupBy("unit").agg(
        expr("min(if(hops IS NULL, NULL, struct(hops, via, per_usd))) AS route"),
        expr("if(count(*) = 1, min(struct(target, length, factor)), NULL) AS only_leg"),
    )


def _extend_legs(edges: DataFrame) -> DataFrame:
    with_target_routes = lookup(
        edges,
        _select_best_routes(edges).withColumnRenamed("unit", "target"),
        ["target"],
    )
    hops = expr("coalesce(length + route.hops, hops)")
    per_usd = expr("coalesce(factor * route.per_usd, per_usd)")
    # Floating-point multiplication is not associative; use a tolerance so rounding does not trigger another iteration.
    rate_unchanged = (per_usd == col("per_usd")) | (
        F.abs(per_usd - col("per_usd")) <= 1e-12 * per_usd
    )
    # An edge in a cycle would double indefinitely; stop extending it once its length would overflow.
    extended_length = try_add("length", "only_leg.length")
    return with_target_routes.select(
        "unit",
        "via",
        when(extended_length.isNotNull(), col("only_leg.target"))
        .otherwise(col("target"))
        .alias("target"),
        coalesce(extended_length, "length").alias("length"),
        when(extended_length.isNotNull(), expr("factor * only_leg.factor"))
        .otherwise(col("factor"))
        .alias("factor"),
        hops.alias("hops"),
        per_usd.alias("per_usd"),
        (~hops.eqNullSafe(col("hops")) | ~rate_unchanged).alias("improved"),
    )


def fx_usd_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every currency's USD rate by following current official quotes over any number of hops."""
    return dollar_chains(
        get_current_official_quotes(read_table(spark, data_dir, "fx_history"))
    )
