"""URL filtering with manual rules and a tree of path templates learned per host.

The tree is built one level at a time for all hosts at once. Numbers and identifiers in a segment become wildcards.
A branch keeps its segment name only if its labels differ significantly from those of its siblings; all others merge
into ``*`` and pool their labels. A template is rejected if its purity (smoothed fraction of bad labels) is high.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from pricewatch.functions.text import lower_ascii
from pricewatch.operators.joins import lookup, salted_lookup
from pricewatch.sources.workspace import materialize, self_cleaning

# UUIDs and long hexadecimal keys.
_IDENTIFIER = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"


class Rule(NamedTuple):
    """An allow or block rule that matches URLs by host (including subdomains) and path prefix."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Parameters for learning the path template tree.

    A branch stays separate if it has at least ``min_labels`` labels and differs from its siblings by more than
    ``min_z`` standard errors. Segments beyond ``depth`` collapse into a trailing ``**``. Template purity is smoothed
    towards host purity, and host purity towards the global rate, with a prior weight of ``smoothing`` labels.
    """

    min_labels: int = 5
    min_z: float = 3.0
    depth: int = 8
    smoothing: float = 4.0
    reject_purity: float = 0.7


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    tree: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, template, purity)`` for each ``(page_id, url)`` row.

    ``labels`` holds ``(url, bad)`` training examples; each row counts once and null labels are ignored. The longest
    matching rule applies, with ties broken by rule order. If no rule matches, the URL's template sets the verdict,
    and hosts without labels are allowed. A URL that is null or lacks ``://`` gets an empty host and path. Null ids
    and duplicate rows are preserved.
    """
    urls = materialize(_parse_urls(pages, "page_id"))
    all_urls = _parse_urls(labels.filter("bad IS NOT NULL"), "bad").unionByName(
        urls, allowMissingColumns=True
    )
    shapes = all_urls.groupBy("host", "shape").agg(
        count("bad").alias("n_labels"), count_if("bad").alias("n_bad")
    )
    scored_urls = salted_lookup(
        urls, learn_templates(shapes, tree), ["host", "shape"], ["page_id", "path"]
    )
    return scored_urls.withColumn("ruling", _match_longest_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "ruling[0] AS rule",
        "coalesce(ruling[1], if(rejected, 'block', 'allow')) AS verdict",
        "template",
        "purity",
    )


@self_cleaning
def learn_templates(
    shapes: DataFrame, tree: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn ``(host, shape, template, purity, rejected)`` from label counts ``(host, shape, n_labels, n_bad)``."""
    paths = materialize(
        shapes.withColumns({"segments": split("shape", "/"), "template": lit("")})
    )
    max_depth, n_labels, n_bad = paths.agg(
        F.max(size("segments") - 1), F.sum("n_labels"), F.sum("n_bad")
    ).first()
    for level in range(1, min(max_depth or 0, tree.depth) + 1):
        paths = materialize(_extend_templates(paths, level, tree))
    wildcard_suffix = when(size("segments") - 1 > tree.depth, "/**").otherwise("")
    paths = paths.withColumn("template", concat("template", wildcard_suffix))

    def smooth_rate(prior: Column) -> Column:
        return (col("n_bad") + tree.smoothing * prior) / (
            col("n_labels") + tree.smoothing
        )

    global_rate = lit(((n_bad or 0) + 1) / ((n_labels or 0) + 2))
    hosts = _sum_label_counts(paths, "host").select(
        "host", smooth_rate(global_rate).alias("prior"), expr("n_labels > 0 AS known")
    )
    purity = smooth_rate(col("prior"))
    templates = lookup(
        _sum_label_counts(paths, "host", "template"), hosts, ["host"]
    ).select(
        "host",
        "template",
        purity.alias("purity"),
        (col("known") & (purity >= tree.reject_purity)).alias("rejected"),
    )
    return salted_lookup(
        paths.select("host", "shape", "template"),
        templates,
        ["host", "template"],
        ["shape"],
    )


def _extend_templates(paths: DataFrame, level: int, tree: TreeSettings) -> DataFrame:
    """Append this level's segment to each template if it differs significantly from its siblings, else ``*``."""
    node_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    paths = paths.withColumn("segment", get("segments", level))
    branches = _sum_label_counts(
        paths.filter("segment IS NOT NULL AND n_labels > 0"), *branch_keys
    )
    nodes = _sum_label_counts(branches, *node_keys).selectExpr(
        *node_keys, "double(n_labels) AS n_all", "n_bad / n_labels AS rate"
    )
    # Two-proportion z-test of a branch against its siblings, squared and rearranged to avoid division.
    deviation = expr("pow(n_bad - n_labels * rate, 2) * n_all")
    variance = expr("rate * (1 - rate) * n_labels * (n_all - n_labels)")
    candidates = lookup(
        branches.filter(col("n_labels") >= tree.min_labels), nodes, node_keys
    )
    significant = candidates.filter(deviation > tree.min_z**2 * variance).selectExpr(
        *branch_keys, "segment AS name"
    )
    next_segment = when(col("segment").isNotNull(), coalesce("name", lit("*")))
    joined = salted_lookup(paths, significant, branch_keys, ["shape"])
    return joined.withColumn("template", concat_ws("/", "template", next_segment)).drop(
        "segment", "name"
    )


def _sum_label_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("n_labels").alias("n_labels"), F.sum("n_bad").alias("n_bad")
    )


def _parse_urls(rows: DataFrame, passthrough_col: str) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and ``shape`` (the path with wildcards for identifiers and numbers)."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    shape = regexp_replace(regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}")
    return rows.select(
        passthrough_col, lower_ascii(host).alias("host"), path.alias("path")
    ).withColumn("shape", shape)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    host, path = col("host"), col("path")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*match_exprs, lit(None).cast("array<string>"))
