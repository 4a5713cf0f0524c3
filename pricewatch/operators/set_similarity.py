"""Exact Jaccard similarity join using prefix filtering (Xiao et al., WWW 2008).

When each set's members are sorted by ascending frequency, two similar sets must share a member in their
prefixes. Only prefix members are joined, so a member present in nearly every set generates no candidates.
Identical sets are deduplicated to one representative before matching. Sets stay in long format and are never collected.

Sets of frequent members still generate many false-positive candidates. Each set therefore carries a small bitmap
of its members (Sandes et al., 2020), which prunes these pairs inside the join, before any pair is shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, ceil, col, count, expr, lit, pmod, xxhash64

from pricewatch.operators.joins import lookup
from pricewatch.operators.sequences import GroupOrder, count_before, group_sum
from pricewatch.sources.workspace import materialize

_SETS_PER_SALT = 1024
_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]


def find_similar_sets(
    members: DataFrame, block: Sequence[str], threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets within a block whose Jaccard similarity is at least ``threshold``.

    ``members`` must contain distinct rows of the block columns, ``set_id`` and ``member``. The result has the block
    columns, ``set_a`` < ``set_b``, ``n_shared`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    members = materialize(members)
    set_key = [*block, "set_id"]
    sets = materialize(_with_representatives(members, block, min_size))
    representatives = sets.filter("set_id = representative").select(*set_key, "size")
    ranked = materialize(
        _rank_members(lookup(members, representatives, set_key, "inner"), block)
    )
    scored_pairs = _overlaps(
        _find_candidate_pairs(ranked, block, Fraction(str(threshold))), ranked, block
    )
    self_pair_exprs = [
        "set_id AS small",
        "set_id AS large",
        "size AS n_shared",
        "1D AS similarity",
    ]
    pairs = scored_pairs.filter(col("similarity") >= threshold).union(
        representatives.selectExpr(*block, *self_pair_exprs)
    )
    return _expand_representative_pairs(pairs, sets, block)


def _with_representatives(
    members: DataFrame, block: Sequence[str], min_size: int
) -> DataFrame:
    """Return sets of at least ``min_size`` with their ``size`` and ``representative``, the lowest ID among identical sets."""
    content_key = [*block, "size", "low", "high"]
    fingerprint = [
        bit_xor(xxhash64(lit(half), "member")).alias(half) for half in ("low", "high")
    ]
    sets = members.groupBy(*block, "set_id").agg(count("*").alias("size"), *fingerprint)
    identical_sets = sets.filter(col("size") >= min_size).groupBy(content_key)
    representatives = identical_sets.agg(
        F.min("set_id").alias("representative"), count("*").alias("n_equal")
    )
    return lookup(sets, representatives, content_key, "inner").drop("low", "high")


def _rank_members(members: DataFrame, block: Sequence[str]) -> DataFrame:
    """Rank members found in multiple sets, rarest first; ``remaining`` counts the set's members from that rank onward."""
    member_key = [*block, "member"]
    frequencies = (
        members.groupBy(member_key).agg(count("*").alias("n_sets")).filter("n_sets > 1")
    )
    shared_members = lookup(members, frequencies, member_key, "inner")
    frequency_order = GroupOrder(
        shared_members, [*block, "set_id"], ["n_sets", "member"]
    )
    ranked = frequency_order.scan(
        shared_members, place=count_before(), n_shareable=group_sum(lit(1))
    )
    return ranked.withColumn("remaining", expr("n_shareable - place")).drop(
        "place", "n_shareable"
    )


def _with_bitmaps(ranked: DataFrame, block: Sequence[str], condition: str) -> DataFrame:
    """Add each set's ``n_shareable`` count and bitmap to the rows matching ``condition``. Each ranked member flips one bit."""
    set_key = [*block, "set_id"]
    hashed = ranked.withColumn(
        "bit", pmod(xxhash64("member"), lit(64 * len(_BITMAP_WORDS))).cast("int")
    )
    word_exprs = [
        expr(
            f"bit_xor(if(bit DIV 64 = {index}, shiftleft(1L, bit % 64), 0L)) AS {word}"
        )
        for index, word in enumerate(_BITMAP_WORDS)
    ]
    bitmaps = hashed.groupBy(set_key).agg(count("*").alias("n_shareable"), *word_exprs)
    return lookup(ranked.filter(condition), bitmaps, set_key, "inner")


def _find_candidate_pairs(
    ranked: DataFrame, block: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return pairs with enough members remaining, starting at a shared member, to reach the threshold.

    At threshold t, the overlap must be at least t / (1 + t) of the combined set sizes: at least t of the larger set
    and 2t / (1 + t) of the smaller. The bounds use integer arithmetic so that rounding cannot drop a pair.
    Each differing bit between two bitmaps implies at least one member that the sets do not share.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    member_key = [*block, "member"]
    large_prefixes = materialize(
        _with_bitmaps(ranked, block, f"remaining * {denominator} >= size * {numerator}")
    )
    small_prefixes = large_prefixes.filter(
        f"remaining * {numerator + denominator} >= size * {2 * numerator}"
    )
    summary = (
        f"struct(size, set_id, remaining, n_shareable, {', '.join(_BITMAP_WORDS)})"
    )
    salt_counts = small_prefixes.groupBy(member_key).agg(
        ceil(count("*") / _SETS_PER_SALT).alias("n_salts")
    )
    small = lookup(small_prefixes, salt_counts, member_key, "inner").selectExpr(
        *member_key, "pmod(xxhash64(set_id), n_salts) AS salt", f"{summary} AS s"
    )
    large = lookup(large_prefixes, salt_counts, member_key, "inner").selectExpr(
        *member_key, "explode(sequence(0, n_salts - 1)) AS salt", f"{summary} AS l"
    )
    hamming_distance = " + ".join(
        f"bit_count(s.{word} ^ l.{word})" for word in _BITMAP_WORDS
    )
    max_overlap = f"least(s.remaining, l.remaining, shiftright(s.n_shareable + l.n_shareable - ({hamming_distance}), 1))"
    can_reach_threshold = (
        f"{max_overlap} * {numerator + denominator} >= (s.size + l.size) * {numerator}"
    )
    return (
        small.join(large, [*member_key, "salt"])
        .filter(f"{can_reach_threshold} AND s < l")
        .selectExpr(
            *block,
            "s.set_id AS small",
            "l.set_id AS large",
            "s.size + l.size AS both_sizes",
        )
        .distinct()
    )


def _overlaps(
    candidates: DataFrame, ranked: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Compute each candidate pair's exact ``n_shared`` and ``similarity`` by looking up the smaller set's members."""

    def select_members(side: str) -> DataFrame:
        return ranked.select(*block, col("set_id").alias(side), "member")

    small_members = candidates.join(select_members("small"), [*block, "small"])
    shared_members = small_members.join(
        select_members("large"), [*block, "large", "member"], "left_semi"
    )
    overlap_counts = shared_members.groupBy(*block, "small", "large", "both_sizes").agg(
        count("*").alias("n_shared")
    )
    return overlap_counts.withColumn(
        "similarity", expr("n_shared / (both_sizes - n_shared)")
    ).drop("both_sizes")


def _expand_representative_pairs(
    pairs: DataFrame, sets: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Expand representative pairs into all set pairs. Salting spreads the pairs of a heavily duplicated set across tasks."""
    salt = f"pmod(xxhash64(set_id), ceil(n_equal / {_SETS_PER_SALT})) AS salt"
    large = sets.selectExpr(*block, "representative AS large", "set_id AS b", salt)
    small = sets.selectExpr(*block, "representative AS small", "set_id AS a")
    return (
        pairs.join(large.drop("b").distinct(), [*block, "large"])
        .join(small, [*block, "small"])
        .join(large, [*block, "large", "salt"])
        .filter("small != large OR a < b")
        .selectExpr(
            *block,
            "least(a, b) AS set_a",
            "greatest(a, b) AS set_b",
            "n_shared",
            "similarity",
        )
    )
