"""Two-way fixed effects least squares: ``y = group effect + member effect + noise``.

The member effects are eliminated, because each is the mean of its residuals. What remains is a sparse
system in the group effects, solved by conjugate gradients with a diagonal preconditioner. Every vector
stays a DataFrame, and only five scalars per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from pricewatch.operators.joins import lookup, salted_lookup
from pricewatch.sources.workspace import materialize, self_cleaning

# Aggregates computed per iteration: enough to derive both alpha and beta without a second pass.
_INNER_PRODUCT_EXPRS = (
    "sum(direction * response) AS curvature",
    "sum(residual * residual / weight) AS energy",
    "sum(residual * response / weight) AS coupling",
    "sum(response * response / weight) AS response_energy",
    "max(abs(residual / weight)) AS worst",
)


@self_cleaning
def group_effects(
    observations: DataFrame, tolerance: float = 1e-7, max_steps: int = 10_000
) -> DataFrame:
    """Estimate ``(group, effect)`` from observations ``(group, member, y)`` with one row per group and member.

    Effects are identified only up to a constant among groups connected by shared members, so only their
    differences are meaningful. Groups that share no member are omitted. The solver converges when no group's
    absolute preconditioned residual exceeds ``tolerance``.
    """
    stats = observations.groupBy("member").agg(
        count("*").alias("n_groups"), avg("y").alias("mean")
    )
    shared_obs = materialize(
        salted_lookup(
            observations, stats.filter("n_groups > 1"), ["member"], ["group"], "inner"
        )
    )
    initial_state = shared_obs.groupBy("group").agg(
        count("*").alias("n_members"),
        expr("sum(1 - 1 / n_groups) AS weight"),
        expr("sum(y - mean) AS residual"),
    )
    state = materialize(initial_state).withColumns(
        {"effect": lit(0.0), "direction": expr("residual / weight")}
    )

    for _ in range(max_steps):
        state = materialize(_apply_system_matrix(state, shared_obs))
        products = state.selectExpr(*_INNER_PRODUCT_EXPRS).first().asDict()
        if (products["worst"] or 0.0) <= tolerance:
            return state.select("group", "effect")
        state = _update_solver_state(state, products)
    raise ArithmeticError(f"The effects did not converge in {max_steps} steps.")


def _apply_system_matrix(state: DataFrame, shared_obs: DataFrame) -> DataFrame:
    """Multiply the search direction by the system matrix."""
    edges = shared_obs.select("group", "member")
    with_direction = salted_lookup(
        edges, state.select("group", "direction"), ["group"], ["member"], "inner"
    )
    member_means = with_direction.groupBy("member").agg(avg("direction").alias("mean"))
    group_sums = (
        lookup(edges, member_means, ["member"], "inner")
        .groupBy("group")
        .agg(F.sum("mean").alias("pull"))
    )
    return (
        state.join(group_sums, "group")
        .withColumn("response", expr("n_members * direction - pull"))
        .drop("pull")
    )


def _update_solver_state(state: DataFrame, products: dict[str, float]) -> DataFrame:
    alpha = products["energy"] / products["curvature"]
    next_energy = (
        products["energy"]
        - 2 * alpha * products["coupling"]
        + alpha**2 * products["response_energy"]
    )
    beta = max(next_energy, 0.0) / products["energy"]
    residual = col("residual") - alpha * col("response")
    updates = {
        "effect": col("effect") + alpha * col("direction"),
        "residual": residual,
        "direction": residual / col("weight") + beta * col("direction"),
    }
    return state.withColumns(updates).drop("response")
