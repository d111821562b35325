"""A logistic regression of a few features for each of any number of groups, in built-ins only.

The parameters are a table with a row per group. A Newton step joins it to the rows, sums loss,
gradient and Hessian per group, and solves each group's small system within its row. Sums are
combined before the shuffle, so a group with a third of the rows makes no task larger. Steps are
limited and halved by the same rules as in `newton`.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paydown.execution import broadcast_stored, materialize
from paydown.models import newton


def fit_per_group(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    features: Sequence[str] = (),
    offset: str = "0D",
    penalty: float = 0.0,
    tolerance: float = newton.TOLERANCE,
) -> DataFrame:
    """Per `key`, the intercept ``b0``, the slopes from ``b1`` on and the ``objective`` reached.

    `groups` gives each key its ``positive_weight`` and ``negative_weight``, and the stored `rows`
    must hold both labels for it. `features` and the fixed part `offset` of the logit are SQL
    expressions. A fit that misses the `tolerance` raises a ``ValueError``.
    """
    terms = ["1D", *features]
    places = range(len(terms))
    start = {f"{name}{i}": F.lit(0.0) for name in ("b", "step") for i in places}
    fits = groups.select(key, "positive_weight", "negative_weight")
    fits = materialize(
        fits.withColumns(
            start | _parse_expressions(objective="double('inf')", done="false")
        )
    )
    for _ in range(newton.MAX_ITERATIONS):
        unsolved = fits.filter("NOT done")
        if unsolved.isEmpty():
            return fits.select(key, *(f"b{i}" for i in places), "objective")
        unsolved = broadcast_stored(unsolved)
        sums = _sums(rows.join(unsolved, key), key, terms, offset)
        advanced = _advance_newton_step(
            sums.join(unsolved, key), places, penalty, tolerance
        )
        fits = materialize(advanced.select(fits.columns).union(fits.filter("done")))
    raise ValueError(f"Some fits had not converged after {newton.MAX_ITERATIONS} steps")


def _sums(rows: DataFrame, key: str, terms: Sequence[str], offset: str) -> DataFrame:
    """Each group's ``loss``, gradient ``g`` and upper Hessian ``h`` at the point it is to try."""
    numbered = list(enumerate(terms))
    logit = " + ".join([offset, *(f"(b{i} + step{i}) * {x}" for i, x in numbered)])
    rows = (
        rows.withColumns(
            _parse_expressions(
                z=logit, weight="if(y_next = 1, positive_weight, negative_weight)"
            )
        )
        .withColumns(
            _parse_expressions(softplus="greatest(z, 0D) + log1p(exp(-abs(z)))")
        )
        .withColumns(
            _parse_expressions(residual="weight * (exp(z - softplus) - y_next)")
        )
        .withColumns(_parse_expressions(curvature="weight * exp(z - 2 * softplus)"))
    )
    pairs = combinations_with_replacement(numbered, 2)
    return rows.groupBy(key).agg(
        F.expr("sum(weight * (softplus - y_next * z)) AS loss"),
        *(F.expr(f"sum(residual * {x}) AS g{i}") for i, x in numbered),
        *(
            F.expr(f"sum(curvature * {x} * {y}) AS h{i}_{j}")
            for (i, x), (j, y) in pairs
        ),
    )


def _advance_newton_step(
    fits: DataFrame, places: range, penalty: float, tolerance: float
) -> DataFrame:
    """Move to the point tried and plan the next step or, if that point is worse, halve the step."""
    ridge = [f"{penalty if i else 0}D" for i in places]
    squares = " + ".join(f"{ridge[i]} * power(b{i} + step{i}, 2)" for i in places)
    fits = fits.withColumns(
        _parse_expressions(
            tried=f"loss + ({squares}) / 2",
            **{f"g{i}": f"g{i} + {ridge[i]} * (b{i} + step{i})" for i in places},
            **{
                f"h{i}_{i}": f"h{i}_{i} + {ridge[i]} + {newton.FLOAT_EPSILON}D"
                for i in places
            },
        )
    )
    for pivot in places:
        later, factor = places[pivot + 1 :], f"h{pivot}_{{}} / h{pivot}_{pivot}".format
        cells = combinations_with_replacement(later, 2)
        reduced = {
            f"h{i}_{j}": f"h{i}_{j} - {factor(i)} * h{pivot}_{j}" for i, j in cells
        }
        reduced |= {f"g{i}": f"g{i} - {factor(i)} * g{pivot}" for i in later}
        fits = fits.withColumns(_parse_expressions(**reduced))
    for i in reversed(places):
        known = "".join(f" + h{i}_{j} * d{j}" for j in places[i + 1 :])
        fits = fits.withColumn(f"d{i}", F.expr(f"-(g{i}{known}) / h{i}_{i}"))

    decrement = " + ".join(f"g{i} * g{i} / h{i}_{i}" for i in places)
    reach = f"greatest({newton.MAX_UNDAMPED_STEP}D, {', '.join(f'2 * abs(step{i})' for i in places)})"
    damping = f"greatest(1D, {', '.join(f'abs(d{i}) / {reach}' for i in places)})"
    better = f"tried <= objective * (1 + {newton.FLOAT_EPSILON}D)"
    return fits.withColumns(
        _parse_expressions(
            objective=f"if({better}, tried, objective)",
            done=f"{better} AND ({decrement}) / 2 <= {tolerance}D * tried",
            **{f"b{i}": f"if({better}, b{i} + step{i}, b{i})" for i in places},
            **{
                f"step{i}": f"if({better}, d{i} / {damping}, step{i} / 2)"
                for i in places
            },
        )
    )


def _parse_expressions(**expressions: str) -> dict[str, Column]:
    return {name: F.expr(expression) for name, expression in expressions.items()}
