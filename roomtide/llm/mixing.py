"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Documents with the same values in all dimensions form a cell. Iterative proportional fitting, or
raking (Deming and Stephan, 1940), scales the cell weights to each dimension's targets in turn until
they converge. A cell's weight, capped at 1, is the sampling probability of each of its documents.
Everything runs in Spark SQL.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.frames import deterministic_uniform, unique_column_name, text_or_empty
from roomtide.operators.skew import join_lookup
from roomtide.workspace import create_literal_df, materialize

MAX_CELLS_IN_ONE_TASK = 100_000
_SWEEPS_PER_CHECK = 8
# Prevents weights from overflowing when a target is infeasible.
_MAX_WEIGHT = 1e9


class TemperatureSampling(NamedTuple):
    """Target shares proportional to ``tokens ** exponent``, which upweights small classes.

    No class is upweighted by more than ``max_boost`` relative to the largest.
    """

    exponent: float = 0.5
    max_boost: float = 1.5


Target = TemperatureSampling | Mapping[str | None, float]


def word_count() -> Column:
    """Count the words in ``text``, as a proxy for the token count that needs no tokenizer."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")


def mix(
    documents: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens: Column | None = None,
    probability_column: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a sample containing about ``fraction`` of the ``tokens`` (by default, words).

    See ``calibrate`` for ``targets``. Sampling depends only on a row's id, its cell and the seed,
    so duplicate rows are kept or dropped together, as are a cell's rows with a null id. Empty texts
    count as zero tokens and are sampled at their cell's rate; a class with only empty texts is
    excluded. If ``probability_column`` is given, that column is added or replaced.
    """
    cell_col = unique_column_name(documents, "cell")
    prob_col = unique_column_name(documents, "chance")
    cell_probs = calibrate(documents, targets, fraction, tokens).select(
        "cell", "probability"
    )
    joined = join_lookup(
        documents.withColumn(cell_col, _cell_key(targets)),
        cell_probs.toDF(cell_col, prob_col),
        cell_col,
    )
    sampled = joined.filter(
        deterministic_uniform("doc_id", seed) < F.col(prob_col)
    ).drop(cell_col)
    if probability_column is None:
        return sampled.drop(prob_col)
    cols_to_drop = [] if probability_column == prob_col else [probability_column]
    return sampled.drop(*cols_to_drop).withColumnRenamed(prob_col, probability_column)


def calibrate(
    documents: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens: Column | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int = 64,
) -> DataFrame:
    """Return ``(cell, tokens, probability)``, with each cell's values in the order of ``targets``.

    ``targets`` maps each column to ``TemperatureSampling()`` or to weights by value. Weights are
    normalised to sum to 1 over the values that have tokens. Null is treated as a regular value, and
    missing weights default to zero. Sampling is without replacement, so a target that exceeds the
    available tokens cannot be met; a warning then reports the relative error.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "Give at least one target, and a fraction above 0 and up to 1."
        )
    tokens = word_count() if tokens is None else F.coalesce(tokens, F.lit(0))
    token_counts = documents.select(
        _cell_key(targets).alias("cell"), tokens.alias("tokens")
    )
    cells = materialize(
        token_counts.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    )
    num_cells, total_tokens = cells.selectExpr(
        "count(*)", "double(coalesce(sum(tokens), 0))"
    ).first()

    axes = range(len(targets))
    # Wrap each value in a single-element array to get null-safe join and grouping keys.
    cells = cells.select(
        "*", *(F.slice("cell", n + 1, 1).alias(f"class{n}") for n in axes)
    )
    raked = cells.withColumn("weight", F.lit(float(fraction)))
    for axis, target in enumerate(targets.values()):
        raked = join_lookup(
            raked,
            _compute_token_targets(cells, axis, target, fraction * total_tokens),
            f"class{axis}",
        )

    raked, max_error = materialize(raked), 0.0
    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        raked, max_error = _rake(
            raked, axes, in_one_task=num_cells <= MAX_CELLS_IN_ONE_TASK
        )
        if max_error <= tolerance:
            break
    else:
        warnings.warn(
            f"A target of the mixture is missed by {max_error:.1%}.", stacklevel=2
        )
    return raked.selectExpr(
        "cell", "tokens", "round(least(weight, 1D), 9) AS probability"
    )


def _cell_key(targets: Mapping[str, Target]) -> Column:
    return F.array(*(F.col(dimension).cast("string") for dimension in targets))


def _compute_token_targets(
    cells: DataFrame, axis: int, target: Target, token_budget: float
) -> DataFrame:
    """Compute the sample's target token count for each class of one dimension."""
    key = f"class{axis}"
    classes = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
    if isinstance(target, TemperatureSampling):
        relative_size = F.col("tokens") / (classes.agg(F.max("tokens")).first()[0] or 1)
        share = F.least(
            relative_size**target.exponent, relative_size * target.max_boost
        )
    else:
        if min(target.values(), default=0) < 0:
            raise ValueError("Target weights cannot be negative.")
        weight_rows = [
            {key: [value], "stated": weight} for value, weight in target.items()
        ]
        schema = f"{key} array<string>, stated double"
        classes = classes.join(
            create_literal_df(cells.sparkSession, weight_rows, schema), key, "left"
        )
        share = F.expr("if(tokens > 0, coalesce(stated, 0D), 0D)")
    total_share = classes.agg(F.sum(share)).first()[0] or 1.0
    return classes.select(
        key, (share / total_share * token_budget).alias(f"goal{axis}")
    )


def _rake(cells: DataFrame, axes: range, in_one_task: bool) -> tuple[DataFrame, float]:
    """Run several sweeps over all dimensions; return the cells and the maximum relative error."""
    cells = cells.coalesce(1) if in_one_task else cells
    for axis in list(axes) * _SWEEPS_PER_CHECK:
        factor = f"coalesce(try_divide(goal{axis}, reached), sign(goal{axis}))"
        weight = F.expr(f"least(weight * {factor}, {_MAX_WEIGHT}D)")
        cells = _with_expected_tokens(cells, axis, in_one_task).withColumn(
            "weight", weight
        )
    cells = cells.withColumn("miss", F.lit(0.0))
    for axis in axes:
        max_error = F.expr(f"greatest(miss, abs(try_divide(reached, goal{axis}) - 1))")
        cells = _with_expected_tokens(cells, axis, in_one_task).withColumn(
            "miss", max_error
        )
    cells = materialize(cells)
    return cells, cells.agg(F.max("miss")).first()[0] or 0.0


def _with_expected_tokens(cells: DataFrame, axis: int, in_one_task: bool) -> DataFrame:
    """Set ``reached`` to the expected token count of the cell's class under the current weights.

    When the cell count is known to be small, a window lets many sweeps run without a shuffle.
    Otherwise, totals are aggregated and joined back, which avoids moving a whole class to one task.
    """
    key = f"class{axis}"
    expected = F.sum(F.expr("tokens * least(weight, 1D)"))
    if in_one_task:
        return cells.withColumn("reached", expected.over(Window.partitionBy(key)))
    cells = materialize(cells.drop("reached"))
    return join_lookup(cells, cells.groupBy(key).agg(expected.alias("reached")), key)
