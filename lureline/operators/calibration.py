"""Platt scaling: fit the sigmoid that turns margins into probabilities."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import explode, expr, lit

from lureline.functions.losses import LogisticLoss
from lureline.operators.sizing import broadcast_if_count_small
from lureline.operators.solver import ConvergenceWarning, Problem, solve
from lureline.operators.training_set import TrainingSet
from lureline.sources.folders import ScratchFolder

_MAX_ITERATIONS = 200
_STEP_SIZES = [0.0, 0.125, 0.5, 1.0, 2.0]


def fit_sigmoids(
    margins: TrainingSet, groups: Sequence[int], tolerance: float = 0.0
) -> list[tuple[float, float]]:
    """Fit a slope and intercept for each group of a training set whose only feature is a margin.

    Targets are smoothed slightly away from 0 and 1, which keeps the slope finite when the margins
    separate the classes. If a group's margins or labels are all equal, its slope is 0.
    """
    problems = []
    for group in groups:
        n_legit, n_phishing = margins.class_sizes([group])
        problems.append(
            Problem(
                name=f"the calibration of group {group}",
                groups=frozenset([group]),
                loss=LogisticLoss(
                    targets=(1 / (n_legit + 2), (n_phishing + 1) / (n_phishing + 2))
                ),
                width=1,
                max_iterations=_MAX_ITERATIONS,
                penalty=0.0,
                columns=range(1 if n_legit and n_phishing else 0),
                tolerance=tolerance,
            )
        )
    return [
        (float(solution.coef[0]), solution.intercept)
        for solution in solve(margins, problems)
    ]


def calibrate_detectors(scored: DataFrame) -> DataFrame:
    """Return class counts and a sigmoid per ``detector``, fitted on labelled ``score`` rows with smoothed targets.

    Each Newton step is one grouped aggregation over the distinct scores of the detectors that have not yet
    converged. Their parameters stay in a table, so this scales to many detectors. Scores are centred
    on their median and scaled to their range, so that neither a large offset nor an outlier costs precision.
    """
    scratch = ScratchFolder(scored.sparkSession)
    class_counts = expr("count_if(label = 1) AS phishing"), expr(
        "count_if(label != 1) AS legit"
    )
    score_counts = scratch.store(scored.groupBy("detector", "score").agg(*class_counts))
    state = scratch.store(_initialise_state(score_counts))
    n_unconverged = state.count()
    for _ in range(_MAX_ITERATIONS):
        if not n_unconverged:
            break
        updated = _newton_step(
            score_counts,
            broadcast_if_count_small(state.filter("is_open"), n_unconverged),
        )
        progress = Observation()
        converged = state.filter("NOT is_open")
        state = scratch.store(
            updated.unionByName(converged).observe(
                progress, expr("count_if(is_open) AS n_open")
            )
        )
        n_unconverged = progress.get["n_open"]
    if n_unconverged:
        warnings.warn(
            f"{n_unconverged} calibrations did not converge",
            ConvergenceWarning,
            stacklevel=2,
        )
    slope = "(a + step_a) / about.radius"
    return state.selectExpr(
        "detector",
        "about.n_phishing",
        "about.n_legit",
        f"{slope} AS calib_a",
        f"b + step_b - {slope} * about.middle AS calib_b",
    )


def _initialise_state(score_counts: DataFrame) -> DataFrame:
    """Build each detector's initial state: fixed statistics (``about``), a flat sigmoid ``a``, ``b`` and a zero step."""
    stats_sql = """struct(sum(phishing) AS n_phishing, sum(legit) AS n_legit, percentile_approx(score, 0.5, 100) AS middle,
        nvl(nullif(max(score) / 2 - min(score) / 2, 0), 1) AS radius) AS about"""
    prior = "ln((about.n_phishing + 1) / (about.n_legit + 1)) AS b"
    detector_stats = score_counts.groupBy("detector").agg(expr(stats_sql))
    return detector_stats.selectExpr(
        "*", "0D AS a", prior, "0D AS step_a", "0D AS step_b", "true AS is_open"
    )


def _newton_step(score_counts: DataFrame, state: DataFrame) -> DataFrame:
    """Run a single-pass line search per detector, apply the best step size, and compute the next Newton step."""
    rows = (
        score_counts.join(state, "detector")
        .withColumn("length", explode(lit(_STEP_SIZES)))
        .selectExpr(
            "*",
            "phishing + legit AS n",
            "phishing * (1 - 1 / (about.n_phishing + 2)) + legit / (about.n_legit + 2) AS target",
            "if(least(about.n_phishing, about.n_legit) > 0, (score - about.middle) / about.radius, 0) AS x",
        )
        .selectExpr("*", "(a + length * step_a) * x + b + length * step_b AS z")
        .selectExpr(
            "*",
            "n / (1 + exp(-z)) - target AS error",
            "n / (2 + 2 * cosh(z)) AS curvature",
        )
    )
    sum_terms = {
        "loss": "n * log1p(exp(-abs(z))) + if(z > 0, n - target, target) * abs(z)",
        "g_a": "error * x",
        "g_b": "error",
        "h_aa": "curvature * x * x",
        "h_ab": "curvature * x",
        "h_bb": "curvature",
    }
    agg_exprs = (expr(f"sum({term}) AS {name}") for name, term in sum_terms.items())
    trials = rows.groupBy(*state.columns, "length").agg(*agg_exprs)
    # Near the optimum the losses differ only by rounding error, so break ties in favour of the full step.
    best_sql = f"min_by(struct(length, {', '.join(sum_terms)}), loss * if(length = 1, 1 - 1e-11, 1)) AS best"
    best = trials.groupBy(*state.columns).agg(expr(best_sql)).select("*", "best.*")
    best = best.selectExpr(
        "*",
        "nvl(try_divide(h_ab * g_b - h_bb * g_a, h_aa * h_bb - h_ab * h_ab), 0) AS next_a",
    )
    return best.selectExpr(
        "*", "nvl(try_divide(-g_b - h_ab * next_a, h_bb), 0) AS next_b"
    ).selectExpr(
        "detector",
        "about",
        "a + length * step_a AS a",
        "b + length * step_b AS b",
        "if(length = 0, step_a / 64, next_a) AS step_a",
        "if(length = 0, step_b / 64, next_b) AS step_b",
        "abs(g_a * next_a + g_b * next_b) > 1e-11 * loss AS is_open",
    )
