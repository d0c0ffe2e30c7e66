"""K-means clustering of plans by how their hours are distributed over time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, expr

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.operators import pricing
from sheetmill.scratch import materialize

SHARE_COLUMNS = ("share_1", "share_2", "share_3", "share_4")

# Grid steps per share. Shares sum to 1, so the grid has under 20,000 cells regardless of the number of plans.
GRID_STEPS = 25
NUM_INIT_RUNS = 8
ITERATIONS_PER_INIT = 50

# Stop iterating once at most this fraction of the plans change cluster.
CONVERGENCE_TOLERANCE = 0.002

# Shares are summed as fixed-point integers so that centroids do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_POINT_COLUMNS = tuple(f"units_{index}" for index in range(len(SHARE_COLUMNS)))


def compute_phase_shares(lines: DataFrame) -> DataFrame:
    """Compute the share of each workbook's positive hours in each quarter of its lines' week columns."""
    with_length = lines.selectExpr("workbook_id", "size(weeks.cell) AS length", "weeks")
    entries = pricing.unpivot_hours(with_length).filter("hours > 0")
    phase_exprs = {
        name: f"IF({len(SHARE_COLUMNS)}L * week_pos DIV length = {phase}, hours, 0)"
        for phase, name in enumerate(SHARE_COLUMNS)
    }
    phase_hours = entries.groupBy("workbook_id").agg(*sums_or_zero(**phase_exprs))
    return phase_hours.selectExpr(
        "workbook_id",
        *(
            f"{name} / ({' + '.join(SHARE_COLUMNS)}) AS {name}"
            for name in SHARE_COLUMNS
        ),
    )


def _aggregate_points(points: DataFrame, *group_cols: str) -> DataFrame:
    return points.groupBy(*group_cols).agg(
        expr("count(*) AS plans"), *sums_or_zero(*_POINT_COLUMNS)
    )


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Return initial centroids from the best of several k-means++ runs on the plans binned into a grid."""
    cell_sql = f"array({', '.join(f'{name} * {GRID_STEPS} DIV {_FIXED_POINT_SCALE}' for name in _POINT_COLUMNS)})"
    cells = sorted(
        _aggregate_points(points.withColumn("cell", expr(cell_sql)), "cell").collect()
    )
    if not cells:
        return np.zeros((1, len(_POINT_COLUMNS)))
    weights = np.array([row.plans for row in cells], dtype=float)
    means = np.array(
        [[row[name] / row.plans for name in _POINT_COLUMNS] for row in cells]
    )
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((means[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = means[[rng.choice(len(means), p=weights / weights.sum())]]
        while len(centroids) < min(num_clusters, len(means)):
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    means[
                        rng.choice(
                            len(means), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(ITERATIONS_PER_INIT):
            member_weights = weights * (
                squared_distances(centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            centroids, previous = (
                np.where(
                    sizes > 0, member_weights @ means / np.maximum(sizes, 1), centroids
                ),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    return min(
        (run_kmeans() for _ in range(NUM_INIT_RUNS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _squared_distances_sql(centroids: list[list[float]]) -> str:
    """Build SQL for the array of squared distances from a point to each centroid."""
    terms = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_POINT_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(terms)})"


def _assign_clusters(
    points: DataFrame, centroids: list[list[float]], output_col: str
) -> DataFrame:
    """Add the index of each point's nearest centroid as `output_col` and the squared distance to it as `gap`."""
    with_distances = points.withColumn(
        "distances", expr(_squared_distances_sql(centroids))
    ).withColumn("gap", array_min("distances"))
    return with_distances.withColumn(
        output_col, expr("int(array_position(distances, gap)) - 1")
    ).drop("distances")


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all plans until convergence, reseeding an empty cluster at the farthest outlier."""
    previous = None
    while True:
        assigned = _assign_clusters(
            _assign_clusters(points, previous or centroids, "was"), centroids, "cluster"
        )
        stats = (
            assigned.groupBy("cluster")
            .agg(
                *sums_or_zero(*_POINT_COLUMNS, plans="1", moved="int(cluster <> was)"),
                expr(f"max(array(gap, {', '.join(_POINT_COLUMNS)})) AS worst"),
            )
            .collect()
        )
        max_sq_distance, *outlier = max((row.worst for row in stats), default=[0.0])
        new_seeds = (
            [outlier] if len(stats) < num_clusters and max_sq_distance > 0 else []
        )
        converged = previous and sum(
            row.moved for row in stats
        ) <= CONVERGENCE_TOLERANCE * sum(row.plans for row in stats)
        if not stats or (converged and not new_seeds):
            # Prefer `previous`: its cluster assignments are the ones just shown to be stable under a centroid update.
            return previous if previous and len(previous) == len(stats) else centroids
        previous = centroids
        centroids = [
            [row[name] / row.plans for name in _POINT_COLUMNS] for row in sorted(stats)
        ] + new_seeds


def cluster_plan_shapes(lines: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each workbook's phase shares and k-means `cluster`, numbered from front-loaded to back-loaded.

    The result depends only on the data. Spark ML's k-means samples its initial centroids per partition, so it
    would cluster the same plans differently depending on the file layout.
    """
    scaled_shares = (
        f"bigint(nanvl({share}, 0) * {_FIXED_POINT_SCALE} + 0.4) AS {name}"
        for share, name in zip(SHARE_COLUMNS, _POINT_COLUMNS)
    )
    points = materialize(
        compute_phase_shares(lines).selectExpr("*", *scaled_shares), "plan-shapes"
    )
    centroids = _refine_centroids(
        points, _init_centroids(points, num_clusters).tolist(), num_clusters
    )
    sorted_centroids = sorted(
        centroids,
        key=lambda centroid: (
            sum(phase * share for phase, share in enumerate(centroid)),
            centroid,
        ),
    )
    return _assign_clusters(points, sorted_centroids, "cluster").select(
        "workbook_id", *SHARE_COLUMNS, "cluster"
    )
