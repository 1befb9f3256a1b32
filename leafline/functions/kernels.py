"""NumPy kernels that run within a task on a single series or bounded-size block."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def seasonal_trends(
    years: pd.Series, weeks: pd.Series, values: pd.Series
) -> pd.DataFrame:
    """Compute each series' pair count, Kendall S and Sen's slope over same-week pairs."""
    trends = []
    for year, week, vhi in zip(years, weeks, values):
        order = np.lexsort((year, week))
        year = year[order]
        week = week[order]
        vhi = vhi[order]
        slopes_by_lag = []
        for lag in range(1, np.bincount(week).max()):
            earlier = np.flatnonzero(week[:-lag] == week[lag:])
            later = earlier + lag
            slopes_by_lag.append(
                (vhi[later] - vhi[earlier]) / (year[later] - year[earlier])
            )
        slopes = np.concatenate(slopes_by_lag)
        trends.append(
            (slopes.size, (slopes > 0).sum() - (slopes < 0).sum(), np.median(slopes))
        )
    return pd.DataFrame(trends, columns=["n_pairs", "kendall_s", "sen_slope"])


def whittaker_smooth(
    positions: np.ndarray, values: np.ndarray, penalty: float
) -> np.ndarray:
    """Whittaker-smooth ``values`` at ascending ``positions``, evaluated from 0 to the last one."""
    length = positions[-1] + 1
    second_differences = np.diff(np.eye(length), 2, axis=0)
    system = penalty * second_differences.T @ second_differences
    system[positions, positions] += 1
    observed = np.zeros(length)
    observed[positions] = values
    return np.linalg.solve(system, observed)


def find_adjacent_cells(
    cells: pd.DataFrame, axes: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs of ``cells`` adjacent along one of ``axes``, in both directions."""
    indexed = cells.assign(number=np.arange(len(cells)))
    edges = pd.concat(
        indexed.merge(
            indexed.assign(**{axis: indexed[axis] + 1}), on=list(cells.columns)
        )
        for axis in axes
    )
    sources = edges["number_x"].to_numpy()
    targets = edges["number_y"].to_numpy()
    return np.concatenate([sources, targets]), np.concatenate([targets, sources])


def label_components(
    n_cells: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each cell with the lowest row index in its connected component.

    Edges must be listed in both directions.
    """
    root = np.arange(n_cells)
    while (root[sources] != root[targets]).any():
        np.minimum.at(root, root[sources], root[targets])
        while (root != root[root]).any():
            root = root[root]
    return root


def impute_from_neighbours(cells: pd.DataFrame, fill_rounds: range) -> pd.DataFrame:
    """Impute missing cells with the mean of their filled 4-connected neighbours, once per round."""
    axes = ["tile_row", "tile_col"]
    sources, targets = find_adjacent_cells(cells[axes], axes)
    vhi = cells["vhi"].to_numpy(float, copy=True)
    cell_fill_rounds = cells["fill_round"].to_numpy(float, copy=True)
    for fill_round in fill_rounds:
        is_missing = np.isnan(cell_fill_rounds)
        is_frontier = is_missing[targets] & ~is_missing[sources]
        if not is_frontier.any():
            break
        fill_idx, group_idx = np.unique(targets[is_frontier], return_inverse=True)
        vhi[fill_idx] = np.bincount(group_idx, vhi[sources[is_frontier]]) / np.bincount(
            group_idx
        )
        cell_fill_rounds[fill_idx] = fill_round
    return cells.assign(vhi=vhi, fill_round=cell_fill_rounds)


def find_nearest_points(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    radii: np.ndarray,
    batch_size: int = 1024,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for each query's ``k`` nearest neighbours.

    Ties with the k-th neighbour are included. Points beyond the query's search radius in ``radii``
    are excluded.
    """
    kth = min(k, len(points)) - 1
    matches = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        sq_dists = sum(
            (batch[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
        )
        distances = np.sqrt(sq_dists)
        cutoff = np.minimum(
            np.partition(distances, kth)[:, kth], radii[start : start + batch_size]
        )
        query_idx, point_idx = np.nonzero(distances <= cutoff[:, None])
        matches.append((query_idx + start, point_idx, distances[query_idx, point_idx]))
    return tuple(np.concatenate(part) for part in zip(*matches))
