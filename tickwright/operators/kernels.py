"""NumPy kernels that run inside Spark tasks, on groups whose size is bounded by the calling operator.

This module is pickled by value with the tasks, so executors need NumPy and Arrow but not this package.
It must therefore not import anything from the package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigma_clip_cells(cells: pa.Table, num_std: float, tolerance: float) -> pa.Table:
    """Apply iterative sigma clipping to one stock's binned prices.

    Each cell summarizes `n` prices from `low` to `high` with their `mean` and `m2`. If a clipping bound
    falls inside a cell, the result has `settled` set to false, and its `low` and `high` bound the remaining prices.
    """
    n, cell_means, m2, low, high = (
        cells[name].to_numpy() for name in ("n", "mean", "m2", "low", "high")
    )
    clip_iterations = 0
    while True:
        retained_count = int(n.sum())
        mean = cell_means[0] + n @ (cell_means - cell_means[0]) / retained_count
        std = np.sqrt(
            (m2.sum() + n @ (cell_means - mean) ** 2) / max(retained_count - 1, 1)
        )
        threshold = num_std * std + tolerance
        has_outliers = (mean - low > threshold) | (high - mean > threshold)
        fully_clipped = (mean - high > threshold) | (low - mean > threshold)
        converged = not has_outliers.any()
        clip_iterations += not converged
        if converged or (has_outliers != fully_clipped).any():
            lower_bound = max(low.min(), mean - threshold)
            upper_bound = min(high.max(), mean + threshold)
            result = {
                "settled": converged,
                "removals": clip_iterations,
                "kept": retained_count,
                "mean": mean,
                "std": std,
            }
            return _single_row_table(
                cells, {**result, "low": lower_bound, "high": upper_bound}
            )
        n, cell_means, m2, low, high = (
            values[~fully_clipped] for values in (n, cell_means, m2, low, high)
        )


def fit_lad_line(cells: pa.Table, rtol: float, atol: float) -> pa.Table:
    """Fit a least absolute deviations (LAD) line to one stock's points `x`, `y`, weighted by `n`.

    At the optimal intercept (a weighted median), the mean absolute error is convex and piecewise linear
    in the slope. Intersecting a descending and an ascending tangent gives the next candidate slope and a
    lower bound on the error, `least_mae`. The search stops when the error is within `rtol` (relative)
    plus `atol` (absolute) of that bound, or when a slope repeats.
    """
    weight, x, y = (cells[name].to_numpy() for name in ("n", "x", "y"))
    weight = weight / weight.sum()
    x_offset, y_offset = weight @ x, y[0]
    x, y = x - x_offset, y - y_offset

    def compute_tangent(residual: np.ndarray) -> tuple[float, float, float]:
        order = np.argsort(residual)
        weight_above_median = np.clip(np.cumsum(weight[order]) - 0.5, 0, weight[order])
        signed_weight = 2 * weight_above_median - weight[order]
        return (
            signed_weight @ y[order],
            -signed_weight @ x[order],
            residual[order[np.argmax(weight_above_median > 0)]],
        )

    left_tangent = compute_tangent(x)
    right_tangent = compute_tangent(-x)
    seen_slopes = set()
    while True:
        slope = (left_tangent[0] - right_tangent[0]) / (
            right_tangent[1] - left_tangent[1]
        )
        lower_bound = max(left_tangent[0] + left_tangent[1] * slope, 0.0)
        tangent = compute_tangent(y - slope * x)
        if (
            tangent[0] + tangent[1] * slope <= lower_bound * (1 + rtol) + atol
            or repr(slope) in seen_slopes
        ):
            intercept = y_offset + tangent[2] - slope * x_offset
            return _single_row_table(
                cells,
                {"intercept": intercept, "slope": slope, "least_mae": lower_bound},
            )
        seen_slopes.add(repr(slope))
        left_tangent, right_tangent = (
            (tangent, right_tangent) if tangent[1] < 0 else (left_tangent, tangent)
        )


def compute_lsh_signatures(
    batch: pa.RecordBatch, num_slots: int, num_tables: int, seed: int
) -> pa.RecordBatch:
    """Convert each stock's `slots` and `prices` to a unit `vector` and one LSH signature per hash table.

    Gaps are forward-filled, and leading gaps are backfilled with the first price. Vectors are mean-centred,
    so their dot product equals their correlation. Each signature bit is the sign of a random hyperplane
    projection (Charikar 2002), so more similar vectors tend to share longer signature prefixes.
    """
    row_indices = batch["slots"].value_parent_indices().to_numpy()
    slots = batch["slots"].flatten().to_numpy()
    prices = batch["prices"].flatten().to_numpy()
    row_offsets = np.searchsorted(row_indices, np.arange(batch.num_rows))
    fill_indices = np.repeat(row_offsets[:, None], num_slots, axis=1)
    fill_indices[row_indices, slots] = np.arange(len(row_indices))
    vectors = prices[np.maximum.accumulate(fill_indices, axis=1)]
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    hyperplanes = np.random.default_rng(seed).standard_normal(
        (num_slots, num_tables * 64)
    )
    signatures = (
        np.packbits(vectors @ hyperplanes > 0, axis=1).view(">i8").astype(np.int64)
    )
    return pa.record_batch(
        {
            "stock": batch["stock"],
            "vector": _to_list_array(vectors),
            "signatures": _to_list_array(signatures),
        }
    )


def nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return each stock's `k` most correlated peers within the block."""
    num_stocks = block.num_rows
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(num_stocks, -1)
    )
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    k = min(k, num_stocks - 1)
    stock_idx = np.repeat(np.arange(num_stocks), k)
    peer_idx = np.argpartition(-similarity, k, axis=1)[:, :k].ravel()
    symbols = block["stock"]
    return pa.table(
        {
            "stock": symbols.take(stock_idx),
            "peer": symbols.take(peer_idx),
            "r": similarity[stock_idx, peer_idx],
        }
    )


def _single_row_table(group: pa.Table, values: dict[str, object]) -> pa.Table:
    return pa.table(
        {
            "stock": group["stock"][:1],
            **{name: [value] for name, value in values.items()},
        }
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(matrix.shape[0] + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
