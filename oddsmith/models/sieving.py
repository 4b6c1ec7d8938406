"""Find the binned rows that land in selected tree nodes, without a full traversal for every row.

A few nodes receive most of the rows. These evaluate their split on the entire column and track
their rows in bitmaps. Only rows that continue past those nodes are routed by per-row lookups.
"""

import numpy as np

from oddsmith.models.ensembles import Routes

# Break-even point: a full column scan costs as much as per-row lookups for this fraction of rows.
MIN_BITMAP_FRACTION = 0.03

# (routes, mask of selected terminal nodes, bitmap splits, frontier nodes, frontier heights).
# A bitmap split is (node, column, code, whether it tests == rather than >, left child). Those
# splits lead to the frontier nodes, which are sorted by descending height (levels left to traverse).
RoutingPlan = tuple[
    Routes, np.ndarray, list[tuple[int, int, int, bool, int]], list[int], list[int]
]


def build_routing_plan(
    routes: Routes, is_selected: np.ndarray, node_sizes: np.ndarray | int = 0
) -> RoutingPlan:
    """Plan how to route rows to the selected terminal nodes, pruning splits that reach none.

    `node_sizes` affects only performance, not which rows are found.
    """
    depth, column, low, high, left = routes
    internal = np.flatnonzero(left != np.arange(len(left)))
    heights = np.where(is_selected, 0, -np.inf)
    for _ in range(depth):
        heights[internal] = 1 + np.maximum(
            heights[left[internal]], heights[left[internal] + 1]
        )
    nodes = np.flatnonzero(
        (heights > 0) & (node_sizes >= MIN_BITMAP_FRACTION * np.max(node_sizes))
    )
    is_equality = high[nodes] < np.inf
    codes = np.where(is_equality, high[nodes], low[nodes]).astype(int)
    fields = nodes, column[nodes], codes, is_equality, left[nodes]
    splits = list(zip(*(field.tolist() for field in fields)))

    frontier = np.setdiff1d(np.concatenate([[0], left[nodes], left[nodes] + 1]), nodes)
    frontier = sorted(
        frontier[heights[frontier] >= 0].tolist(), key=heights.item, reverse=True
    )
    return routes, is_selected, splits, frontier, heights[frontier].astype(int).tolist()


def find_rows_in_nodes(
    plan: RoutingPlan, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node indices and row indices of the rows that land in a selected node."""
    node_indices, row_indices = _route_candidate_rows(plan, codes)
    if (is_selected := plan[1].take(node_indices)).all():
        return node_indices, row_indices
    selected = np.flatnonzero(is_selected)
    return node_indices.take(selected), row_indices.take(selected)


def ends_of(plan: RoutingPlan, codes: np.ndarray) -> np.ndarray:
    """Return each row's terminal node index. The plan must select every terminal node."""
    (node_indices, row_indices), node_by_row = _route_candidate_rows(
        plan, codes
    ), np.empty(len(codes), np.intp)
    node_by_row[row_indices] = node_indices
    return node_by_row


def _route_candidate_rows(
    plan: RoutingPlan, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `find_rows_in_nodes`, but may also return rows that land outside the selected nodes."""
    (_, column, low, high, left), _, splits, frontier, heights = plan
    if not frontier:
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    if frontier == heights == [0]:
        return np.zeros(len(codes), np.intp), np.arange(len(codes))
    codes, bitmaps = np.asfortranarray(codes), {
        0: np.packbits(np.ones(len(codes), bool))
    }
    for node, split_column, code, is_equality, left_child in splits:
        goes_right = (
            codes[:, split_column] == code
            if is_equality
            else codes[:, split_column] > code
        )
        bitmaps[left_child + 1] = bitmaps[node] & np.packbits(goes_right)
        bitmaps[left_child] = bitmaps.pop(node) ^ bitmaps[left_child + 1]
    row_indices, offsets = _bitmaps_to_indices(
        np.array([bitmaps[node] for node in frontier])
    )

    node_indices = np.repeat(frontier, np.diff(offsets))
    flat_codes = codes.ravel("F")
    column_starts = column * np.intp(len(codes))
    has_indicators = high.min() < np.inf
    for level in range(heights[0]):
        active = node_indices[: offsets[sum(height > level for height in heights)]]
        values = flat_codes.take(
            row_indices[: len(active)] + column_starts.take(active, mode="wrap"),
            mode="wrap",
        )
        goes_right = values > low.take(active, mode="wrap")
        if has_indicators:
            goes_right &= values <= high.take(active, mode="wrap")
        np.add(left.take(active, mode="wrap"), goes_right, out=active)
    return node_indices, row_indices


def _bitmaps_to_indices(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated set-bit indices of all bitmaps, and each bitmap's offset into them."""
    nonzero_bytes = np.flatnonzero(bitmaps != 0)
    set_bits = np.flatnonzero(np.unpackbits(bitmaps.take(nonzero_bytes)).view(bool))
    set_bits += (8 * (nonzero_bytes - np.arange(len(nonzero_bytes)))).take(
        set_bits >> 3, mode="wrap"
    )
    bitmap_starts = np.arange(len(bitmaps) + 1) * 8 * bitmaps.shape[1]
    offsets = np.searchsorted(set_bits, bitmap_starts)
    return set_bits - np.repeat(bitmap_starts[:-1], np.diff(offsets)), offsets
