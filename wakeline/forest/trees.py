"""Growing and scoring random cut trees with NumPy, one tree or one batch at a time.

These helpers run inside Spark tasks: growing inside a grouped-map function
(one group per tree, at most ``numSamplesPerTree`` points) and scoring inside
an iterator pandas UDF over Arrow batches.

Growing (Guha, Mishra, Roy and Schrijvers, ICML 2016): at each node, pick a
dimension with probability proportional to its range in the node's bounding
box, then a cut uniform in that range; points with ``x <= cut`` go left.
Identical points form one leaf with a count. Nodes are numbered in preorder.

Scoring is the expected collusive displacement of inserting a point, taken
in expectation over the insertion's random cut, so it needs no randomness
and never changes the tree. Walking from the root with ``reach = 1`` and
``best = 0``, each node cuts the point off with probability
``p = 1 - L(box) / L(box extended to x)``, where ``L`` sums side lengths;
that adds ``reach * p * max(best, n)``, and ``reach`` shrinks by ``1 - p``.
Following the cut, ``best`` becomes ``max(best, n_sibling / (n_child + 1))``;
at a leaf the remaining ``reach * best`` is added.

Once ``best`` is at least a node's ``n``, nothing below changes it, and the
remaining ``reach * best`` is the same wherever the point goes: the walk ends
there. With ``worth = max(best, n)``, the score is then the root's ``worth`` less,
at each step down, ``reach`` times the worth lost by it.

The score jumps where a point meets a stored point exactly (duplicates are
never cut off), so a point is taken as inside a box when it overshoots by
no more than ``SNAP`` relative to its own size. The same vessel-day computed
by a batch and by a stream, whose sums may differ in the last bits, then
scores the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NODE_COLUMNS = [
    "tree_id",
    "node_id",
    "left_id",
    "right_id",
    "cut_dim",
    "cut_value",
    "n_points",
    "box_min",
    "box_max",
]

# Relative overshoot of a box still counted as inside it.
SNAP = 1e-9

# Rows scored in one go: the more rows share a node, the less each costs.
SCORED_TOGETHER = 262_144
# Fewer rows than this at a node are not worth a step of their own.
GROUP = 800
# Pairs of row and tree that are followed one by one at a time, about.
WALKED_TOGETHER = 65_536

NODE_SCHEMA = (
    "tree_id INT, node_id INT, left_id INT, right_id INT, cut_dim INT, cut_value DOUBLE, "
    "n_points INT, box_min ARRAY<DOUBLE>, box_max ARRAY<DOUBLE>"
)


def grow_tree(points: np.ndarray, rng: np.random.Generator, tree_id: int = 0) -> pd.DataFrame:
    """Grow one tree over ``points`` (n x d) and return its nodes in preorder."""
    rows: list[list] = []
    stack: list[tuple[np.ndarray, int, int]] = [(np.arange(len(points)), -1, 0)]
    while stack:
        idx, parent, side = stack.pop()
        node_id = len(rows)
        if parent >= 0:
            rows[parent][2 + side] = node_id
        pts = points[idx]
        lo = pts.min(axis=0)
        hi = pts.max(axis=0)
        ranges = hi - lo
        total = float(ranges.sum())
        row = [tree_id, node_id, None, None, None, None, int(len(idx)), lo.tolist(), hi.tolist()]
        rows.append(row)
        if total <= 0.0:
            continue
        cum = np.cumsum(ranges)
        dim = int(np.searchsorted(cum, rng.random() * cum[-1], side="right"))
        dim = min(dim, len(ranges) - 1)
        while ranges[dim] <= 0.0:
            dim -= 1
        cut = float(lo[dim] + rng.random() * ranges[dim])
        if cut >= hi[dim]:
            cut = float(np.nextafter(hi[dim], lo[dim]))
        row[4] = dim
        row[5] = cut
        go_left = pts[:, dim] <= cut
        # push right first so the left subtree is numbered next (preorder)
        stack.append((idx[~go_left], node_id, 1))
        stack.append((idx[go_left], node_id, 0))
    return pd.DataFrame(rows, columns=NODE_COLUMNS)


class PackedForest:
    """A forest's nodes as flat NumPy arrays, for vectorized scoring."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
        tree_ids = nodes["tree_id"].to_numpy()
        trees, starts = np.unique(tree_ids, return_index=True)
        offset = np.zeros(int(tree_ids.max()) + 1 if len(tree_ids) else 1, dtype=np.int64)
        offset[trees] = starts
        base = offset[tree_ids]
        self.n_trees = len(trees)
        self.roots = starts.astype(np.int64)
        self.left = np.where(
            nodes["left_id"].isna(), -1, base + nodes["left_id"].fillna(0).astype(np.int64)
        ).astype(np.int64)
        self.right = np.where(
            nodes["right_id"].isna(), -1, base + nodes["right_id"].fillna(0).astype(np.int64)
        ).astype(np.int64)
        self.dim = nodes["cut_dim"].fillna(0).astype(np.int64).to_numpy()
        self.cut = nodes["cut_value"].fillna(0.0).astype(np.float64).to_numpy()
        box_min = np.vstack(nodes["box_min"].map(np.asarray).to_list()).astype(np.float64)
        box_max = np.vstack(nodes["box_max"].map(np.asarray).to_list()).astype(np.float64)
        self.width = box_min.shape[1]
        self.side_sum = (box_max - box_min).sum(axis=1)
        # lower sides negated, so that a point is outside any side it exceeds;
        # the last row is the boundless box around the roots
        self.sides = np.vstack([np.hstack([-box_min, box_max]), np.full(2 * self.width, np.inf)])
        self.parent = np.full(len(nodes), -1)
        n = nodes["n_points"].astype(np.float64).to_numpy()
        self.best = np.zeros(len(nodes))
        level = self.roots
        while level.size:
            level = level[self.left[level] >= 0]
            left, right = self.left[level], self.right[level]
            self.parent[left] = self.parent[right] = level
            self.best[left] = np.maximum(self.best[level], n[right] / (n[left] + 1.0))
            self.best[right] = np.maximum(self.best[level], n[left] / (n[right] + 1.0))
            level = np.concatenate([left, right])
        self.worth = np.maximum(self.best, n)
        self.settled = self.best >= n

    def score(self, x: np.ndarray, chunk: int = SCORED_TOGETHER) -> np.ndarray:
        """Mean expected displacement over the trees for each row of ``x`` (n x d)."""
        out = np.empty(len(x), dtype=np.float64)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            for start in range(0, len(x), chunk):
                out[start : start + chunk] = self._score_chunk(x[start : start + chunk])
        return out

    def _score_chunk(self, x: np.ndarray) -> np.ndarray:
        """Rows that share a node are scored together while they are many, the others one by one."""
        columns = np.ascontiguousarray(x.T)
        # rows close in the first tree are mostly close in the others, which are then read in order
        near = self._groups(columns, self.roots[0])[0]
        columns = columns.take(near, axis=1)
        # a row with a value that is no finite number counts as inside every box
        inside = np.where(np.isfinite(columns).all(axis=0), columns, np.nan)
        total = np.zeros(len(x))
        scores, single, waiting = [], [], 0
        for root in self.roots.tolist():
            own, few = self._score_groups(columns, inside, root)
            single += [(len(scores), *group) for group in few]
            scores.append(own)
            waiting += sum(len(group[1]) for group in few)
            if waiting >= WALKED_TOGETHER or root == self.roots[-1]:
                self._score_singly(columns, inside, single, scores)
                for own in scores:
                    total += own
                scores, single, waiting = [], [], 0
        out = np.empty(len(x))
        out[near] = total / self.n_trees
        return out

    def _groups(self, columns: np.ndarray, root: int) -> tuple[np.ndarray, list[tuple]]:
        """The rows ordered so that each node's are neighbours, and the nodes left to score.

        Nodes come parents first, as ``(node, start, middle, end)``; the rows up to
        ``middle`` go left. It is None for fewer than ``GROUP`` rows, which are not
        followed further. Nodes that settle the score are left out.
        """
        order = np.arange(columns.shape[1])
        groups, stack = [], [(root, 0, len(order))]
        while stack:
            node, start, end = stack.pop()
            if self.settled[node] or start == end:
                continue
            if end - start < GROUP:
                groups.append((node, start, None, end))
                continue
            middle = end
            if self.left[node] >= 0:
                rows = order[start:end]
                go_left = columns[self.dim[node]].take(rows) <= self.cut[node]
                to_left, to_right = rows.compress(go_left), rows.compress(~go_left)
                middle = start + len(to_left)
                order[start:middle], order[middle:end] = to_left, to_right
                stack += [(int(self.right[node]), middle, end), (int(self.left[node]), start, middle)]
            groups.append((node, start, middle, end))
        return order, groups

    def _score_groups(self, columns: np.ndarray, inside: np.ndarray, root: int) -> tuple[np.ndarray, list[tuple]]:
        """One tree's scores, and the small groups left to score, as (node, rows, outside, reach, score).

        A node's box lies within its parent's, so the distance outside it is the
        parent's and what the sides that moved add to it.
        """
        order, groups = self._groups(columns, root)
        n = len(order)
        points = [column.take(order) for column in inside]
        outside, reach, acc, spare = np.zeros(n), np.ones(n), np.full(n, self.worth[root]), np.empty(n)
        few = []
        for node, start, middle, end in groups:
            rows = slice(start, end)
            if middle is None:
                few.append((node, order[rows], outside[rows], reach[rows], acc[rows]))
                continue
            gap, far, r = spare[rows], outside[rows], reach[rows]
            box = self.sides[node]
            moved = self.sides[self.parent[node]] - box
            for side in np.flatnonzero(moved).tolist():
                low = side < self.width
                values = points[side if low else side - self.width][rows]
                past = np.flatnonzero(values < -box[side] if low else values > box[side])
                if past.size:
                    far[past] += np.clip(_reached(values.take(past), low) - box[side], 0.0, moved[side])
            if self.left[node] < 0:
                acc[rows] -= np.where(far > 0.0, 0.0, r * (self.worth[node] - self.best[node]))
                continue
            base = self.side_sum[node]
            np.add(far, base, out=gap)
            np.divide(base, gap, out=gap)
            r *= gap
            for child, part in ((self.left[node], slice(start, middle)), (self.right[node], slice(middle, end))):
                acc[part] -= reach[part] * (self.worth[node] - self.worth[child])
        scores = np.empty(n)
        scores[order] = acc
        return scores, few

    def _score_singly(
        self, columns: np.ndarray, inside: np.ndarray, groups: list[tuple], scores: list[np.ndarray]
    ) -> None:
        """Take each row of ``groups`` from its node to where it settles and put its score into its tree's ``scores``."""
        if not groups:
            return
        trees, nodes, rows, outsides, reaches, accs = zip(*groups)
        sizes = [len(r) for r in rows]
        node = np.repeat(nodes, sizes)
        row, outside, reach, acc = map(np.concatenate, (rows, outsides, reaches, accs))
        points = np.concatenate([_reached(inside, True), _reached(inside, False)]).T.copy()
        active = np.arange(len(row))
        ra = row
        while active.size:
            gap = points.take(ra, axis=0)
            gap -= self.sides.take(node, axis=0)
            past = np.flatnonzero(gap > 0.0)
            at, side = np.divmod(past, gap.shape[1])
            moved = self.sides[self.parent[node[at]], side] - self.sides[node[at], side]
            # in the order of the sides, as for rows scored together
            np.add.at(outside, at, np.minimum(gap.ravel().take(past), moved))
            leaf = self.left[node] < 0
            if leaf.any():
                acc[active[leaf]] -= np.where(
                    outside[leaf] > 0.0, 0.0, reach[leaf] * (self.worth[node[leaf]] - self.best[node[leaf]])
                )
                inner = ~leaf
                active, ra, node, outside, reach = (a[inner] for a in (active, ra, node, outside, reach))
            base = self.side_sum[node]
            reach *= base / (outside + base)
            go_left = columns[self.dim[node], ra] <= self.cut[node]
            child = np.where(go_left, self.left[node], self.right[node])
            acc[active] -= reach * (self.worth[node] - self.worth[child])
            on = ~self.settled[child]
            active, ra, node, outside, reach = (a[on] for a in (active, ra, child, outside, reach))
        ends = np.cumsum(sizes).tolist()
        for tree, own, end in zip(trees, rows, ends):
            scores[tree][own] = acc[end - len(own) : end]


def _reached(values: np.ndarray, low: bool) -> np.ndarray:
    """How far values reach towards the lower or upper side, less what counts as inside it."""
    return (-values if low else values) - SNAP * (1.0 + np.abs(values))
