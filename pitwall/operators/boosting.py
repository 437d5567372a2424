"""Per-race gradient-boosted lap-time models, trained in parallel.

Each race's model sees only that race's roster (tens of rows), so thousands
of tiny models are trained at once: Spark gathers each race's roster in one
row, and every task fits the races it holds side by side. Spark ML's distributed trees would need several jobs per tree per
race; here one stage trains every race.

The booster is the textbook squared-error one: start from the mean training
label, fit each depth-limited regression tree to the current residuals with
exact greedy splits, and add ``learning_rate`` times its output. Optional
per-tree row and feature sampling use a generator seeded by (seed, race_id),
so results do not depend on partitioning or on other races.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code with the function, so executors need only
# numpy and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Races that are fitted side by side at most. It bounds the memory of a task, about half a megabyte a race.
RACES_AT_ONCE = 200

PREDICTION_SCHEMA = ("preset string, race_id long, driver string, label double, is_test boolean, "
                     "prediction double, importances array<double>")


class _Nodes:
    """The tree nodes met so far, each a set of one race's rows.

    The trees of a race mostly cut its few rows in the same ways, as only the
    residuals differ from tree to tree. What depends on the rows alone -- their
    order by each feature, where a cut may be and the nodes it leads to -- is
    worked out when a node is first met. A right node follows its left one."""

    def __init__(self, x_both: np.ndarray, order: np.ndarray, in_bag: np.ndarray, allowed: np.ndarray):
        races, self.p, self.n = order.shape
        self.x_both, self.allowed, self.count = x_both, allowed, 0
        # Rows of all races are numbered through. After each race's rows comes one without values, which fills up.
        self.x = np.concatenate([x_both[:, :self.n], np.full((races, 1, self.p), np.nan)], axis=1).reshape(-1, self.p)
        self.race, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.fit, self.both = np.empty((0, self.n), bool), np.empty((0, x_both.shape[1]), bool)
        self.rows, self.barred = np.empty((0, self.p, self.n), np.int64), np.empty((0, self.p, self.n), bool)
        self.left = np.empty((0, self.p * self.n), np.int32)
        race = np.arange(races)
        self._add(race, in_bag, np.ones(x_both.shape[:2], bool), order + race[:, None, None] * (self.n + 1), True)

    def _add(self, race, fit, both, rows, inner):
        """Add nodes with the in-bag rows ``fit``; ``rows`` holds these and perhaps more, in each feature's order.
        Nodes that are not ``inner`` are never cut."""
        at, end = self.count, self.count + len(race)
        if end > len(self.race):
            for name in ("race", "size", "fit", "both", "rows", "barred", "left"):
                kept = getattr(self, name)
                setattr(self, name, np.concatenate([kept[:at], np.empty((2 * end - at, *kept.shape[1:]), kept.dtype)]))
        self.count, size = end, np.count_nonzero(fit, axis=1)
        self.race[at:end], self.size[at:end], self.fit[at:end], self.both[at:end] = race, size, fit, both
        k = np.flatnonzero(size > 1) if inner else []
        if len(k):
            rows, size, first = rows[k], size[k], race[k] * (self.n + 1)
            member = np.zeros((len(k), self.n + 1), bool)
            member[:, :-1] = fit[k]
            inside = member.ravel().take(rows + (np.arange(len(k)) * (self.n + 1) - first)[:, None, None])
            own = np.repeat((first + self.n)[:, None], self.p * self.n, axis=1).reshape(rows.shape)
            own[np.broadcast_to((np.arange(self.n) < size[:, None])[:, None], rows.shape)] = rows[inside]
            x = self.x.ravel().take(own * self.p + np.arange(self.p)[:, None])
            barred = np.ones(rows.shape, bool)
            barred[..., :-1] = ~(x[..., :-1] < x[..., 1:]) | ~self.allowed[race[k]][:, :, None]
            self.rows[at + k], self.barred[at + k], self.left[at + k] = own, barred, -1

    def best_cuts(self, at: np.ndarray, resid: np.ndarray):
        """The largest gain of each node and the cut that has it. Gain is the
        reduction of the squared error; ties go to the first feature, then the
        lowest threshold. A node that nothing cuts has a gain of minus infinity."""
        size = self.size[at][:, None, None]
        width = int(size.max())
        sums = np.cumsum(resid.take(self.rows[at, :, :width]), axis=2)
        total, left = sums[:, :1, -1:], np.arange(1.0, width + 1)
        gain, right = sums * sums, total - sums
        gain /= left
        right *= right
        right /= np.maximum(size - left, 1)
        gain += right
        gain -= total * total / size
        np.copyto(gain, -np.inf, where=self.barred[at, :, :width])
        gain = gain.reshape(len(at), -1)
        best = gain.argmax(axis=1)
        f, i = np.divmod(best, width)
        return gain[np.arange(len(at)), best], f, i

    def cut(self, at: np.ndarray, f: np.ndarray, i: np.ndarray, inner: bool) -> np.ndarray:
        """The left nodes that result from cutting nodes after place i in the
        order of feature f. They are cut in turn only if ``inner``."""
        left = self.left[at, f * self.n + i]
        new = np.flatnonzero(left < 0)
        if len(new):
            at, f, i = at[new], f[new], i[new]
            below, above = self.x[self.rows[at, f, i], f], self.x[self.rows[at, f, i + 1], f]
            with np.errstate(invalid="ignore", over="ignore"):
                middle = below + (above - below) / 2.0
            # Between neighbouring doubles the middle can round up to the larger one,
            # which would then go left as well and leave the right side empty.
            side = self.x_both[self.race[at], :, f] <= np.where(middle < above, middle, below)[:, None]
            left[new] = self.left[at, f * self.n + i] = self.count + 2 * np.arange(len(new))
            sides, twice = np.stack([side, ~side], axis=1).reshape(-1, side.shape[1]), np.repeat(at, 2)
            self._add(self.race[twice], self.fit[twice] & sides[:, :self.n], self.both[twice] & sides, self.rows[twice], inner)
        return left


def _grow(nodes: _Nodes, resid, depth, importance):
    """Grow one tree for each race, level by level; return their outputs for all rows."""
    races = len(resid)
    flat = np.concatenate([resid, np.zeros((races, 1))], axis=1).ravel()
    at, rank = np.arange(races), np.zeros(races, dtype=np.int64)   # rank: a node's place when left branches are walked first
    leaves, splits = [], []
    for level in range(depth, -1, -1):
        split = np.zeros(len(at), dtype=bool)
        k = np.flatnonzero(nodes.size[at] >= 2) if level else []
        if len(k):
            gain, f, i = nodes.best_cuts(at[k], flat)
            good = gain > 1e-12
            k, gain, f, i = k[good], gain[good], f[good], i[good]
            split[k] = True
            splits.append((rank[k], nodes.race[at[k]], f, gain))
        leaves.append(at[~split])
        if not split.any():
            break
        left = nodes.cut(at[k], f, i, level > 1)
        at, rank = np.concatenate([left, left + 1]), np.concatenate([rank[k] + 1, rank[k] + 2 ** level])
    if splits:
        rank, race, f, gain = map(np.concatenate, zip(*splits, strict=True))
        walk = np.argsort(rank, kind="stable")
        np.add.at(importance, (race[walk], f[walk]), gain[walk])
    at = np.concatenate(leaves)
    race, size = nodes.race[at], nodes.size[at]
    # Each leaf's residuals, end to end, with a zero before them.
    taken = np.concatenate([np.ones((len(at), 1), bool), nodes.fit[at]], axis=1)
    own = np.concatenate([np.zeros((races, 1)), resid], axis=1)[race][taken]
    value = np.add.reduceat(own, np.cumsum(size + 1) - size - 1) / size
    step = np.zeros(nodes.x_both.shape[:2])
    node, row = np.nonzero(nodes.both[at])
    step[race[node], row] = value[node]
    return step


def boost_races(x_train: np.ndarray, y_train: np.ndarray, x_all: np.ndarray, trees: int, learning_rate: float,
                depth: int, seeds: list, subsample: float = 1.0, colsample: float = 1.0, counts: np.ndarray | None = None):
    """Fit a model for each race on its part of (x_train, y_train), whose first
    axis is the race; return (predictions for x_all, importances) by race.
    ``counts`` says how many of a race's training rows count; NaN fills the rest.

    Races are independent. They are fitted side by side, as a roster is so
    small that a call costs more than its arithmetic."""
    races, n, p = x_train.shape
    counts = np.full(races, n) if counts is None else counts
    sampled = subsample < 1 or colsample < 1
    in_bag, allowed = np.tile(np.arange(n) < counts[:, None], (trees if sampled else 1, 1, 1)), np.ones((trees if sampled else 1, races, p), dtype=bool)
    if sampled:
        for k, (seed, rows) in enumerate(zip(seeds, counts.tolist(), strict=True)):
            rng, n_rows, n_cols = np.random.default_rng(seed), max(1, int(subsample * rows)), max(1, int(colsample * p))
            for t in range(trees):
                for mask, take, count in ((in_bag, n_rows, rows), (allowed, n_cols, p)):
                    if take < count:
                        mask[t, k] = False
                        mask[t, k, rng.choice(count, take, replace=False)] = True
    x_both = np.concatenate([x_train, x_all], axis=1)
    # A feature that is the same for all drivers of each race, such as the weather, cuts nothing. The first one stays
    # in any case, as a node's total is summed in its order.
    used = np.flatnonzero((x_train > np.fmin.reduce(x_train, axis=1, keepdims=True)).any(axis=(0, 1)) | (np.arange(p) == 0))
    order = np.argsort(np.ascontiguousarray(x_train[..., used].transpose(0, 2, 1)), axis=2, kind="stable")
    means = np.array([y[:rows].mean() for y, rows in zip(y_train, counts, strict=True)])
    f_both = np.repeat(means[:, None], x_both.shape[1], axis=1)
    importance, some = np.zeros((races, p)), np.zeros((races, len(used)))
    for t in range(trees):
        if sampled or t == 0:
            nodes = _Nodes(x_both[..., used], order, in_bag[t], allowed[t][:, used])
        resid = y_train - f_both[:, :n]
        f_both += learning_rate * _grow(nodes, resid, depth, some)
    importance[:, used] = some
    total = importance.sum(axis=1, keepdims=True)
    return f_both[:, n:], np.divide(importance, total, out=importance, where=total > 0)


def boost(x_train: np.ndarray, y_train: np.ndarray, x_all: np.ndarray, trees: int, learning_rate: float,
          depth: int, seed, subsample: float = 1.0, colsample: float = 1.0):
    """Fit on (x_train, y_train); return (predictions for x_all, importances)."""
    found, importance = boost_races(x_train[None], y_train[None], x_all[None], trees, learning_rate, depth, [seed],
                                    subsample, colsample)
    return found[0], importance[0]


def fit_races(settings: dict[str, dict]):
    """A function for ``mapInArrow`` over rows (preset, race_id, roster).

    A roster is an array of (driver, label, is_test, x), where ``x`` holds the
    feature values in the preset's order; ``settings`` maps a preset name to its
    booster arguments (trees, learning_rate, depth, seed, subsample, colsample)."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            presets, races = batch.column("preset").to_pylist(), batch.column("race_id").to_pylist()
            sizes = batch.column("roster").value_lengths().to_numpy()
            driver, label, is_test, x = batch.column("roster").flatten().flatten()
            y, values = label.to_numpy(zero_copy_only=False).astype(float), x.flatten().to_numpy(zero_copy_only=False).astype(float)
            train = ~np.isnan(y) & ~is_test.fill_null(True).to_numpy(zero_copy_only=False)
            start, x_start = (np.concatenate([[0], np.cumsum(c)]) for c in (sizes, x.value_lengths().to_numpy()))
            learned = np.array([train[a:b].sum() for a, b in zip(start, start[1:])], dtype=int)
            alike = defaultdict(list)   # races of one preset and about one size are fitted together
            for k in np.flatnonzero(learned).tolist():
                alike[presets[k], int(sizes[k]).bit_length()].append(k)
            prediction, importances = np.zeros(len(y)), [None] * len(presets)
            groups = [(preset, found[at:at + RACES_AT_ONCE]) for (preset, _), found in alike.items()
                      for at in range(0, len(found), RACES_AT_ONCE)]
            for preset, found in groups:
                s, most = settings[preset], int(sizes[found].max())
                width = int(x_start[start[found[0]] + 1] - x_start[start[found[0]]])
                x_all = np.full((len(found), most, width), np.nan)
                x_train, y_train = np.full((len(found), int(learned[found].max()), width), np.nan), np.full((len(found), int(learned[found].max())), np.nan)
                for i, k in enumerate(found):
                    rows = slice(start[k], start[k + 1])
                    x_all[i, :sizes[k]] = values[x_start[start[k]]:x_start[start[k + 1]]].reshape(-1, width)
                    x_train[i, :learned[k]] = x_all[i, :sizes[k]][train[rows]]
                    y_train[i, :learned[k]] = y[rows][train[rows]]
                seeds = [np.random.SeedSequence([s["seed"], races[k] & 0xFFFFFFFF, races[k] >> 32]) for k in found]
                scores, shares = boost_races(x_train, y_train, x_all, s["trees"], s["learning_rate"], s["depth"], seeds,
                                             s["subsample"], s["colsample"], learned[found])
                for i, k in enumerate(found):
                    prediction[start[k]:start[k + 1]] = scores[i, :sizes[k]]
                for k, share in zip(found, shares.tolist(), strict=True):
                    importances[k] = share
            race = np.repeat(np.arange(len(presets)), sizes)
            scored = pa.record_batch(
                [batch.column("preset").take(pa.array(race)), batch.column("race_id").take(pa.array(race)), driver, label, is_test,
                 pa.array(prediction), pa.array(importances, pa.list_(pa.float64())).take(pa.array(race))],
                names=["preset", "race_id", "driver", "label", "is_test", "prediction", "importances"])
            yield scored.filter(scored.column("importances").is_valid())

    return fit
