"""The tree learner: what a fit costs as trees grow, and that its splits are the best ones."""

import sys

import numpy as np

from candela.functions import trees
from candela.functions.trees import Growth, fit_boosted, fit_forest


def _noisy(n=600, features=6):
    """Made-up rows whose label follows the first feature loosely, so that trees grow deep."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n, features))
    return x, np.digitize(x[:, 0] + rng.normal(size=n), [-1.0, 1.0])


def test_forest_splits_whole_levels_at_once():
    x, y = _noisy()
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event == "c_call"

    sys.setprofile(count)
    try:
        forest = fit_forest(x, y, np.ones(len(x)), trees=40)
    finally:
        sys.setprofile(None)
    assert len(forest.feature) > 3_000
    assert calls < len(forest.feature)


def test_boosting_sums_up_the_smaller_side_of_a_split_only(monkeypatch):
    x, y = _noisy()
    summed = 0
    bincount = np.bincount

    def counted(places, *rest, **named):
        nonlocal summed
        summed += len(places)
        return bincount(places, *rest, **named)

    monkeypatch.setattr(trees.np, "bincount", counted)
    model = fit_boosted(x, y, Growth(max_depth=6, min_weight=1.0, ridge=1.0), rate=0.3, rounds=5)
    # Two sums a row and feature, for the root and at most half of the rows on each of the six levels below.
    assert summed <= len(model.roots) * 2 * x.size * (1 + 5 / 2)


def test_boosting_sums_up_two_numbers_a_row_and_only_counts_rows(monkeypatch):
    x, y = _noisy()
    weighted = counted = 0
    bincount = np.bincount

    def watched(places, weights=None, minlength=0):
        nonlocal weighted, counted
        weighted += weights is not None
        counted += weights is None
        return bincount(places, weights, minlength)

    monkeypatch.setattr(trees.np, "bincount", watched)
    fit_boosted(x, y, Growth(max_leaves=7, min_rows=20, min_weight=1e-3), rate=0.1, rounds=3)
    assert weighted == 2 * counted > 0


def test_boosted_splits_with_a_ridge_gain_most():
    x, y = _noisy(100, 3)
    model = fit_boosted(x, (y > 1).astype(int), Growth(max_depth=1, min_weight=5.0, ridge=3.0), rate=0.3, rounds=1)
    target = (y > 1) - 0.5
    gains = {}
    for f in range(3):
        values = np.sort(x[:, f])
        for cut in (values[9:-10] + values[10:-9]) / 2:
            low = x[:, f] <= cut
            gains[f, cut] = sum(target[side].sum() ** 2 / (side.sum() / 2 + 3) for side in (low, ~low))
    root = model.roots[1]
    assert (model.feature[root], model.threshold[root]) == max(gains, key=gains.get)
    low = x[:, model.feature[root]] <= model.threshold[root]
    found = model.value[[model.left[root], model.right[root]], 1]
    np.testing.assert_allclose(found, [0.3 * target[side].sum() / (side.sum() / 2 + 3) for side in (low, ~low)])


def test_first_boosted_split_is_the_best_of_all():
    x, y = _noisy(100, 3)
    growth = Growth(max_leaves=2, min_rows=20, min_weight=1e-3)
    model = fit_boosted(x, (y > 1).astype(int), growth, rate=0.1, rounds=1)
    target = (y > 1) - 0.5
    gains = {}
    for f in range(3):
        values = np.sort(x[:, f])
        for cut in (values[19:-20] + values[20:-19]) / 2:
            low = x[:, f] <= cut
            gains[f, cut] = target[low].sum() ** 2 / low.sum() + target[~low].sum() ** 2 / (~low).sum()
    assert (model.feature[model.roots[1]], model.threshold[model.roots[1]]) == max(gains, key=gains.get)


def test_leaves_are_limited_and_large_enough():
    x, y = _noisy()
    model = fit_boosted(x, y, Growth(max_leaves=7, min_rows=20, min_weight=1e-3), rate=0.1, rounds=4)
    ends = np.append(model.roots[1:], len(model.feature))
    for root, end in zip(model.roots, ends):
        at = np.full(len(x), root)
        for _ in range(end - root):
            at = np.where(x[np.arange(len(x)), model.feature[at]] <= model.threshold[at], model.left[at], model.right[at])
        sizes = np.unique(at, return_counts=True)[1]
        assert len(sizes) <= 7 and sizes.min() >= 20


def test_forest_is_the_same_when_small_nodes_weigh_up_only_their_filled_bins(monkeypatch):
    x, y = _noisy()
    x[:, 1] = np.round(x[:, 1])
    weight = np.where(y == 1, 0.7, 1.9)
    found = fit_forest(x, y, weight, trees=20)
    monkeypatch.setattr(trees, "WIDTHS", (trees.BINS,))
    whole = fit_forest(x, y, weight, trees=20)
    for name in ("roots", "feature", "threshold", "left", "right", "value"):
        np.testing.assert_array_equal(getattr(found, name), getattr(whole, name))
