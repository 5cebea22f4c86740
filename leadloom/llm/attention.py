"""A small causal self-attention model in numpy: one layer, trained by gradient steps, scored in batches.

The model reads and predicts symbols from 1 to ``symbols - 1``, best numbered
by falling use; 0 stands before the start of a text. It predicts a symbol in two
steps, both from the context: a group of neighbouring symbols, then the symbol
within the group. A text is cut into windows that overlap by ``OVERLAP`` symbols of
context, so every symbol is predicted exactly once, with some context before it.
"""

from __future__ import annotations

import numpy as np

WINDOW, OVERLAP, WIDTH = 32, 8, 16
STEP = WINDOW - OVERLAP
LEARNED_AT_ONCE = SCORED_AT_ONCE = 256
# A group's width times its share; fewer, wider groups learn better and take longer.
GROUP_COST = 4
# Bounds the memory for the chances within a group.
WIDEST_GROUP = 1 << 12
LEARNED = ("embed", "place", "qkv", "groups", "out")
_CAUSAL = np.tri(WINDOW, dtype=np.float32)[OVERLAP:]
# Scales the queries, which are the first WIDTH columns of "qkv".
_SCALE = np.repeat(np.array([WIDTH**-0.5, 1, 1], np.float32), WIDTH)


def group_bounds(shares: np.ndarray) -> np.ndarray:
    """First symbol of each group, then the number of symbols.

    A group ends where its width times its share reaches ``GROUP_COST``. So common
    symbols stand in narrow groups, and both steps together compare few candidates.
    """
    mass, bounds = np.append(0, np.cumsum(shares[1:] / shares[1:].sum())), [1]
    while (first := bounds[-1]) < len(shares):
        cost = np.arange(1, len(shares) - first + 1) * (mass[first:] - mass[first - 1])
        bounds.append(min(first + 1 + int(np.searchsorted(cost, GROUP_COST)), first + WIDEST_GROUP, len(shares)))
    return np.array(bounds)


def initial(symbols: int, shares: np.ndarray | None = None, seed: int = 42) -> dict[str, np.ndarray]:
    """Weights before training; the same for every task. Only those in ``LEARNED`` change: ``bounds`` has the groups.

    They give each symbol its share (``shares[0]`` is ignored), whatever the
    context; without shares all symbols are equally likely. The last weight of
    each symbol and group in ``out`` and ``groups`` does not depend on the context.
    """
    draw = np.random.default_rng(seed)
    shares = np.ones(symbols) if shares is None else shares
    shapes = {"embed": (symbols, WIDTH), "place": (WINDOW, WIDTH), "qkv": (WIDTH, 3 * WIDTH)}
    weights = {k: draw.normal(0, 0.2, shape).astype(np.float32) for k, shape in shapes.items()}
    bounds = group_bounds(shares)
    grouped = np.add.reduceat(shares, bounds[:-1])
    weights |= {"groups": np.zeros((2 * WIDTH + 1, len(grouped)), np.float32), "out": np.zeros((symbols, 2 * WIDTH + 1), np.float32)}
    weights["groups"][-1] = np.log(grouped / grouped.sum())
    weights["out"][:, -1] = np.log(np.maximum(shares, 1e-9) / np.maximum(shares[1:].max(), 1e-9))
    return weights | {"bounds": bounds}


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (rows of WINDOW), the STEP symbols to predict in each, and the text of each row; 0 pads."""
    inputs, targets, owner = [], [], []
    for number, text in enumerate(texts):
        rows = -(-len(text) // STEP)
        padded = np.zeros(OVERLAP + 1 + rows * STEP, np.int64)
        padded[OVERLAP + 1 : OVERLAP + 1 + len(text)] = text
        view = np.lib.stride_tricks.sliding_window_view(padded[:-1], WINDOW)
        inputs.append(view[::STEP][:rows])
        targets.append(padded[OVERLAP + 1 :].reshape(rows, STEP))
        owner.append(np.full(rows, number))
    return np.concatenate(inputs), np.concatenate(targets), np.concatenate(owner)


def _exponentials(logits: np.ndarray) -> np.ndarray:
    """Exponentials of ``logits``, in their place."""
    np.clip(logits, -30, 30, out=logits)
    return np.exp(logits, out=logits)


def _forward(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places, queries with keys and values, how much each place looks at others with the sums, and what it sees, then a 1.

    Only the last STEP places of each window see; the places before them are only looked at.
    """
    h = np.take(w["embed"], inputs, axis=0)
    h += w["place"]
    qkv = (h.reshape(-1, WIDTH) @ (w["qkv"] * _SCALE)).reshape(-1, WINDOW, 3 * WIDTH)
    looks = _exponentials(qkv[:, OVERLAP:, :WIDTH] @ np.ascontiguousarray(qkv[..., WIDTH : 2 * WIDTH].transpose(0, 2, 1)))
    looks *= _CAUSAL
    total = (looks @ np.ones(WINDOW, np.float32))[..., None]
    seen = np.ones((len(inputs), STEP, 2 * WIDTH + 1), np.float32)
    seen[..., :WIDTH] = h[:, OVERLAP:]
    np.divide(looks @ qkv[..., 2 * WIDTH :], total, out=seen[..., WIDTH:-1])
    return h, qkv, looks, total, seen


def _group_of(bounds: np.ndarray) -> np.ndarray:
    """Number of each symbol's group from 1; 0 for padding."""
    return np.repeat(np.arange(len(bounds)), np.diff(bounds, prepend=0)).astype(np.min_scalar_type(len(bounds)))


class _Choices:
    """Both steps for all targets but padding, in an ``order`` that brings groups together.

    ``groups`` has the exponentials of all groups for each target. ``own`` has
    those of the symbols in its group, one target after the other. ``at_group``
    and ``at_own`` are the places of what is wanted, and the sums are by target.
    """

    def __init__(self, w: dict[str, np.ndarray], seen: np.ndarray, wanted: np.ndarray, group_of: np.ndarray):
        bounds, number = w["bounds"], group_of[wanted]
        sizes = np.bincount(number, minlength=len(bounds))
        self.order = np.argsort(number, kind="stable")[sizes[0] :]
        self.contexts = np.take(seen.reshape(len(wanted), -1), self.order, axis=0)
        self.groups = _exponentials(self.contexts @ w["groups"])
        self.group_sums = self.groups @ np.ones(len(bounds) - 1, np.float32)
        group = np.repeat(np.arange(len(bounds) - 1), sizes[1:])
        self.at_group = np.arange(len(group)) * (len(bounds) - 1) + group
        width = np.diff(bounds)[group]
        first = np.cumsum(width) - width
        self.at_own = first + wanted[self.order] - bounds[group]
        self.own, self.parts = np.empty(width.sum(), np.float32), []
        row = at = 0
        for n, lo, hi in zip(sizes[1:].tolist(), bounds.tolist(), bounds[1:].tolist(), strict=False):
            if n:
                rows, own = slice(row, row + n), self.own[at : at + n * (hi - lo)].reshape(n, hi - lo)
                np.matmul(self.contexts[rows], w["out"][lo:hi].T, out=own)
                self.parts.append((rows, slice(lo, hi), own))
                row, at = row + n, at + own.size
        _exponentials(self.own)
        self.own_sums = np.add.reduceat(self.own, first) if row else np.zeros(0, np.float32)


def log_chances(w: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance of each target; 0 where the target is padding."""
    out, group_of = np.zeros(targets.shape, np.float32), _group_of(w["bounds"])
    for at in range(0, len(inputs), SCORED_AT_ONCE):
        rows = slice(at, at + SCORED_AT_ONCE)
        c = _Choices(w, _forward(w, inputs[rows])[-1], targets[rows].ravel(), group_of)
        chances = np.log(c.groups.ravel()[c.at_group] / c.group_sums) + np.log(c.own[c.at_own] / c.own_sums)
        out[rows].reshape(-1)[c.order] = chances
    return out


class Trainer:
    """Gradient steps over batches of windows, from the common initial weights.

    Adam moves the weights that every symbol shares. Those of single symbols
    move by Adagrad, and only when their symbol is read or their group is
    wanted, so rare symbols neither drift nor cost time.
    """

    def __init__(self, symbols: int, shares: np.ndarray | None = None, rate: float = 0.01, own_rate: float = 0.1):
        self.weights, self.rate, self.own_rate, self.steps = initial(symbols, shares), rate, own_rate, 0
        self.group_of = _group_of(self.weights["bounds"])
        self.mean = {k: np.zeros_like(self.weights[k]) for k in ("place", "qkv", "groups")}
        self.square = {k: np.zeros_like(x) for k, x in self.mean.items()} | {k: np.ones_like(self.weights[k]) for k in ("embed", "out")}

    def learn(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        for at in range(0, len(inputs), LEARNED_AT_ONCE):
            self._step(inputs[at : at + LEARNED_AT_ONCE], targets[at : at + LEARNED_AT_ONCE].ravel())

    def _own(self, name: str, at: slice | np.ndarray, gradient: np.ndarray) -> None:
        square = self.square[name][at] + gradient * gradient
        self.square[name][at] = square
        np.sqrt(square, out=square)
        gradient *= self.own_rate
        gradient /= square
        self.weights[name][at] -= gradient

    def _step(self, inputs: np.ndarray, wanted: np.ndarray) -> None:
        w = self.weights
        h, qkv, looks, total, seen = _forward(w, inputs)
        c = _Choices(w, seen, wanted, self.group_of)
        if not len(c.order):
            return
        # The error of a choice is its exponentials over their sum, less 1 at what is wanted. The division is left to the narrower contexts.
        c.groups.reshape(-1)[c.at_group] -= c.group_sums
        c.own[c.at_own] -= c.own_sums
        d_contexts = c.groups @ w["groups"].T
        d_contexts *= (c.own_sums / c.group_sums)[:, None]
        d_groups = (c.contexts / c.group_sums[:, None]).T @ c.groups
        c.contexts /= c.own_sums[:, None]
        d_out = np.zeros((c.parts[-1][1].stop, 2 * WIDTH + 1), np.float32)
        for rows, symbols, own in c.parts:
            d_contexts[rows] += own @ w["out"][symbols]
            np.matmul(own.T, c.contexts[rows], out=d_out[symbols])
        d_contexts /= c.own_sums[:, None]
        self._own("out", slice(0, len(d_out)), d_out)
        d_seen = np.zeros_like(seen)
        d_seen.reshape(len(wanted), -1)[c.order] = d_contexts
        d_mix = d_seen[..., WIDTH:-1] / total
        d_looks = d_mix @ np.ascontiguousarray(qkv[..., 2 * WIDTH :].transpose(0, 2, 1))
        d_looks -= np.einsum("nij,nij->ni", d_mix, seen[..., WIDTH:-1])[..., None]
        d_looks *= looks
        d_qkv = np.zeros_like(qkv)
        np.matmul(d_looks, qkv[..., WIDTH : 2 * WIDTH], out=d_qkv[:, OVERLAP:, :WIDTH])
        np.matmul(d_looks.transpose(0, 2, 1), qkv[:, OVERLAP:, :WIDTH], out=d_qkv[..., WIDTH : 2 * WIDTH])
        np.matmul(looks.transpose(0, 2, 1), d_mix, out=d_qkv[..., 2 * WIDTH :])
        d_qkv = d_qkv.reshape(-1, 3 * WIDTH)
        d_h = (d_qkv @ (w["qkv"] * _SCALE).T).reshape(h.shape)
        d_h[:, OVERLAP:] += d_seen[..., :WIDTH]
        shared = {"place": d_h.sum(axis=0), "qkv": h.reshape(-1, WIDTH).T @ d_qkv * _SCALE, "groups": d_groups}
        # Sorting is several times as fast by narrow numbers.
        narrow = inputs.ravel().astype(np.min_scalar_type(len(w["embed"])))
        order = np.argsort(narrow, kind="stable")
        first = np.flatnonzero(np.diff(narrow[order], prepend=narrow[order[:1]] + 1))
        read = narrow[order[first]]
        self._own("embed", read, np.add.reduceat(d_h.reshape(-1, WIDTH)[order], first))
        self.steps += 1
        for name, g in shared.items():
            self.mean[name] += 0.1 * (g - self.mean[name])
            self.square[name] += 0.01 * (g * g - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.steps)
            w[name] -= self.rate * mean / (np.sqrt(self.square[name] / (1 - 0.99**self.steps)) + 1e-8)
