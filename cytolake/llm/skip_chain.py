"""Skip-chain conditional random fields over sparse sites of documents.

Neighbouring sites are linked as in a linear chain; further links join distant
sites that resemble each other and reward labels of the same kind. Such graphs
have loops, so labels come from loopy message passing, for all documents of a
batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

PASSES, SETTLED, DAMPING = 40, 1e-3, 0.2
# Learning: steps, their size, and the weight of the squared parameters.
STEPS, STEP_SIZE, PENALTY = 300, 0.2, 1.0


@dataclass
class Graph:
    """Sites with their features, labels known beforehand (-1: open), and links between them."""

    features: list[list[str]] = field(default_factory=list)
    known: list[int] = field(default_factory=list)
    chain: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class SkipChain:
    """Weights: per feature and label, per pair of labels of neighbours, and for similar sites of one kind.

    ``kinds`` gives the kind of every label; label 0 means "nothing found".
    """

    kinds: np.ndarray
    index: dict[str, int]
    site: np.ndarray
    chain: np.ndarray
    skip: float

    def label(self, graph: Graph) -> np.ndarray:
        """The most probable label of every site."""
        return self.beliefs(graph).argmax(axis=1)

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Log-probability of every label at every site, up to a constant per site; exact where links form no loops."""
        k = len(self.kinds)
        base = np.zeros((len(graph.features), k), np.float32)
        rows = [(i, self.index[f]) for i, names in enumerate(graph.features) for f in names if f in self.index]
        if rows:
            i, f = np.array(rows).T
            np.add.at(base, i, self.site[f])
        known = np.array(graph.known, dtype=np.int64)
        fixed = np.flatnonzero(known >= 0)
        base[fixed] = -1e6
        base[fixed, known[fixed]] = 0
        ends = [np.array(links, dtype=np.int64).reshape(-1, 2) for links in (graph.chain, graph.skip)]
        same = self.skip * (self.kinds[:, None] == self.kinds[None, :])
        # Both directions of every link, and the position of the opposite direction.
        source = np.concatenate([ends[0][:, 0], ends[0][:, 1], ends[1][:, 0], ends[1][:, 1]])
        target = np.concatenate([ends[0][:, 1], ends[0][:, 0], ends[1][:, 1], ends[1][:, 0]])
        a, b = len(ends[0]), len(ends[1])
        opposite = np.concatenate([np.arange(a) + a, np.arange(a), np.arange(b) + 2 * a + b, np.arange(b) + 2 * a])
        weights = [(part, w.astype(np.float32)) for part, w in
                   ((slice(0, a), self.chain), (slice(a, 2 * a), self.chain.T), (slice(2 * a, None), same))]
        messages = np.zeros((len(source), k), np.float32)
        belief = base.copy()
        for _ in range(PASSES if len(source) else 0):
            out = belief[source] - messages[opposite]
            new = np.concatenate(
                [np.stack([_log_sum(out[part] + to, axis=1) for to in w.T], axis=1) for part, w in weights])
            new = DAMPING * messages + (1 - DAMPING) * (new - new.max(axis=1, keepdims=True))
            change, messages = np.abs(new - messages).max(), new
            belief = base.copy()
            np.add.at(belief, target, messages)
            if change < SETTLED:
                break
        return belief


def learn(examples: list[tuple[list[str], int, int, int, list[int], int]], kinds: np.ndarray) -> SkipChain:
    """Fit weights by pseudo-likelihood: every site's label given those of the sites it is linked with.

    An example holds a site's features, its label, the labels before and after
    it (-1: none), the labels of similar sites, and how often it occurs.
    """
    index = {f: i for i, f in enumerate(sorted({f for e in examples for f in e[0]}))}
    k, n = len(kinds), len(examples)
    model = SkipChain(kinds, index, np.zeros((len(index) + 1, k)), np.zeros((k, k)), 0.0)
    if not n:
        return model
    width = max(len(e[0]) for e in examples)
    has = np.array([[*(index[f] for f in e[0]), *[len(index)] * (width - len(e[0]))] for e in examples])
    label, before, after, weight = (np.array([e[c] for e in examples]) for c in (1, 2, 3, 5))
    near = np.zeros((n, k))
    for i, e in enumerate(examples):
        for other in e[4]:
            near[i] += kinds == kinds[other]
    truth, led, followed = np.eye(k)[label], np.eye(k + 1)[before][:, :k], np.eye(k + 1)[after][:, :k]
    parts = [model.site, model.chain, np.zeros(1)]
    pace = [np.full_like(p, 1e-8) for p in parts]
    for _ in range(STEPS):
        site, chain, skip = parts
        logits = site[has].sum(axis=1) + led @ chain + followed @ chain.T + skip * near
        gap = (truth - np.exp(logits - _log_sum(logits, 1)[:, None])) * weight[:, None]
        by_feature = np.zeros_like(site)
        for column in has.T:
            np.add.at(by_feature, column, gap)
        by_feature[-1] = 0
        slopes = [by_feature, led.T @ gap + gap.T @ followed, np.array([(gap * near).sum()])]
        for p, q, slope in zip(parts, pace, slopes):
            slope = slope - PENALTY * p
            q += slope**2
            p += STEP_SIZE * slope / np.sqrt(q)
    model.skip = float(parts[2][0])
    return model
