"""A small causal self-attention model over subword ids, in numpy.

One attention layer predicts the class of the next id from those before it.
Frequent ids are classes of their own, the others share classes with ids that
have the same neighbours; within a class, ids are as likely as they are
frequent in the corpus.  Texts are read in overlapping windows: the first ids
of a window are context only and the rest are scored, so each id is scored once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT, SCORED = 8, 24  # ids of a window
CLASSES = 128
OWN = 64  # classes that hold a single id
INPUTS = 4096  # ids with an embedding of their own; the rest have their class's
MASK = (np.arange(CONTEXT + SCORED) <= np.arange(SCORED)[:, None] + CONTEXT).astype(np.float32)


@dataclass
class AttentionModel:
    group: np.ndarray  # class of each id
    place: np.ndarray  # row of each id's embedding
    within: np.ndarray  # log10 chance of each id within its class
    weights: dict[str, np.ndarray]
    moments: dict[str, np.ndarray]  # running means of each weight's gradient and of its square
    steps: float = 0

    @classmethod
    def start(cls, counts: np.ndarray, company: np.ndarray, size: int = 16) -> AttentionModel:
        """An untrained model for ids with these corpus counts and neighbours, see group_ids()."""
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        own = group_ids(order, counts, company)
        total = np.bincount(own, counts + 0.5, CLASSES)
        draw = np.random.default_rng(5)
        shapes = {"embed": (INPUTS + CLASSES + 1, size), "place": (CONTEXT + SCORED, size), "query": (size, size), "key": (size, size), "value": (size, size), "out": (size, CLASSES)}
        weights = {n: (draw.standard_normal(s) * (0.1 if n in ("embed", "place") else size**-0.5)).astype(np.float32) for n, s in shapes.items()}
        weights["bias"] = np.log(np.maximum(total, 1e-9) / total.sum()).astype(np.float32)
        return cls(own, np.where(rank < INPUTS, rank, INPUTS + own), np.log10((counts + 0.5) / total[own]), weights, {n: np.zeros((2, *w.shape), np.float32) for n, w in weights.items()})

    def windows(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, with -1 round them, and where each window starts."""
        lengths = np.array([len(t) for t in ids])
        count = -(-lengths // SCORED)
        sizes = CONTEXT + count * SCORED
        starts = np.cumsum(sizes) - sizes
        row = np.full(int(sizes.sum()), -1)
        row[np.repeat(starts + CONTEXT, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.concatenate(ids)
        return row, np.repeat(starts, count) + SCORED * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))

    def forward(self, window: np.ndarray) -> tuple:
        w = self.weights
        place = np.where(window < 0, len(w["embed"]) - 1, self.place[window])
        # The id to predict comes one place after what the model has seen.
        seen = np.zeros((*place.shape, w["embed"].shape[1]), np.float32)
        np.add(w["embed"].take(place[:, :-1], 0), w["place"][:-1], out=seen[:, 1:])
        late = np.ascontiguousarray(seen[:, CONTEXT:])
        q = times(late, w["query"] * np.float32(late.shape[-1] ** -0.5))
        k, v = times(seen, w["key"]), times(seen, w["value"])
        att = q @ k.transpose(0, 2, 1)
        softmax(att, MASK)
        h = att @ v
        h += late
        chance = times(h, w["out"])
        chance += w["bias"]
        softmax(chance)
        return place, seen, q, k, v, att, h, chance

    def train(self, texts: list[np.ndarray], rate: float, draw: np.random.Generator, batch: int = 128) -> int:
        """Fit the weights by Adam on all windows of ``texts``, each once; returns how many there are."""
        row, starts = self.windows(texts)
        for at in np.array_split(draw.permutation(starts), -(-len(starts) // batch)):
            self.steps += 1
            window = row[at[:, None] + np.arange(CONTEXT + SCORED)]
            for name, grad in self.gradients(window).items():
                m, s = self.moments[name]
                m += 0.1 * (grad - m)
                s += 0.01 * (grad * grad - s)
                self.weights[name] -= (rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-8)).astype(np.float32)
        return len(starts)

    def state(self) -> np.ndarray:
        """All that training changes, as one array.  States of models trained apart can be averaged."""
        return np.concatenate([np.float32([self.steps]), *(x.ravel() for n, w in self.weights.items() for x in (w, self.moments[n]))])

    def with_state(self, state: np.ndarray) -> AttentionModel:
        """A model of its own with that state."""
        weights, moments, at = {}, {}, 1
        for name, old in self.weights.items():
            three = state[at : at + 3 * old.size].astype(np.float32).reshape(3, *old.shape)
            weights[name], moments[name] = three[0], three[1:]
            at += three.size
        return AttentionModel(self.group, self.place, self.within, weights, moments, float(state[0]))

    def gradients(self, window: np.ndarray) -> dict[str, np.ndarray]:
        w, size = self.weights, np.float32(self.weights["query"].shape[0] ** -0.5)
        place, seen, q, k, v, att, h, chance = self.forward(window)
        target = window[:, CONTEXT:]
        real = target >= 0
        d = chance.copy()
        np.put_along_axis(d, c := self.group[target][..., None], np.take_along_axis(d, c, 2) - 1, 2)
        d *= (real / max(1, real.sum()))[..., None].astype(np.float32)
        sums = lambda a, b: a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])
        grads = {"out": sums(h, d), "bias": d.sum((0, 1))}
        dh = times(d, w["out"].T)
        datt = dh @ v.transpose(0, 2, 1)
        dv = att.transpose(0, 2, 1) @ dh
        ds = att * (datt - (datt * att).sum(-1, keepdims=True))
        dq, dk = ds @ k * size, ds.transpose(0, 2, 1) @ q  # q is scaled already
        grads |= {"query": sums(seen[:, CONTEXT:], dq), "key": sums(seen, dk), "value": sums(seen, dv)}
        dx = times(dk, w["key"].T) + times(dv, w["value"].T)
        dx[:, CONTEXT:] += dh + times(dq, w["query"].T)
        dx = np.concatenate([dx[:, 1:], np.zeros_like(dx[:, :1])], 1)  # back to the places the ids came from
        grads["place"] = dx.sum(0)
        grads["embed"] = np.zeros_like(w["embed"])
        order = np.argsort(place, axis=None, kind="stable")
        sorted_place = place.ravel()[order]
        start = np.flatnonzero(np.diff(sorted_place, prepend=-1))
        grads["embed"][sorted_place[start]] = np.add.reduceat(dx.reshape(-1, dx.shape[-1])[order], start)
        return grads

    def score(self, ids: list[np.ndarray], batch: int = 256) -> np.ndarray:
        """log10 chance of every id, all texts in a row."""
        if not ids:
            return np.zeros(0)
        row, starts = self.windows(ids)
        out = []
        for first in range(0, len(starts), batch):
            window = row[starts[first : first + batch, None] + np.arange(CONTEXT + SCORED)]
            target = window[:, CONTEXT:]
            found = np.take_along_axis(self.forward(window)[-1], self.group[target][..., None], 2)[..., 0]
            out.append(np.log10(np.maximum(found[target >= 0], 1e-30), dtype=np.float64))
        return np.concatenate(out) + self.within[np.concatenate(ids)]


def times(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``x @ weights`` as a single product over all windows."""
    return (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)


def softmax(x: np.ndarray, mask: np.ndarray | None = None) -> None:
    """Turn the last axis into chances, in place; those off the mask are 0.

    Values are held between -60 and 60, where their powers need no common shift.
    """
    np.clip(x, np.float32(-60), np.float32(60), out=x)
    np.exp(x, out=x)
    if mask is not None:
        x *= mask
    x *= (1 / (x @ np.ones(x.shape[-1], x.dtype)))[..., None]


def group_ids(order: np.ndarray, counts: np.ndarray, company: np.ndarray, passes: int = 12) -> np.ndarray:
    """A class for each id.  ``order`` has the ids by frequency.

    The first have classes of their own.  The others are clustered by ``company``:
    how often each id has each of some frequent ones next to it.  Clusters start
    from the most frequent of them; ids that were never seen join the last class.
    """
    own = np.full(len(order), CLASSES - 1)
    own[order[:OWN]] = np.arange(OWN)
    rest = order[OWN:][counts[order[OWN:]] > 0]
    if len(rest):
        rows = np.sqrt(company[rest] / np.maximum(company[rest].sum(1, keepdims=True), 1))
        centres = rows[: CLASSES - OWN]
        for _ in range(passes):
            nearest = (rows @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, rows * np.sqrt(counts[rest])[:, None])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        own[rest] = OWN + (rows @ centres.T).argmax(1)
    return own
