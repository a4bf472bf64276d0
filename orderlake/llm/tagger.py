"""A bidirectional LSTM over characters with CRF transitions, in numpy.

Characters are read by class (small letter, digit, each punctuation mark), the
two directions' states give a score for every tag, and learned transitions join
neighbouring tags.  Two kinds never touch: between them lies at least one character
without a tag.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

STATES = 8
#: Marks that formats are made of; every other character is read by its class.
MARKS = "\n \t+-().@_%/:,;=\"'#"
PAD, SMALL, CAPITAL, DIGIT, FOREIGN, REST = range(6)
CLASSES = 6 + len(MARKS)
APART = -1e4
GROUP = 2048


@functools.cache
def _class_table() -> np.ndarray:
    table = np.full(128, REST, np.uint8)
    table[ord("a"):ord("z") + 1], table[ord("A"):ord("Z") + 1], table[ord("0"):ord("9") + 1] = SMALL, CAPITAL, DIGIT
    table[[ord(c) for c in MARKS]] = np.arange(6, CLASSES)
    return np.append(table, np.uint8(FOREIGN))


def character_kinds(text: str) -> np.ndarray:
    return _class_table()[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 128)]


def _run(kinds: np.ndarray, inputs: np.ndarray, loop: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (steps, rows, STATES) of one direction over ``kinds`` (steps, rows).  Gates: in, forget, out, cell."""
    steps, rows = kinds.shape
    out = np.empty((steps, rows, STATES), np.float32)
    h = c = np.zeros((rows, STATES), np.float32)
    for t in range(steps):
        z = inputs[kinds[t]]
        z += h @ loop
        np.tanh(z, out=z)
        gates = z[:, :3 * STATES] * 0.5
        gates += 0.5
        before = c
        c = gates[:, STATES:2 * STATES] * c
        c += gates[:, :STATES] * z[:, 3 * STATES:]
        squashed = np.tanh(c)
        last, h = h, out[t]
        np.multiply(gates[:, 2 * STATES:], squashed, out=h)
        if keep is not None:
            keep.append((z, gates, before, squashed, last))
    return out


def _run_back(kinds: np.ndarray, loop: np.ndarray, keep: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a direction's inputs and loop weights, given those of its states."""
    d_inputs, d_loop = np.zeros((CLASSES, 4 * STATES), np.float32), np.zeros_like(loop)
    dh, dc = np.zeros_like(slope[0]), np.zeros_like(slope[0])
    for t in range(len(keep) - 1, -1, -1):
        z, gates, before, squashed, last = keep[t]
        dh = dh + slope[t]
        i, f, o = (gates[:, k * STATES:(k + 1) * STATES] for k in range(3))
        dc = dc + dh * o * (1 - squashed ** 2)
        d = np.concatenate([dc * z[:, 3 * STATES:] * 0.5, dc * before * 0.5, dh * squashed * 0.5, dc * i], axis=1) * (1 - z ** 2)
        np.add.at(d_inputs, kinds[t], d)
        d_loop += last.T @ d
        dh, dc = d @ loop.T, dc * f
    return d_inputs, d_loop


@dataclass
class Tagger:
    """Weights by name; tag 0 is no tag."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, tags: int, seed: int = 7) -> Tagger:
        draw = np.random.default_rng(seed)
        w = {}
        for way in ("ahead", "back"):
            w[f"{way} inputs"] = draw.normal(0, 0.3, (CLASSES, 4 * STATES))
            w[f"{way} inputs"][:, STATES:2 * STATES] += 1  # remember at first
            w[f"{way} loop"] = draw.normal(0, 0.3, (STATES, 4 * STATES))
        w |= {"out": draw.normal(0, 0.3, (2 * STATES, tags)), "bias": np.zeros(tags), "steps": np.zeros((tags, tags))}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _steps(self) -> np.ndarray:
        tags = np.arange(len(self.weights["bias"]))
        apart = (tags[:, None] != tags) & (tags[:, None] > 0) & (tags > 0)
        return np.where(apart, np.float32(APART), self.weights["steps"])

    def _scores(self, kinds: np.ndarray, keep: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        w = self.weights
        ahead = _run(kinds, w["ahead inputs"], w["ahead loop"], None if keep is None else keep.setdefault("ahead", []))
        back = _run(kinds[::-1], w["back inputs"], w["back loop"], None if keep is None else keep.setdefault("back", []))[::-1]
        states = np.concatenate([ahead, back], axis=2)
        return states, states @ w["out"] + w["bias"]

    def gradients(self, kinds: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` (steps, rows) and its gradients."""
        keep: dict = {}
        states, scores = self._scores(kinds, keep)
        steps, rows, n = scores.shape
        move, every = self._steps(), np.arange(rows)
        sum_exp = lambda x, axis: (m := x.max(axis=axis)) + np.log(np.exp(x - np.expand_dims(m, axis)).sum(axis=axis))
        left, right = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            left[t] += sum_exp(left[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            right[t] = sum_exp(move + (scores[t + 1] + right[t + 1])[:, None, :], 2)
        total = sum_exp(left[-1], 1)
        slope = np.exp(left + right - total[:, None])
        d_steps = np.zeros_like(move)
        gold = scores[0][every, tags[0]]
        for t in range(1, steps):
            d_steps += np.exp(left[t - 1][:, :, None] + move + (scores[t] + right[t])[:, None, :] - total[:, None, None]).sum(axis=0)
            np.subtract.at(d_steps, (tags[t - 1], tags[t]), 1)
            gold = gold + scores[t][every, tags[t]] + move[tags[t - 1], tags[t]]
        slope[np.arange(steps)[:, None], every, tags] -= 1
        size = steps * rows
        slope /= size
        w, d_states = self.weights, slope @ self.weights["out"].T
        ahead = _run_back(kinds, w["ahead loop"], keep["ahead"], d_states[:, :, :STATES])
        back = _run_back(kinds[::-1], w["back loop"], keep["back"], d_states[::-1, :, STATES:])
        return float((total - gold).sum() / size), {
            "ahead inputs": ahead[0], "ahead loop": ahead[1], "back inputs": back[0], "back loop": back[1],
            "out": np.einsum("trs,trk->sk", states, slope), "bias": slope.sum(axis=(0, 1)), "steps": d_steps / size}

    def train(self, kinds: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 128, rate: float = 0.03) -> float:
        """Fit to windows (rows, steps) by Adam; returns the last epoch's mean loss."""
        draw, step, loss = np.random.default_rng(1), 0, [0.0]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order, loss = draw.permutation(len(kinds)), []
            for at in range(0, len(order), batch):
                rows, step = order[at:at + batch], step + 1
                now, slopes = self.gradients(kinds[rows].T, tags[rows].T)
                loss.append(now)
                norm = np.sqrt(sum(float((g ** 2).sum()) for g in slopes.values()))
                for k, g in slopes.items():
                    g = g / max(1.0, norm)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g ** 2
                    speed = rate * (1 - epoch / epochs) / (1 - 0.9 ** step)
                    self.weights[k] = (self.weights[k] - speed * first[k] / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return float(np.mean(loss))

    def decode(self, kinds: np.ndarray) -> np.ndarray:
        """The best tags (rows, steps) of windows (rows, steps)."""
        out = np.zeros(kinds.shape, np.uint8)
        for at in range(0, len(kinds), GROUP):
            out[at:at + GROUP] = self._best(np.ascontiguousarray(kinds[at:at + GROUP].T)).T
        return out

    def _read(self, kinds: np.ndarray, way: str) -> np.ndarray:
        """Scores (steps, tags, rows) from one direction: ``_run`` with rows last, which is faster where nothing is kept."""
        inputs, loop = (np.ascontiguousarray(self.weights[f"{way} {x}"].T) for x in ("inputs", "loop"))
        out = np.ascontiguousarray(self.weights["out"][:STATES].T if way == "ahead" else self.weights["out"][STATES:].T)
        steps, rows = kinds.shape
        scores = np.empty((steps, len(out), rows), np.float32)
        h, c, z, s = (np.zeros((n * STATES, rows), np.float32) for n in (1, 1, 4, 4))
        for t in range(steps):
            np.take(inputs, kinds[t], axis=1, out=z, mode="clip")
            z += np.matmul(loop, h, out=s)
            np.tanh(z, out=z)
            gates = z[:3 * STATES]
            gates += 1
            gates *= 0.5
            c *= gates[STATES:2 * STATES]
            gates[:STATES] *= z[3 * STATES:]
            c += gates[:STATES]
            np.tanh(c, out=h)
            h *= gates[2 * STATES:]
            np.matmul(out, h, out=scores[t])
        return scores

    def _best(self, kinds: np.ndarray) -> np.ndarray:
        scores = self._read(kinds, "ahead")
        scores += self._read(kinds[::-1], "back")[::-1]
        scores += self.weights["bias"][:, None]
        move = self.weights["steps"]
        stay, begin, end = (x[:, None] for x in (np.diag(move)[1:], move[0, 1:], move[1:, 0]))
        steps, n, rows = scores.shape
        began, ended = np.zeros((steps, n - 1, rows), bool), np.zeros((steps, rows), np.uint8)
        free, tagged = scores[0, 0], scores[0, 1:]
        for t in range(1, steps):  # a tag follows itself or none, so two cases cover all
            most, leaving = free + move[0, 0], tagged + end
            for k in range(n - 1):
                better = leaving[k] > most
                ended[t][better] = k + 1
                np.maximum(most, leaving[k], out=most)
            going, starting = tagged + stay, free + begin
            np.greater(starting, going, out=began[t])
            free, tagged = most + scores[t, 0], np.maximum(going, starting) + scores[t, 1:]
        tags = np.empty((steps, rows), np.uint8)
        now = np.concatenate([free[None], tagged]).argmax(axis=0)
        tags[-1] = now
        for t in range(steps - 1, 0, -1):
            before = ended[t] * (now == 0)
            held = np.flatnonzero(now)
            before[held] = np.where(began[t][now[held] - 1, held], 0, now[held])
            tags[t - 1] = now = before
        return tags
