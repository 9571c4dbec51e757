"""A character tagger: a two-way LSTM under a CRF, trained and run in numpy."""

from __future__ import annotations

import numpy as np

#: Printable ASCII characters have numbers of their own; then other letters, other characters, and padding.
N_CHARACTERS = 98
OTHER_LETTER, OTHER, PADDING = 95, 96, 97


def character_numbers(text: str) -> np.ndarray:
    """The number of every character of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    other = np.where(points >= 0xC0, OTHER_LETTER, OTHER)
    return np.where((points >= 32) & (points < 127), points - 32, other)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags every character of equally long windows; both reading directions run side by side."""

    def __init__(self, n_tags: int, hidden: int = 20, seed: int = 3):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            "letters": random.normal(0, 0.3, (2, N_CHARACTERS, 4 * hidden)), "carry": random.normal(0, 0.2, (2, hidden, 4 * hidden)),
            "bias": np.repeat([[0.0, 1.0, 0.0, 0.0]], hidden, 0).T.reshape(1, -1).repeat(2, 0),
            "tags": random.normal(0, 0.2, (2, hidden, n_tags)), "tag_bias": np.zeros(n_tags), "moves": np.zeros((n_tags, n_tags))}

    def _read(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """(tag scores, states in reading order, what the steps kept)."""
        w, h = self.weights, self.hidden
        both = np.stack([windows, windows[:, ::-1]])
        state = cell = np.zeros((2, len(windows), h), w["carry"].dtype)
        states, kept = [], []
        for t in range(windows.shape[1]):
            gates = w["letters"][np.arange(2)[:, None], both[:, :, t]] + state @ w["carry"] + w["bias"][:, None]
            opened, new = _sigmoid(gates[..., :3 * h]), np.tanh(gates[..., 3 * h:])
            before = cell
            cell = opened[..., h:2 * h] * before + opened[..., :h] * new
            out = np.tanh(cell)
            kept.append((state, before, opened, new, out))
            state = opened[..., 2 * h:] * out
            states.append(state)
        states = np.stack(states, 2)
        scores = states[0] @ w["tags"][0] + states[1][:, ::-1] @ w["tags"][1] + w["tag_bias"]
        return scores, states, kept

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood per character of the true tags, and its gradients."""
        w, h, (n, size) = self.weights, self.hidden, windows.shape
        scores, states, kept = self._read(windows)
        moves, k = w["moves"], scores.shape[2]
        ahead, back = [scores[:, 0]], [np.zeros((n, k))]
        for t in range(1, size):
            ahead.append(scores[:, t] + _log_sum(ahead[-1][:, :, None] + moves, 1))
            back.append(_log_sum(moves + (scores[:, size - t] + back[-1])[:, None], 2))
        ahead, back = np.stack(ahead, 1), np.stack(back[::-1], 1)
        total = _log_sum(ahead[:, -1], 1)
        truth = np.eye(k)[tags]
        d_scores = np.exp(ahead + back - total[:, None, None]) - truth
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - total[:, None, None, None])
        d_moves = pairs.sum((0, 1)) - np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
        loss = total.sum() - (scores * truth).sum() - moves[tags[:, :-1], tags[:, 1:]].sum()
        d = {name: np.zeros_like(x) for name, x in w.items()}
        d["moves"], d["tag_bias"] = d_moves, d_scores.sum((0, 1))
        sides = np.stack([d_scores, d_scores[:, ::-1]])
        d["tags"] = np.einsum("dbth,dbtk->dhk", states, sides)
        d_states = np.einsum("dbtk,dhk->dbth", sides, w["tags"])
        both = np.stack([windows, windows[:, ::-1]])
        later, d_cell = 0.0, 0.0
        for t in range(size - 1, -1, -1):
            state, before, opened, new, out = kept[t]
            take, keep, show = opened[..., :h], opened[..., h:2 * h], opened[..., 2 * h:]
            d_state = d_states[:, :, t] + later
            d_cell = d_cell + d_state * show * (1 - out ** 2)
            d_gates = np.concatenate([np.concatenate([d_cell * new, d_cell * before, d_state * out], -1) * opened * (1 - opened),
                                      d_cell * take * (1 - new ** 2)], -1)
            d["carry"] += state.transpose(0, 2, 1) @ d_gates
            d["bias"] += d_gates.sum(1)
            for side in (0, 1):
                np.add.at(d["letters"][side], both[side, :, t], d_gates[side])
            later, d_cell = d_gates @ w["carry"].transpose(0, 2, 1), d_cell * keep
        return loss / windows.size, {name: x / windows.size for name, x in d.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, batch: int = 64, rate: float = 0.02) -> list[float]:
        """One pass over the windows in their order, by Adam with a falling rate; the loss of every batch."""
        first, second = ({n: np.zeros_like(x) for n, x in self.weights.items()} for _ in range(2))
        losses, steps = [], len(windows) // batch
        for step in range(steps):
            own = slice(step * batch, (step + 1) * batch)
            loss, d = self.gradients(windows[own], tags[own])
            losses.append(loss)
            for name, x in d.items():
                first[name] = 0.9 * first[name] + 0.1 * x
                second[name] = 0.99 * second[name] + 0.01 * x ** 2
                change = first[name] / (1 - 0.9 ** (step + 1)) / (np.sqrt(second[name] / (1 - 0.99 ** (step + 1))) + 1e-8)
                self.weights[name] = self.weights[name] - rate * (1 - step / steps) * change
        self.weights = {name: x.astype(np.float32) for name, x in self.weights.items()}
        return losses

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tags of every window as a whole (Viterbi)."""
        scores, _, _ = self._read(windows)
        best, came = scores[:, 0], []
        for t in range(1, windows.shape[1]):
            ways = best[:, :, None] + self.weights["moves"]
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for back in came[::-1]:
            tags.append(back[np.arange(len(windows)), tags[-1]])
        return np.stack(tags[::-1], 1)
