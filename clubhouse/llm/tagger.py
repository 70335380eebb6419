"""A bidirectional LSTM over characters with CRF transitions between tags, in numpy.

All texts of a batch move through the network together, one character at a time. Both directions
share each step: the second one simply reads the texts from their end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CODES = 130
PAD = 129


def character_codes(text: str) -> np.ndarray:
    """Codes of a text's characters: case is ignored, all digits are one, so is all beyond ASCII."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _FOLDED[np.minimum(points, 128)]


_FOLDED = np.array([ord("0") if chr(i).isdigit() else ord(chr(i).lower()) for i in range(128)] + [128], np.uint8)


@dataclass(frozen=True)
class Tagger:
    """Weights: per character and direction, from state to state, from state to tag, from tag to tag."""

    characters: np.ndarray
    states: np.ndarray
    tags: np.ndarray
    offsets: np.ndarray
    moves: np.ndarray

    @classmethod
    def untrained(cls, tags: int, size: int, able: np.ndarray, seed: int) -> Tagger:
        """Small random weights; ``able`` tells which tag may follow which."""
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.normal(size=shape) * 0.2).astype(np.float32)
        characters = normal(_CODES, 2, 4 * size)
        characters[:, :, size : 2 * size] += 1  # keeps memory from the start
        return cls(characters, normal(2, size, 4 * size), normal(2 * size, tags), np.zeros(tags, np.float32), np.where(able, 0, -1e4).astype(np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.characters, self.states, self.tags, self.offsets, self.moves]

    def _read(self, codes: np.ndarray, keep: bool) -> tuple[np.ndarray, list[tuple]]:
        """States of both directions at every character (time, direction, text, state), and the steps that led there."""
        texts, length = codes.shape
        size = self.states.shape[1]
        state, memory = np.zeros((2, texts, size), np.float32), np.zeros((2, texts, size), np.float32)
        states, steps = np.empty((length, 2, texts, size), np.float32), []
        ways = np.stack([codes, codes[:, ::-1]])
        for t in range(length):
            read = self.characters[ways[:, :, t], [[0], [1]]]
            gates = read + state @ self.states
            gates[..., : 3 * size] *= 0.5
            np.tanh(gates, out=gates)
            gates[..., : 3 * size] = 0.5 * gates[..., : 3 * size] + 0.5
            enter, stay, leave, new = np.split(gates, 4, axis=-1)
            before, memory = memory, stay * memory + enter * new
            seen = np.tanh(memory)
            if keep:
                steps.append((gates, before, seen, state))
            state = leave * seen
            states[t] = state
        return states, steps

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Each tag's score at each character of each text: (time, text, tag)."""
        return self._tag_scores(self._read(codes, keep=False)[0])

    def _tag_scores(self, states: np.ndarray) -> np.ndarray:
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=-1) @ self.tags + self.offsets

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best sequence of tags of each text, and all tags' scores."""
        scores = self.scores(codes)
        best, came = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + self.moves
            came.append(ways.argmax(axis=1))
            best = np.take_along_axis(ways, came[-1][:, None], 1)[:, 0] + now
        path = [best.argmax(axis=1)]
        for step in reversed(came):
            path.append(np.take_along_axis(step, path[-1][:, None], 1)[:, 0])
        return np.array(path[::-1]).T, scores

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the right tags, and its slope in every weight."""
        texts, length = codes.shape
        states, steps = self._read(codes, keep=True)
        scores = self._tag_scores(states)
        loss, by_score, by_move = self._sequence_slopes(scores, tags)
        flat = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1)
        by_tag = np.einsum("tns,tnk->sk", flat, by_score, optimize=True)
        back = by_score @ self.tags.T
        size = self.states.shape[1]
        by_output = np.stack([back[..., :size], back[::-1, :, size:]], axis=1)
        by_character, by_state = np.zeros_like(self.characters), np.zeros_like(self.states)
        ways = np.stack([codes, codes[:, ::-1]])
        later_state, later_memory = np.zeros_like(by_output[0]), np.zeros_like(by_output[0])
        by_read = np.empty((length, 2, texts, 4 * size), np.float32)
        for t in range(length - 1, -1, -1):
            gates, before, seen, state = steps[t]
            enter, stay, leave, new = np.split(gates, 4, axis=-1)
            own = by_output[t] + later_state
            memory = later_memory + own * leave * (1 - seen**2)
            slope = np.concatenate([memory * new, memory * before, own * seen, memory * enter], axis=-1)
            slope[..., : 3 * size] *= gates[..., : 3 * size] * (1 - gates[..., : 3 * size])
            slope[..., 3 * size :] *= 1 - new**2
            by_state += state.transpose(0, 2, 1) @ slope
            later_state, later_memory = slope @ self.states.transpose(0, 2, 1), memory * stay
            by_read[t] = slope
        for way in range(2):
            read = ways[way].T.ravel()
            chosen = np.zeros((_CODES, len(read)), np.float32)
            chosen[read, np.arange(len(read))] = 1
            by_character[:, way] = chosen @ by_read[:, way].reshape(len(read), -1)
        return loss, [by_character, by_state, by_tag, by_score.sum(axis=(0, 1)), by_move]

    def _sequence_slopes(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """By the forward-backward rule, each step scaled to sum to one."""
        length, texts, kinds = scores.shape
        top = scores.max(axis=-1, keepdims=True)
        weight, moves = np.exp(scores - top), np.exp(self.moves)
        ahead, sums = np.empty_like(weight), np.empty((length, texts, 1), np.float32)
        for t in range(length):
            now = weight[t] if t == 0 else (ahead[t - 1] @ moves) * weight[t]
            sums[t] = now.sum(axis=-1, keepdims=True)
            ahead[t] = now / sums[t]
        behind, by_move = np.ones((texts, kinds), np.float32), np.zeros_like(self.moves)
        chance = np.empty_like(weight)
        for t in range(length - 1, -1, -1):
            chance[t] = ahead[t] * behind
            if t:
                now = weight[t] * behind / sums[t]
                by_move += (ahead[t - 1].T @ now) * moves
                behind = now @ moves.T
        row, at = np.arange(texts), np.arange(length)
        right = scores[at[:, None], row, tags.T].sum() + self.moves[tags[:, :-1], tags[:, 1:]].sum()
        np.subtract.at(by_move, (tags[:, :-1], tags[:, 1:]), 1)
        chance[at[:, None], row, tags.T] -= 1
        return float((np.log(sums).sum() + top.sum() - right) / texts), chance / texts, by_move / texts


def train(tagger: Tagger, codes: np.ndarray, tags: np.ndarray, steps: int, batch: int = 128, rate: float = 0.01, seed: int = 17) -> Tagger:
    """Adam over seeded batches, at a rate that falls to zero."""
    draw, weights = np.random.default_rng(seed), tagger.weights()
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    order = np.concatenate([draw.permutation(len(codes)) for _ in range(-(-steps * batch // len(codes)))])
    for step in range(steps):
        picked = order[step * batch : (step + 1) * batch]
        _, slopes = Tagger(*weights).slopes(codes[picked], tags[picked])
        norm = np.sqrt(sum(float((s**2).sum()) for s in slopes))
        for i, slope in enumerate(slopes):
            slope = slope * min(1, 5 / max(norm, 1e-9))
            mean[i], spread[i] = 0.9 * mean[i] + 0.1 * slope, 0.99 * spread[i] + 0.01 * slope**2
            move = mean[i] / (1 - 0.9 ** (step + 1)) / (np.sqrt(spread[i] / (1 - 0.99 ** (step + 1))) + 1e-6)
            weights[i] = (weights[i] - rate * (1 - step / steps) * move).astype(np.float32)
    return Tagger(*weights)
