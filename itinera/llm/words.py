"""Words of a text as 64-bit hashes, computed for a whole text at once with numpy."""

from __future__ import annotations

import numpy as np

SPACES = b"\t\n\x0b\x0c\r "
_RANDOM = np.random.default_rng(20_230_817)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts: runs of characters other than ASCII white space, with A-Z in lower case."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        size = max(size, 2 * len(self.powers))
        steps = np.full((2, size), np.array([[_BASE], [_INVERSE]], np.uint64))
        steps[:, 0] = 1
        self.powers, self.inverses = np.multiply.accumulate(steps, axis=1)

    def spans(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the words in encoded text, the text as numbers, and where the words start and end in it.

        A word's hash is a polynomial of its bytes; differences of one running
        sum over the text give those of all words.
        """
        codes = np.frombuffer(b" " + data.lower() + b" ", np.uint8)
        if len(codes) > len(self.powers):
            self._grow(len(codes))
        space = _IS_SPACE[codes]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        running = np.cumsum(_BYTE[codes] * self.powers[:len(codes)])
        starts, ends = edges[::2], edges[1::2]
        return mix((running[ends - 1] - running[starts - 1]) * self.inverses[starts]), codes, starts, ends

    def words(self, text: str | None) -> np.ndarray:
        """One hash for each word, in order."""
        return self.spans((text or "").encode("utf-8", "surrogatepass"))[0]

    def shingles(self, text: str | None, width: int) -> np.ndarray:
        """The distinct runs of ``width`` words, sorted; a shorter text is one run, one without words none."""
        words = self.words(text)
        if not len(words):
            return words
        width = min(width, len(words))
        n = len(words) - width + 1
        run = words[:n].copy()
        for k in range(1, width):
            run = mix(run) + words[k:k + n]
        return np.unique(mix(run))
