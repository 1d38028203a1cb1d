"""All segmentations of words into the pieces of a public SentencePiece vocabulary.

A piece never continues past a space or a line break, so the segmentations of a text are the
products of the segmentations of its words. Each distinct word of a slice of texts is therefore
worked out once, and all words of the slice together, in numpy arrays.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# A word with the spaces before it, spaces at the end of a line, or a line break.
WORD = re.compile(r" *[^ \n]+| +|\n")
# Up to so many characters, products of probabilities stay within a double's range.
SHORT = 32


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Lattice:
    """Edges (start node, end node, piece id) of many words at once.

    A word of n characters has n + 1 nodes. A character that the vocabulary lacks gets an edge of
    its own: the byte's piece if it is one byte long, else minus its code point.
    """

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = pieces.get_piece_size()
        self.bytes = [b""] * self.size
        self.byte_ids = np.zeros(256, np.int32)
        moves: dict[tuple[int, int], int] = {}
        ends = [-1]
        for i in range(self.size):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not (pieces.is_control(i) or pieces.is_unknown(i)):
                text = piece.replace(SPACE_MARK, " ")
                self.bytes[i] = text.encode()
                state = 0
                for c in map(ord, text):
                    known = moves.get((state, c))
                    if known is None:
                        known = moves[state, c] = len(ends)
                        ends.append(-1)
                    state = known
                ends[state] = i
        keys = np.array([state << 21 | c for state, c in moves], np.int64)
        order = np.argsort(keys)
        self._keys, self._next = keys[order], np.array(list(moves.values()), np.int32)[order]
        self._ends = np.array(ends, np.int32)
        self._first = np.full(0x110000, -1, np.int32)
        for (state, c), to in moves.items():
            if state == 0:
                self._first[c] = to

    def edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """``(start, end, piece, bounds, last)``: the edges in order of how far into its word each
        one ends, then by end node, longest first; ``bounds`` where that distance changes; ``last``
        each word's end node."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        stop = np.cumsum(lengths, dtype=np.int32)
        begin, end = stop - lengths.astype(np.int32), stop[word]
        at = np.arange(len(chars), dtype=np.int32)
        state = self._first[chars]
        single = np.where(state >= 0, self._ends[state], -1)
        lacking = single < 0
        single[lacking] = np.where(chars < 128, self.byte_ids[chars & 127], -chars)[lacking]
        found = [(at, np.ones_like(at), single)]
        step = 1
        while True:
            alive = (state >= 0) & (at + step < end[at])
            at, state = at[alive], state[alive]
            if not len(at):
                break
            keys = state.astype(np.int64) << 21 | chars[at + step]
            slot = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            state = np.where(self._keys[slot] == keys, self._next[slot], -1)
            step += 1
            hit = np.flatnonzero((state >= 0) & (self._ends[state] >= 0))
            found.append((at[hit], np.full(len(hit), step, np.int32), self._ends[state[hit]]))
        start, length, piece = map(np.concatenate, zip(*found, strict=True))
        to = start + length
        depth = to - begin[word[start]]
        order = np.argsort((depth.astype(np.int64) * (len(chars) + 1) + to) * 32 - length)
        start, to, piece, depth = start[order], to[order], piece[order], depth[order]
        shift = word[start]
        bounds = np.flatnonzero(np.diff(depth, prepend=0, append=-1))
        return start + shift, to + shift, piece, bounds, stop + np.arange(len(words), dtype=np.int32)

    def forward(self, edges: tuple[np.ndarray, ...], weights: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray | None]:
        """Summed weight of all segmentations up to each node, and the logarithm of the factor it
        was divided by, None if all words are short.

        ``weights`` (piece or row of pieces) are given per edge. In a long word each sum becomes 1
        and its logarithm moves to the factor, so that no sum grows too small.
        """
        start, end, _, bounds, last = edges
        total = np.ones((last[-1] + 1, *weights.shape[1:]))
        factor = np.zeros_like(total) if len(bounds) > SHORT + 1 else None
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            first = np.flatnonzero(np.diff(end[low:high], prepend=-1))
            reached = total[start[low:high]] * weights[low:high]
            to = end[low:high][first]
            if factor is None:
                total[to] = np.add.reduceat(reached, first)
            else:
                # Factors are compared with that of the node before, which no edge starts behind.
                before = factor[end[low:high] - 1]
                reached *= np.exp(factor[start[low:high]] - before)
                factor[to] = before[first] + np.log(np.add.reduceat(reached, first))
        return total, factor


@lru_cache(maxsize=1)
def lattice_of(model: bytes) -> Lattice:
    """One lattice per Python worker."""
    return Lattice(model)


def by_length(words: list[str]) -> list[list[str]]:
    """Short words and long ones, whose sums take more work; neither list is empty."""
    short = [word for word in words if len(word) <= SHORT]
    long = [word for word in words if len(word) > SHORT]
    return [part for part in (short, long) if part]


def distinct_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in reading order, and the words of each text."""
    found = [WORD.findall(text) for text in texts]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    coded = pa.array(list(chain.from_iterable(found)), pa.string()).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), counts
