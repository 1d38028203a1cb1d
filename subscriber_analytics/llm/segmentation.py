"""SentencePiece encoding with sampled segmentations, and its lossless decoding.

A text is cut at random into pieces of a public vocabulary, each way of cutting it drawn in
proportion to the product of its pieces' weights: a forward pass sums the weights over the piece
lattice, then pieces are drawn backward from the end. The draws depend on the row's key alone, so
every run gives the same segmentation; another ``seed`` gives another one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.llm.batches import add_columns
from subscriber_analytics.llm.lattice import (
    Lattice,
    by_length,
    distinct_words,
    lattice_of,
    read_model,
)
from subscriber_analytics.session import join_path

# Bits of a random draw.
BITS = 31
# Distinct words whose lattices a task remembers before it starts anew.
REMEMBERED_WORDS = 300_000


def piece_weights(lattice: Lattice, sharpness: float = 1.0) -> np.ndarray:
    """Weights by Zipf's law: the vocabulary lists its pieces from frequent to rare, so piece n
    weighs ``1 / n ** sharpness``. A larger sharpness favours fewer, commoner pieces."""
    return 1 / np.arange(1, lattice.size + 1) ** sharpness


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit counters into random-looking numbers (the SplitMix64 finaliser)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Sampler:
    """Draws pieces backward through the lattices of the words it has met.

    Edges into the same node lie together, the longest piece first, and form a group that is known
    by its first edge. ``shares`` holds the part of the 2^31 draws that falls to an edge or to one
    before it in its group; ``before`` the group of the node where the edge starts, or -1.
    """

    def __init__(self, lattice: Lattice, weights: np.ndarray):
        self.lattice, self.weights = lattice, weights
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.shares = np.zeros(0, np.uint32)
        self.pieces = self.before = self.last = np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        edges = start, end, piece, _, last = self.lattice.edges(words)
        weights = self.weights[np.maximum(piece, 0)]
        total, factor = self.lattice.forward(edges, weights)
        first = np.flatnonzero(np.diff(end, prepend=-1))
        group = np.full(len(total), -1, np.int32)
        group[end[first]] = len(self.pieces) + first
        share = total[start] * weights / total[end]
        if factor is not None:
            share *= np.exp(factor[start] - factor[end])
        share = (share * (1 << BITS)).astype(np.int64)
        width = np.diff(first, append=len(end))
        share = np.cumsum(share)
        share -= np.repeat(np.append(0, share[first[1:] - 1]), width)
        share[first + width - 1] = 1 << BITS
        self.shares = np.concatenate([self.shares, share.astype(np.uint32)])
        self.pieces = np.concatenate([self.pieces, piece])
        self.before = np.concatenate([self.before, group[start]])
        self.last = np.concatenate([self.last, group[last]])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)),
                              strict=True))

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts, one text after the other, and the number in each."""
        words, order, counts = distinct_words(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        for new in by_length([word for word in words if word not in self.known]):
            self._learn(new)
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        group = self.last[rows[order]]
        text = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(order)) - (np.cumsum(counts) - counts)[text]
        stream = mixed(seeds[text] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        drawn, taken = [], np.zeros(len(order), np.int64)
        at = np.arange(len(order))
        while len(at):
            step = np.uint64(0xD1342543DE82EF95 * (len(drawn) + 1) & (1 << 64) - 1)
            draw = (mixed(stream + step) >> np.uint64(64 - BITS)).astype(np.int64)
            edge = group.copy()
            past = np.flatnonzero(draw >= self.shares[edge])
            while len(past):
                edge[past] += 1
                past = past[draw[past] >= self.shares[edge[past]]]
            drawn.append((at, self.pieces[edge]))
            taken[at] += 1
            group = self.before[edge]
            more = group >= 0
            at, group, stream = at[more], group[more], stream[more]
        ends = np.cumsum(taken)
        out = np.zeros(taken.sum(), np.int32)
        for back, (at, piece) in enumerate(drawn, 1):
            out[ends[at] - back] = piece
        return self._spelled(out, np.bincount(text, taken, len(texts)).astype(np.int64))

    def _spelled(self, pieces: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that the vocabulary lacks by the pieces of their bytes."""
        lacking = np.flatnonzero(pieces < 0)
        if not len(lacking):
            return pieces, counts
        spelled = [self.lattice.byte_ids[list(chr(-c).encode())] for c in pieces[lacking]]
        extra = np.array([len(ids) - 1 for ids in spelled])
        width = np.ones(len(pieces), np.int64)
        width[lacking] += extra
        text = np.repeat(np.arange(len(counts)), counts)
        out = np.repeat(pieces, width)
        at = (np.cumsum(width) - width)[lacking]
        for low, ids in zip(at, spelled, strict=True):
            out[low:low + len(ids)] = ids
        return out, counts + np.bincount(text[lacking], extra, len(counts)).astype(np.int64)


def decode(lattice: Lattice, pieces: list[int]) -> str:
    """The text that was cut into ``pieces``, character for character."""
    return b"".join(map(lattice.bytes.__getitem__, pieces)).decode()[1:]


def encode_documents(docs: DataFrame, vocabulary: bytes | None = None, key: str = "doc_id",
                     seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``lossless`` (whether decoding gives the text back).

    As in the vocabulary's own encoder a text starts with one more space, which decoding takes
    away. An empty text has no pieces; a null text has null results. Rows with the same key and
    text get the same pieces; a null key is a key like any other. Columns named like the results
    are replaced; all other columns and rows stay.
    """
    vocabulary = vocabulary or read_model()

    def start():
        lattice = lattice_of(vocabulary)
        sampler = Sampler(lattice, piece_weights(lattice, sharpness))

        def encode(column: pa.Array, keys: pa.Array) -> list[pa.Array]:
            texts = column.to_pylist()
            seeds = np.array([xxhash.xxh64_intdigest(str(k), seed) for k in keys.to_pylist()],
                             np.uint64)
            ids, counts = sampler.sample([" " + text if text else "" for text in texts], seeds)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            null = np.array([text is None for text in texts])
            flat = ids.tolist()
            same = [None if text is None else
                    text == (decode(lattice, flat[low:high]) if high > low else "")
                    for text, low, high in zip(texts, offsets[:-1], offsets[1:], strict=True)]
            arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids),
                                              mask=pa.array(null))
            return [arrays, pa.array(counts.astype(np.int32), mask=null), pa.array(same, pa.bool_())]

        return encode

    return add_columns(docs, ["text", key],
                       "piece_ids array<int>, n_pieces int, lossless boolean", start)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as sampled vocabulary pieces."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    return encode_documents(docs.select("doc_id", "text")).drop("text")
