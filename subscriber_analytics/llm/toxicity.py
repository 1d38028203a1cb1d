"""Toxicity by compression distance: which dictionary makes a window of text shorter?

Two zstandard dictionaries are trained, one on ordinary text and one on the words that toxic texts
use far more often than ordinary ones. A window, one word with the spaces around it, counts as toxic if
the toxic dictionary saves enough bytes over the ordinary one. A text's share of toxic windows is
compared with a threshold calibrated on texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.batches import add_columns
from subscriber_analytics.llm.languages import held_out
from subscriber_analytics.session import join_path

# Short windows only compress behind some text that costs next to nothing itself.
LEAD = b" " * 32
SAVED_BYTES = 3
SEGMENT = 5
# How many times as frequent as in ordinary texts a telling run of characters is in toxic ones.
LEAST_RATIO = 5
ORDINARY_DICTIONARY_BYTES = 1 << 17
REMEMBERED_WORDS = 500_000
PARAMETERS = dict(window_log=17, hash_log=17, chain_log=17, search_log=5, min_match=3,
                  target_length=64, strategy=zstandard.STRATEGY_BTULTRA2,
                  write_content_size=0, write_dict_id=0)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the calibrated share of toxic windows."""

    toxic: bytes
    ordinary: bytes
    threshold: float


class _Windows(dict):
    """1 for each word that the toxic dictionary makes shorter, else 0; remembers its answers."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
        self._compressors = []
        for content, kind in ((model.toxic, zstandard.DICT_TYPE_RAWCONTENT),
                              (model.ordinary, zstandard.DICT_TYPE_AUTO)):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=kind)
            dictionary.precompute_compress(compression_params=parameters)
            self._compressors.append(zstandard.ZstdCompressor(
                compression_params=parameters, dict_data=dictionary))
        # What a word costs beyond its own bytes if the dictionary has nothing like it.
        self._plain = len(self._compressors[0].compress(LEAD + b"\x01\x02\x03\x04")) - 4

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        window = b" " + word + b" "
        toxic, ordinary = self._compressors
        size = len(toxic.compress(LEAD + window))
        answer = int(size + SAVED_BYTES <= len(window) + self._plain
                     and size + SAVED_BYTES <= len(ordinary.compress(LEAD + window)))
        self[word] = answer
        return answer

    def share(self, text: bytes) -> float:
        """Toxic windows over the square root of all, so that a few weigh less in a long text."""
        words = text.split()
        return sum(map(self.__getitem__, words)) / max(1, len(words)) ** 0.5


def _segments(words: set[str]) -> set[str]:
    return {f" {word} "[i:i + SEGMENT] for word in words for i in range(len(word) + 3 - SEGMENT)}


def _evidence(inside: np.ndarray, outside: np.ndarray, share: float) -> np.ndarray:
    """How surely runs of characters favour toxic texts: chance puts that many of the texts with a
    run among the toxic ones, a ``share`` of all, with a probability below exp(-evidence)."""
    found = inside / (inside + outside)
    rest = (1 - found) * np.log(np.maximum(1 - found, 1e-300) / (1 - share))
    return np.where(found > share, (inside + outside) * (found * np.log(found / share) + rest), 0)


def _toxic_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words of toxic texts with a run of characters that favours these clearly, and more than
    chance would let any run do; commonest last, where zstandard reaches them most cheaply."""
    toxic_words = [set(text.split()) for text in toxic]
    inside = Counter(s for words in toxic_words for s in _segments(words))
    outside = Counter(s for text in ordinary for s in _segments(set(text.split())))
    runs = [s for s, n in inside.items() if n > 1]
    if not runs or not ordinary:
        return []
    evidence = _evidence(np.array([inside[s] for s in runs]), np.array([outside[s] for s in runs]),
                         len(toxic) / (len(toxic) + len(ordinary)))
    telling = {s for s, x in zip(runs, evidence, strict=True) if x > np.log(len(runs)) and
               inside[s] / len(toxic) > LEAST_RATIO * outside[s] / len(ordinary)}
    found = Counter(word for words in toxic_words for word in words
                    if not telling.isdisjoint(_segments({word})))
    return sorted(found, key=lambda word: (found[word], word))


def _threshold(toxic: np.ndarray, ordinary: np.ndarray) -> float:
    """The cut between two measured shares that puts the fewest texts on the wrong side."""
    cuts = np.unique(np.concatenate([[0.0], toxic, ordinary]))
    if len(cuts) == 1:
        return 0.1
    missed = np.searchsorted(np.sort(toxic), cuts, "right")
    alarms = len(ordinary) - np.searchsorted(np.sort(ordinary), cuts, "right")
    best = int(np.argmin((missed + alarms)[:-1]))
    return float((cuts[best] + cuts[best + 1]) / 2)


def _ordinary_dictionary(texts: list[str], toxic: set[str]) -> bytes:
    """A dictionary trained on ordinary text, without the toxic words that it may use as well."""
    lines = [" ".join(word for word in line.split() if word not in toxic).encode()
             for text in texts for line in text.split("\n")]
    lines = [line for line in lines if len(line) > 20]
    try:
        return zstandard.train_dictionary(
            min(ORDINARY_DICTIONARY_BYTES, sum(map(len, lines)) // 10), lines).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too little text to choose from serves whole.
        return b"\n".join(lines)[-ORDINARY_DICTIONARY_BYTES:]


def fit_toxicity(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Make the dictionaries from the first two thirds of both lists of lower-case texts and set
    the threshold by the rest."""
    texts = {1: toxic, 0: ordinary}
    learn = {label: found[:-len(found) // 3] for label, found in texts.items()}
    words = _toxic_words(learn[1], learn[0])
    if not words:
        return ToxicityModel(b"", b"", 0.1)
    # zstandard finds nothing at the very start of a dictionary.
    content = LEAD + f"{'  '.join(words)} ".encode()
    plain = _ordinary_dictionary(learn[0], set(words))
    windows = _Windows(ToxicityModel(content, plain, 0.0))
    shares = {label: np.array([windows.share(text.encode()) for text in
                               found[-len(found) // 3:]]) for label, found in texts.items()}
    return ToxicityModel(content, plain, _threshold(shares[1], shares[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 3_000,
                   ordinary_rows: int = 6_000) -> ToxicityModel:
    """Train on about ``toxic_rows`` and ``ordinary_rows`` labelled texts, chosen by a hash.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null
    teaches nothing). Two thirds of these texts, copies counted once, make the dictionaries and
    the rest set the threshold. Without toxic texts the model calls nothing toxic.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic")
    counts = dict(known.groupBy("toxic").count().collect())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(drawn < F.when(F.col("toxic") == 1, toxic_rows / counts.get(1, 1))
                         .otherwise(ordinary_rows / counts.get(0, 1)))
    rows = (docs.select("doc_id", F.lower("text").alias("text"))
            .join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
            .select("text", "toxic").distinct().orderBy(F.xxhash64("text"), "toxic").collect())
    texts = {label: [row["text"] for row in rows if row["toxic"] == label] for label in (0, 1)}
    return fit_toxicity(texts[1], texts[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on, where the threshold lies).

    Only ``text`` is read, all of it. A null or empty text scores 0, as does every text under a
    model without toxic words. Columns named like the results are replaced.
    """
    def start():
        windows = _Windows(model) if model.toxic else None

        def score(column: pa.Array) -> list[pa.Array]:
            texts = pc.utf8_lower(column).cast(pa.binary()).to_pylist()
            share = np.array([windows.share(text) if windows is not None and text else 0.0
                              for text in texts])
            scores = share / (share + model.threshold)
            return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

        return score

    return add_columns(docs, ["text"], "score double, predicted int", start)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet")).select(
        "doc_id", held_out().alias("held_out"), "text")
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    model = learn_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, model).drop("text")
