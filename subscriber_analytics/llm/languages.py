"""Language identification by piece probabilities, summed over all segmentations of a text.

Each language has a probability for every piece of a fixed public vocabulary. The probability of
a text in a language is the sum over all ways to cut it into pieces, which a forward pass over
the piece lattice gives; the language under which the text is likeliest wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.batches import add_columns
from subscriber_analytics.llm.lattice import by_length, distinct_words, lattice_of, read_model
from subscriber_analytics.session import join_path

UNDETERMINED = "und"
# Letters by Unicode category: neither digits nor numerals such as a half or a Roman twelve.
LETTER = regex.compile(r"\p{L}")
# Distinct words whose scores a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the probability of each vocabulary piece (row) in each."""

    vocabulary: bytes
    languages: list[str]
    probabilities: np.ndarray


def learn_languages(docs: DataFrame, vocabulary: bytes | None = None,
                    rows_per_language: int = 2_000) -> LanguageModel:
    """Count pieces per language in labelled texts, with half a count added to each piece.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. About ``rows_per_language`` texts of each
    language are read, chosen by a hash of the id; these are cut whole, as the vocabulary's own
    encoder cuts them. Rows without text or language teach nothing; with none left the model
    knows no language.
    """
    vocabulary = vocabulary or read_model()
    labelled = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rows = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not rows:
        return LanguageModel(vocabulary, [], np.ones((lattice_of(vocabulary).size, 0)))
    shares = F.create_map(*[F.lit(x) for lang, n in rows.items()
                            for x in (lang, rows_per_language / n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003

    def count(batches):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        for batch in batches:
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                ids = np.array([i for row in pieces.encode(texts.tolist()) for i in row], np.int64)
                found, n = np.unique(ids, return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(found), pa.string()), "piece": found, "n": n})

    counted = (labelled.where(drawn < shares[F.col("lang")]).select("lang", "text")
               .mapInArrow(count, "lang string, piece long, n long")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
    languages = sorted({row["lang"] for row in counted})
    counts = np.full((lattice_of(vocabulary).size, len(languages)), 0.5)
    for row in counted:
        counts[row["piece"], languages.index(row["lang"])] += row["n"]
    return LanguageModel(vocabulary, languages, counts / counts.sum(axis=0))


class _Scorer:
    """Log likelihoods of texts, remembering the words it has met."""

    def __init__(self, model: LanguageModel):
        self.lattice, self.model = lattice_of(model.vocabulary), model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def texts(self, texts: list[str]) -> np.ndarray:
        words, order, counts = distinct_words(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        for new in by_length([word for word in words if word not in self.known]):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)),
                                  strict=True))
            edges = self.lattice.edges(new)
            # A character outside the vocabulary counts as the unknown piece, number 0.
            weights = self.model.probabilities[np.maximum(edges[2], 0)]
            total, factor = self.lattice.forward(edges, weights)
            scores = np.log(total[edges[4]]) if factor is None else factor[edges[4]]
            self.scores = np.concatenate([self.scores, scores])
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        out = np.zeros((len(texts), len(self.model.languages)))
        filled = counts > 0
        if filled.any():
            starts = (np.cumsum(counts) - counts)[filled]
            out[filled] = np.add.reduceat(self.scores[rows[order]], starts)
        return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those learned.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` and score 0, as
    does every text under a model that knows no language. Columns named like the results are
    replaced; all other columns and rows stay.
    """
    def start():
        scorer = _Scorer(model)

        def predict(column: pa.Array) -> list[pa.Array]:
            texts = [text or "" for text in column.to_pylist()]
            lettered = np.array([bool(LETTER.search(text)) for text in texts])
            if not model.languages or not lettered.any():
                return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
            likelihood = scorer.texts(texts)
            best = likelihood.argmax(axis=1)
            share = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
            names = [model.languages[i] if known else UNDETERMINED
                     for i, known in zip(best, lettered, strict=True)]
            return [pa.array(names), pa.array(np.where(lettered, share, 0.0))]

        return predict

    return add_columns(docs, ["text"], "lang_pred string, score double", start)


def held_out() -> Column:
    """One document in five, set aside by its id to measure what was learned from the rest."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet")).select(
        "doc_id", "text", "lang", held_out().alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
