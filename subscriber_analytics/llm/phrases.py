"""Phrases whose words occur together far more often than apart, found by Toivonen's mining.

A sample of the documents proposes phrases that may be frequent. One pass over all documents then
counts exactly these and their negative border: every other phrase that occurs and whose shorter
parts are all proposed. It counts hashes, since most of these phrases prove rare and their text is
never needed; phrases that share a hash count together, so no frequent phrase is missed. The last
pass counts the text of what may be frequent. A border phrase that proves frequent may have longer
frequent phrases whose hashes nobody counted, so this pass also counts every phrase left out whose
parts are all frequent or left out themselves. The sample thus decides how much is counted, never
the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpoint_dir, join_path

LONGEST = 4
NO_LANGUAGE = "und"
# Text counted at once in a task; longer texts are cut where a phrase can't continue.
SLICE_BYTES = 1_500_000
# Phrases that a task passes on at once.
ROWS = 50_000
# Sets of phrases have a fixed size. Two phrases that share a bit make more phrases be counted, no
# fewer.
SET_BITS = 25
# Of a phrase's hash, as many bits as tell most phrases apart; fewer are quicker to move.
HASH_BITS = 40
BASE = 0xD6E8FEB86659FD93
POWERS = np.array([pow(BASE, i, 1 << 64) for i in range(LONGEST)], np.uint64)
# Marks where phrases end; no word contains it.
END = b"."
ENDINGS = bytes.maketrans(b",;:!?\n\v\f\r", END * 9)


def word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    """Hashes of the words of a language."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)


class PhraseSet:
    """Phrases as two bits each, chosen by hash: it may seem to hold others, but has all that it was
    given.

    The hash of a phrase is the sum of its words' hashes, each times a power of ``BASE``. Its first
    ``HASH_BITS`` count; ``hashes`` has these.
    """

    def __init__(self, hashes: DataFrame):
        bit = F.explode(F.array(F.shiftright("hash", HASH_BITS - SET_BITS),
                                F.col("hash").bitwiseAND((1 << SET_BITS) - 1)))
        one = F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")
        found = (hashes.select(bit.alias("bit"))
                 .groupBy(F.shiftright("bit", 6).alias("place")).agg(F.bit_or(one).alias("bits"))
                 .toArrow())
        self.bits = np.zeros(1 << SET_BITS - 6, np.uint64)
        self.bits[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        first = hashes >> np.uint64(64 - SET_BITS)
        second = hashes >> np.uint64(64 - HASH_BITS) & np.uint64((1 << SET_BITS) - 1)
        return self._holds(first) & self._holds(second)

    def _holds(self, bit: np.ndarray) -> np.ndarray:
        return self.bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1


def _runs(text: bytes) -> Iterator[bytes]:
    """The lower-cased text with one mark for all ends of phrases, in parts of bounded size."""
    text, start = text.lower().translate(ENDINGS), 0
    while len(text) - start > SLICE_BYTES and (cut := text.find(END, start + SLICE_BYTES)) > 0:
        yield text[start:cut]
        start = cut
    yield text[start:]


def _coded(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words in texts that ``_runs`` prepared, and the place of each in them; -1 ends a phrase."""
    # Texts end like phrases do, so none continues into the next.
    words = (b" . ".join(texts).replace(END, b" . ") + b" .").split()
    coded = pa.array(words, pa.binary()).dictionary_encode()
    at = coded.indices.to_numpy().astype(np.int64)
    at[at == pc.index(coded.dictionary, END).as_py()] = -1
    return coded.dictionary, at


def hashes_in(texts: list[bytes], lang: str, longest: int = LONGEST,
              proposed: PhraseSet | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of phrases and their counts in texts that ``_runs`` prepared.

    Without ``proposed`` every phrase is counted, else those whose parts are all proposed.
    """
    vocabulary, at = _coded(texts)
    own = hashes = word_hashes(vocabulary.to_pylist(), lang)[at]
    counted = at >= 0
    found = [hashes[counted]]
    for length in range(2, longest + 1):
        # A phrase is its first words and its last words, one less each.
        fit = counted if proposed is None else counted & proposed.has(hashes)
        counted = fit[:-1] & fit[1:]
        hashes = hashes[:-1] + own[length - 1:] * POWERS[length - 1]
        found.append(hashes[counted])
    return np.unique(np.concatenate(found) >> np.uint64(64 - HASH_BITS), return_counts=True)


def phrases_in(texts: list[bytes], lang: str, frequent: PhraseSet,
               proposed: PhraseSet) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases and counts, for each length, in texts that ``_runs`` prepared.

    Counts phrases in ``frequent`` and those that ``hashes_in`` leaves out with ``proposed``, if
    the same holds for their parts. The empty phrase has the number of words.
    """
    vocabulary, at = _coded(texts)
    words = at[at >= 0]
    if not len(words):
        return
    yield pa.array([b""]), np.array([len(words)])
    counts = np.bincount(words, minlength=len(vocabulary))
    hashes = own_hashes = word_hashes(vocabulary.to_pylist(), lang)
    phrases, last = vocabulary, np.arange(len(vocabulary))
    left_out = np.zeros(len(vocabulary), bool)
    for length in range(1, LONGEST + 1):
        fit = (left_out | frequent.has(hashes)) & (counts > 0)
        new = np.flatnonzero(fit)
        yield phrases.take(pa.array(new)), counts[new]
        places = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0) & fit[at[:-1]] & fit[at[1:]])
        if length == LONGEST or not len(places):
            return
        pairs, which, counts = np.unique(at[places] * len(phrases) + at[places + 1],
                                         return_inverse=True, return_counts=True)
        head, tail = np.divmod(pairs, len(phrases))
        at = np.full(len(at), -1)
        at[places] = which
        known = proposed.has(hashes) & ~left_out
        last, left_out = last[tail], ~(known[head] & known[tail])
        hashes = hashes[head] + own_hashes[last] * POWERS[length]
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(head)),
                                              vocabulary.take(pa.array(last)), b" ")


def _in_slices(docs: DataFrame, rows: Callable[[str, list[bytes]], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """What ``rows`` makes of a language's texts, a slice of bounded size at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                for run in _runs(text.cast(pa.binary()).as_py()):
                    waiting.setdefault(lang, []).append(run)
                    size += len(run)
                    if size > SLICE_BYTES:
                        for each in waiting.items():
                            yield from rows(*each)
                        waiting, size = {}, 0
        for each in waiting.items():
            yield from rows(*each)

    return docs.select("lang", "text").where("text <> ''").mapInArrow(count, schema)


def frequent_hashes(docs: DataFrame, least: float, longest: int = LONGEST,
                    proposed: PhraseSet | None = None) -> PhraseSet:
    """The phrases that ``hashes_in`` counts and whose hash occurs ``least`` times or more."""
    def rows(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        hashes, counts = hashes_in(texts, lang, longest, proposed)
        for low in range(0, len(hashes), ROWS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[low:low + ROWS].view(np.int64)),
                 pa.array(counts[low:low + ROWS])], ["hash", "f"])

    return PhraseSet(_in_slices(docs, rows, "hash long, f long")
                     .groupBy("hash").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def count_phrases(docs: DataFrame, frequent: PhraseSet, proposed: PhraseSet) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``f``, its exact number of occurrences in ``docs``.

    The row with 0 words holds the number of all words of the language. The phrases are those that
    ``phrases_in`` chooses.
    """
    def rows(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        for phrases, counts in phrases_in(texts, lang, frequent, proposed):
            for low in range(0, len(phrases), ROWS):
                own = phrases[low:low + ROWS].cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(own)), own, pa.array(counts[low:low + ROWS])],
                    ["lang", "phrase", "f"])

    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return (_in_slices(docs, rows, "lang string, phrase string, f long")
            .groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
            .select("lang", words.alias("words"), "phrase", "f"))


def frequent_phrases(docs: DataFrame, least: int = 30, sample: float = 1 / 8) -> DataFrame:
    """All phrases of up to four words that occur ``least`` times or more in their language.

    Columns as ``count_phrases`` returns them. ``sample`` is the share of documents, chosen by
    hash, that makes the proposals: phrases with half the occurrences to be expected there, at
    least two.
    """
    checkpoint_dir(docs.sparkSession)
    drawn = F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_003)) < sample * 1_000_003
    proposed = frequent_hashes(docs.where(drawn), max(2, least * sample / 2), LONGEST - 1)
    frequent = frequent_hashes(docs, least, proposed=proposed)
    return (count_phrases(docs, frequent, proposed)
            .where((F.col("f") >= least) | (F.col("words") == 0)).checkpoint())


def _part(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2_000,
                 sample: float = 1 / 8) -> DataFrame:
    """Each language's ``top`` phrases of two to four words by how much they belong together.

    ``docs`` has ``text`` and ``lang``; a null text counts as empty and a null language is
    ``und``. A-Z counts as a-z. Phrases end at punctuation and line breaks. A phrase that occurs
    ``a`` times is cut where its parts, ``l`` and ``r`` times in all, hold together least:
    ``score = floor(2000000 * a / (l + r))``. A phrase inside a longer frequent one with at least
    80% of its occurrences is left out. Returns ``lang, rank, phrase, a, l, r, n, score``, ``n``
    being the number of words of the language; equal scores go by ``a``, then by phrase.
    Without frequent phrases the result is empty.
    """
    docs = docs.select(*[c for c in docs.columns if c == "doc_id"],
                       F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    found = frequent_phrases(docs, least, sample)
    phrases = found.where("words > 1").withColumnRenamed("f", "a")
    sides = F.explode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(0).alias("side"), _part(1, k).alias("part")),
        F.struct(k.alias("k"), F.lit(1).alias("side"),
                 _part(k + 1, F.col("words") - k).alias("part")))))
    parts = (phrases.select("lang", "phrase", "words", "a", sides.alias("cut"))
             .select("lang", "phrase", "words", "a", F.inline("cut"))
             .join(found.select("lang", F.col("phrase").alias("part"), "f"), ["lang", "part"]))
    cuts = parts.groupBy("lang", "phrase", "words", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"),
        F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"))
    # Decimals, since the products may pass 64 bits.
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length:
                      F.transform(F.sequence(F.lit(1), F.col("words") - length + 1),
                                  lambda start: _part(start, length))))
    covered = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    apart = F.expr("_longer IS NULL OR 100 * CAST(_longer AS DECIMAL(20, 0)) "
                   "< 80 * CAST(a AS DECIMAL(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (scored.join(covered, ["lang", "phrase"], "left").where(apart)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top))
    totals = found.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(join_path(sf_dir, "documents.parquet")))
