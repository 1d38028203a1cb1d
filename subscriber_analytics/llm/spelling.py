"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Every word has two pivots, rare pairs of letters that don't overlap. One edit spoils at most one of
them, so of two near words one has a pivot among the rarest letter pairs of the other (those up to
its third rarest). Such a pair also keeps its place: the letters before or after it are the same in
both words, and of the letters on its other side, where the edit is, the first or the last half.
Words that share a pivot with these surroundings are candidates, which are then verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.session import checkpoint_dir

# Letters that words are made of; their pairs are few, so each task can know how common each is.
LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rarest pairs of a word that are searched: among any three, two don't overlap.
SEARCHED = 3


def letter_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word``, one row for each unbroken run of at least ``shortest`` Latin
    letters in ``text``, A-Z as a-z. A null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower()))


def word_counts(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of ``shortest`` letters found ``least``
    times."""
    return (words.where(F.char_length("word") >= shortest).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= least))


def rare_pairs(word: str, counts: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Where a word's searched letter pairs start, and which two of them are its pivots: those with
    the least summed count that don't overlap.

    Equally common pairs are searched together, so that a repeated one is never missed.
    """
    ranks = [(counts[word[i:i + 2]], word[i:i + 2]) for i in range(len(word) - 1)]
    searched = [i for i, rank in enumerate(ranks) if rank <= sorted(ranks)[SEARCHED - 1]]
    cost = [math.inf] * len(ranks)
    for i in searched:
        cost[i] = ranks[i][0]
    # The cheapest place up to each letter, from which the best partner of a later one follows.
    rarest = list(accumulate(range(len(ranks)), lambda a, b: a if cost[a] <= cost[b] else b))
    return searched, min(((rarest[i - 2], i) for i in range(2, len(ranks))),
                         key=lambda pair: cost[pair[0]] + cost[pair[1]])


def surroundings(word: str, at: int) -> set[str]:
    """What a near word shares with this one if the letter pair at ``at`` is in both: all letters
    on one side, and the first or last half of those on the other.

    Halves are measured by the shorter of the two words, which may be this one or one letter less.
    """
    found = set()
    for side, same, edited in (("<", word[:at + 2], word[at + 2:]), (">", word[at:], word[:at])):
        for least in {len(edited), max(0, len(edited) - 1)}:
            half = least // 2
            found |= {f"{side}{same} {edited[:half]}",
                      f"{side}{same}  {edited[len(edited) - least + half:]}"}
    return found


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``: each word with every other that differs by exactly one
    inserted, deleted or replaced letter, and how common that is.

    ``counted`` has distinct Latin words of four letters or more in ``word``, and ``n``.
    """
    pair = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1),
                                 lambda i: F.substring(F.col("word"), i, F.lit(2))))
    counts = {row["pair"]: row["count"]
              for row in counted.select(pair.alias("pair")).groupBy("pair").count().collect()}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, pivotal = [], [], []
            for row, word in enumerate(batch["word"].to_pylist()):
                searched, pivots = rare_pairs(word, counts)
                own = {key for at in pivots for key in surroundings(word, at)}
                every = own.union(*(surroundings(word, at) for at in searched if at not in pivots))
                rows += [row] * len(every)
                keys += every
                pivotal += [key in own for key in every]
            taken = batch.select(["word", "n"]).take(pa.array(rows, pa.int64()))
            hashed = np.array([xxhash.xxh64_intdigest(key) for key in keys], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashed.view(np.int64)), *taken.columns, pa.array(pivotal, pa.bool_())],
                ["key", "word", "n", "pivotal"])

    indexed = counted.mapInArrow(index, "key long, word string, n long, pivotal boolean")
    a, b = indexed.where("pivotal").alias("a"), indexed.alias("b")
    found = a.join(b, F.expr(
        "a.key = b.key AND a.word <> b.word AND levenshtein(a.word, b.word, 1) = 1"))
    both = F.array(F.struct("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct("b.word", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return found.select(F.inline(both)).distinct()


def spelling_variants(counted: DataFrame, times: int = 10) -> DataFrame:
    """Each word of ``counted`` with the form it varies: ``word, form, root, n, n_near, form_n``.

    The form is the commonest near word, the first in order of code points on ties, if it is at
    least ``times`` as common; else it is null. ``root`` follows forms to the last one and is the
    word itself without a form; ``n_near`` counts near words. ``counted`` is as ``near_words``
    takes it, for instance from ``word_counts``; without rows the result is empty.
    """
    checkpoint_dir(counted.sparkSession)
    counted = counted.select("word", "n").checkpoint()
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    common = F.col("best.near").isNotNull() & (-F.col("best.rarity") >= times * F.col("n"))
    found = counted.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.rarity")).alias("form_n")).checkpoint()

    # Every turn doubles the steps followed; each step is to a word ten times as common.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        followed = roots.join(further, "root", "left").checkpoint()
        roots = followed.select("word", F.coalesce("_next", "root").alias("root"))
        if followed.where("_next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
