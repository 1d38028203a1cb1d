"""Quality rules kept as a ledger of failure bits, so that policies can change without rescans.

Every rule is evaluated once per text. The ledger keeps the measurements and one bit per failed
rule; a policy is a set of bits, and dropping documents or comparing policies takes bitwise
operations on the ledger alone.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.batches import add_columns
from subscriber_analytics.session import join_path

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_marks", "n_bullet_lines", "n_cut_lines")
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# Digits and punctuation: printable ASCII but letters.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalpha())
BULLETS = tuple(mark.encode() for mark in ("-", "*", "•"))
ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))

# Each rule fails where its condition holds; its bit is its place in this list, so new rules go
# to the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "10 * n_marks > 4 * word_chars",
    "bullet_lines": "n_lines > 2 AND 10 * n_bullet_lines > 9 * n_lines",
    "cut_lines": "n_lines > 2 AND 10 * n_cut_lines > 3 * n_lines",
}

# Policies by version: the rules whose failure drops a document.
POLICIES = {
    1: ("too_short", "repeated_phrases"),
    2: ("too_short", "repeated_phrases", "symbols", "repeated_lines", "long_words"),
    3: ("too_short", "repeated_phrases", "symbols", "repeated_lines", "long_words", "few_letters",
        "bullet_lines", "cut_lines"),
}
CURRENT_POLICY = 3


def bits(rules: tuple[str, ...]) -> int:
    """The bitmask of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found at least twice, its first place included."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times = Counter(runs)
    places = [i for i, run in enumerate(runs) if times[run] > 1]
    return 3 + sum(min(3, after - before) for before, after in pairwise(places))


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - len(text.translate(None, SPACES)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words),
            len(text) - len(text.translate(None, MARKS)),
            sum(line.lstrip().startswith(BULLETS) for line in lines),
            sum(line.rstrip().endswith(ELLIPSES) for line in lines))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements of ``text`` and ``failures``, a bit for each failed rule.

    Words are runs of characters other than space, tab and line breaks. A null text is measured as
    an empty one. Columns named like the results are replaced; all other columns and rows stay.
    """
    def start():
        def measure(column: pa.Array) -> list[pa.Array]:
            texts = column.cast(pa.binary()).to_pylist()
            found = np.array([_measure(text or b"") for text in texts], np.int64).T
            found[1] = pc.fill_null(pc.utf8_length(column), 0).to_numpy() - found[1]
            return [pa.array(values) for values in found]

        return measure

    measured = add_columns(docs, ["text"], ", ".join(f"{name} long" for name in MEASURES), start)
    failed = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0))
              for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(failed[1:], failed[0]).cast("long"))


def passes(policy: int = CURRENT_POLICY) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(bits(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy, the documents that fail it and those that only it drops.

    The second figure is what the policy would keep more without the rule. An empty ledger gives
    zeros.
    """
    mask = bits(POLICIES[policy])
    failed = F.col("failures").bitwiseAND(mask)
    counts = []
    for rule in POLICIES[policy]:
        bit = bits((rule,))
        counts.append(F.struct(F.lit(rule).alias("rule"),
                               F.count_if(failed.bitwiseAND(bit) != 0).alias("failed"),
                               F.count_if(failed == bit).alias("failed_alone")))
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the first and current policy."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet")).select("doc_id", "text")
    later = ["n_lines", "n_marks", "n_bullet_lines", "n_cut_lines"]
    counts = [name for name in MEASURES if name not in later]
    return quality_ledger(docs).select("doc_id", *counts, (~passes(1)).alias("base_failed"),
                                       passes().alias("kept"), *later, "failures")
