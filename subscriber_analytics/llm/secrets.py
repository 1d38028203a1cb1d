"""Secret scans with a ledger of the contents already scanned.

Each version of a file or document is addressed by the hash of its content, a blob. A blob is
scanned once per version of the rules, however many paths and versions hold it, and the findings
are joined back to all of them.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.llm.batches import add_columns
from subscriber_analytics.session import checkpoint_dir, join_path

# Raise the version with every change of the rules: stored blobs are then scanned anew.
RULES_VERSION = 2
# Kind, pattern, the group that must have a least length, and that length.
RULES = (
    ("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               rb"([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", rb"AKIA[A-Z0-9]+", 0, 16),
    ("hex", rb"[0-9a-f]{32,}", 0, 32),
    ("private_key", rb"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----[^-]*+(?:-(?!----)[^-]*+)*+"
                    rb"-----END (?:[A-Z0-9]+ ){0,3}PRIVATE KEY-----", 0, 0),
    ("web_token", rb"(?<![\w-])eyJ[\w-]+\.eyJ[\w-]+\.([\w-]+)", 1, 16),
    ("url_login", rb"(?<=://)[^\s/:@]{1,200}:([^\s/@]{1,200})(?=@)", 1, 1),
    ("random", rb"(?<![\w+-])[\w+-]{32,}", 0, 32),
)
KINDS = tuple(kind for kind, *_ in RULES)
# Kinds that are reported by number and digest.
COUNTED = KINDS[:3]
SPANS = "array<struct<kind: string, first: int, last: int>>"
# A text without any of a kind's hints, in lower case, has none of it; looking for them is fast.
HINTS = {"assign": (b"passw", b"secret", b"token", b"apikey", b"api_key"),
         "private_key": (b"private key-----",), "web_token": (b"eyj",), "url_login": (b"://",)}
# Random strings of letters and digits have more bits a character than words joined by hyphens.
RANDOM_BITS = 4.4


def looks_random(token: bytes | bytearray) -> bool:
    """Whether a string has digits, small and capital letters, and evenly spread characters."""
    if token.isalpha() or token.upper() == token or token.lower() == token \
            or not any(48 <= c <= 57 for c in token):
        return False
    counts = Counter(token).values()
    return -sum(n / len(token) * math.log2(n / len(token)) for n in counts) >= RANDOM_BITS


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in code points, by start, then by order of the rules.

    Strings that only look random count outside all other findings.
    """
    found = []
    lowered, rest = text.lower(), bytearray(text)
    for rank, (kind, pattern, group, least) in enumerate(RULES):
        if kind in HINTS and not any(hint in lowered for hint in HINTS[kind]):
            continue
        if kind == "random":
            for start, end, _ in found:
                rest[start:end] = b" " * (end - start)
        for match in re.finditer(pattern, rest if kind == "random" else text):
            if len(match[group]) >= least and (kind != "random" or looks_random(match[0])):
                found.append((*match.span(), rank))
    spans, chars, at = [], 0, 0
    for start, end, rank in sorted(found, key=lambda span: (span[0], span[2])):
        chars, at = chars + len(text[at:start].decode()), start
        spans.append((KINDS[rank], chars, chars + len(text[start:end].decode())))
    return spans


def _blob(text: str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, first: bool = False) -> DataFrame:
    """Scan the contents that the ledger lacks under the current rules and append the findings.

    ``versions`` has one row per stored version with its whole ``text``; null counts as empty.
    ``ledger`` is a Parquet folder on shared storage, new if ``first``. Returns ``blob`` and
    ``secrets`` for every content ever scanned under the current rules.
    """
    spark = versions.sparkSession
    schema = f"blob binary, secrets {SPANS}, rules int"
    contents = versions.select(_blob().alias("blob"), "text")
    if not first:
        seen = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == RULES_VERSION)
        contents = contents.join(seen.select("blob"), "blob", "left_anti")

    def start():
        def scan(column: pa.Array) -> list[pa.Array]:
            found = [[dict(zip(("kind", "first", "last"), span, strict=True))
                      for span in find_secrets(text or b"")]
                     for text in column.cast(pa.binary()).to_pylist()]
            return [pa.array(found, pa.list_(pa.struct(
                [("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32())])))]

        return scan

    unseen = contents.groupBy("blob").agg(F.any_value("text").alias("text"))
    scanned = add_columns(unseen, ["text"], f"secrets {SPANS}", start).drop("text")
    scanned.withColumn("rules", F.lit(RULES_VERSION)).write.mode("append").parquet(ledger)
    return (spark.read.schema(schema).parquet(ledger)
            .where(F.col("rules") == RULES_VERSION).select("blob", "secrets"))


def with_secrets(versions: DataFrame, findings: DataFrame) -> DataFrame:
    """Add ``secrets`` to every version: the findings of its content, an empty list if none.

    Only contents with secrets are joined, each once, even if scans that ran at the same time wrote
    it twice. A column of that name is replaced.
    """
    hits = (findings.where(F.size("secrets") > 0).dropDuplicates(["blob"])
            .withColumnRenamed("blob", "_blob"))
    return (versions.drop("secrets").withColumn("_blob", _blob()).join(hits, "_blob", "left")
            .drop("_blob")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(SPANS))))


def new_ledger(spark: SparkSession) -> str:
    """The path of a new ledger, for scans that keep none between runs."""
    return join_path(checkpoint_dir(spark), f"secret-ledger-{uuid.uuid4().hex}")


def redact(docs: DataFrame) -> DataFrame:
    """Put ``[KIND]`` in place of each secret in ``text``, by the spans in ``secrets``.

    Where spans overlap, the earliest is named and the text up to their common end goes. Texts
    without secrets, null ones included, stay as they are.
    """
    def start():
        def clean(column: pa.Array, secrets: pa.Array) -> list[pa.Array]:
            texts = column.to_pylist()
            for row in pc.indices_nonzero(pa.compute.list_value_length(secrets)).to_pylist():
                parts, at = [], 0
                for span in secrets[row].as_py():
                    if span["first"] >= at:
                        parts += texts[row][at:span["first"]], f"[{span['kind'].upper()}]"
                    at = max(at, span["last"])
                texts[row] = "".join([*parts, texts[row][at:]])
            return [pa.array(texts, pa.string())]

        return clean

    columns = [c for c in docs.columns if c != "secrets"]
    return (add_columns(docs, ["text", "secrets"], "_clean string", start)
            .withColumn("text", F.col("_clean")).select(columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["first"], s["last"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document: how many of the counted kinds, their digest, and all spans
    in order."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet")).select("doc_id", "text")
    found = with_secrets(docs, update_ledger(docs, new_ledger(spark), first=True))
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS LONG)")
              .alias(f"n_{kind}") for kind in COUNTED]
    counted = F.filter("secrets", lambda s: s["kind"].isin(*COUNTED))
    return found.select("doc_id", *counts, F.sha2(_listed(counted), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
