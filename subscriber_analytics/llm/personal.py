"""Personal data in texts: exact patterns, and a span classifier learned without labelled texts.

Email and network addresses, card and phone numbers follow from patterns alone. Names, and numbers
written in other ways, are only candidates. Labelers vote on these: a pattern on the span itself, a
gazetteer, and the words before it. Expectation-maximisation estimates from their agreement how
reliable each labeler is and how likely each candidate is personal; these likelihoods train the
classifier, which also knows the shape of spans and the words around them.

Everything runs as Spark SQL expressions; only counts of votes and features reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_analytics.session import join_path


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_parts(value: Column) -> Column:
    """Whether all parts between dots are at most 255."""
    return F.forall(F.split(value, "[.]"), lambda part: part.rlike(
        "^0*([0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


# Kind, pattern, a character without which a text has no match, and what a match must fulfil. No
# pattern tries a run of characters again from its middle, so that the time grows with the length of
# the text alone.
PATTERNS: dict[str, tuple[str, str, Callable[[Column], Column] | None]] = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++", "@", None),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _small_parts),
    "card": (r"[0-9](?:[\x20-]?[0-9]){15,}+", "", lambda value:
             (F.char_length(_digits(value)) <= 19) & F.call_function("luhn_check", _digits(value))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda value:
              F.char_length(_digits(value)).between(8, 15)),
}
# Numbers of 7 to 15 digits and capitalised words, apart from the matches of the patterns above.
CANDIDATES = {
    "number": r"(?=[(0-9])(?<![0-9A-Za-z.,@-])(?<![0-9][\x20-])(?<!\+[0-9\x20().-]{0,20})"
              r"(?![0-9]{1,9}(?:\.[0-9]{1,9}){3})\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}+"
              r"(?![0-9A-Za-z@])(?![\x20-][0-9])",
    "name": r"(?<![\p{L}0-9])\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,2}+(?![\p{L}0-9])",
}
GIVEN_NAMES = (
    "Ana|Andrea|Anna|Anne|Antonio|Carlos|Carmen|Charles|Christine|Daniel|David|Elena|Elizabeth|"
    "Emma|Francisco|Hans|Isabelle|James|Jean|Jennifer|John|José|Juan|Julia|Karen|Klaus|Laura|Linda|"
    "Lucía|Luis|Manuel|Maria|María|Marie|Martin|Mary|Michael|Michel|Monika|Nicolas|Patricia|Paul|"
    "Peter|Petra|Philippe|Pierre|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|"
    "Wolfgang")
PLACES_AND_DATES = (
    "America|April|August|December|England|February|Friday|Germany|January|July|June|March|Monday|"
    "New|North|November|October|Saturday|September|South|Spain|Sunday|Thursday|Tuesday|United|"
    "University|Wednesday|West")
# By kind, three labelers: what a pattern is searched in, one that votes for personal data and one
# that votes against. A labeler abstains where neither is found.
LABELERS = {
    "number": (
        ("value", r"^(\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}"
                  r"|0[0-9]([\x20.-][0-9]{2}){4})$", r"^[0-9]+$|^[12][0-9]{3}-[01][0-9]-[0-3][0-9]"),
        ("before", r"(?i)\b(phone|mobile|fax|telefon|téléphone|teléfono|social security)\b",
         r"(?i)\b(invoice|order|isbn|version|total|page|item|serial)\b"),
        ("before", r"(?i)\b(call|contact|me at|my number|reach|tel|ssn)\b[\x20.:]*(is|me|us|at)?"
                   r"[\x20:]*$", r"(?i)(\b(no|nr|id|ref)[.:]?|[#$€£=/])\x20*$"),
    ),
    "name": (
        ("value", r"^\p{L}+\x20\p{L}+$", r"^(The|This|That|In|On|And|But|For)\b"),
        ("value", rf"^({GIVEN_NAMES})\b", rf"\b({PLACES_AND_DATES})\b"),
        ("before", r"\b(Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Señor|Señora|[Nn]ame is|I am|Dear|"
                   r"[Ss]incerely)\b[.,:]?\x20*$", r"(\b(the|in|of|at|to)\x20|[.!?]\x20?|\n)$"),
    ),
}
VOTES = 3 ** 3
# Features are known by hash.
FEATURES = 4_096
# How many observations a reliability of 0.8, or a feature that tells nothing, counts for at first.
DOUBT = 10
# Running sums are made for so many matches at a time.
BLOCK = 1_000
SPANS = "array<struct<kind: string, first: int, last: int>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, evaluating ``value`` once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it."""
    def sums(values: Column, start: Column) -> Column:
        first = F.struct(start.cast("int").alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, first, lambda done, x: F.struct(
            (done["sum"] + x).alias("sum"),
            F.array_append(done["all"], done["sum"] + x).alias("all")))["all"]

    def of_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
        return F.flatten(F.zip_with(blocks, sums(totals, F.lit(0)), lambda block, end: sums(
            block, end - F.aggregate(block, F.lit(0), lambda x, y: x + y))))

    return _let(numbers, lambda n: _let(F.transform(
        F.sequence(F.lit(1), F.size(n), F.lit(BLOCK)), lambda at: F.slice(n, at, BLOCK)), of_blocks))


def matches(text: Column, pattern: str) -> Column:
    """All matches: ``value``, ``first`` and ``last`` (its end) in code points, and up to 40
    characters ``before`` and ``after`` it."""
    def placed(hits: Column, gaps: Column) -> Column:
        steps = F.transform(hits, lambda hit, i: F.char_length(F.get(gaps, i)) + F.char_length(hit))
        return F.zip_with(F.transform(hits, lambda hit, i: F.struct(
            hit.alias("value"), F.right(F.get(gaps, i), F.lit(40)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(40)).alias("after"))), _running_sums(steps),
            lambda hit, end: F.struct(
                hit["value"].alias("value"), (end - F.char_length(hit["value"])).alias("first"),
                end.alias("last"), hit["before"].alias("before"), hit["after"].alias("after")))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, _let(F.split(text, pattern, -1), lambda gaps: placed(hits, gaps))))


def exact_spans(text: Column, kind: str) -> Column:
    """Kind, start and end of every match of a kind of ``PATTERNS`` that fulfils its condition."""
    pattern, mark, fulfils = PATTERNS[kind]
    hits = F.when(F.contains(text, F.lit(mark)), matches(text, pattern))
    return _spans(hits if fulfils is None else F.filter(hits, lambda m: fulfils(m["value"])), kind)


def _spans(found: Column, kind: str) -> Column:
    spans = F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), m["first"].alias("first"), m["last"].alias("last")))
    return F.coalesce(spans, F.array()).cast(SPANS)


def candidates(text: Column, kind: str) -> Column:
    """Candidates of a kind: ``first``, ``last``, the labelers' ``votes`` as one number, and the
    hashes of their ``features``."""
    def judged(m: Column) -> Column:
        votes = [F.when(m[place].rlike(good), 1).when(m[place].rlike(bad), 2).otherwise(0)
                 for place, good, bad in LABELERS[kind]]
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(
            m["value"], r"\p{Lu}", "A"), r"\p{Ll}+", "a"), "[0-9]", "9")
        seen = [*votes, shape, F.lower(F.regexp_extract(m["before"], r"(\p{L}*)[^\p{L}]*$", 1)),
                F.lower(F.regexp_extract(m["after"], r"^[^\p{L}]*(\p{L}*)", 1))]
        hashes = [F.pmod(F.xxhash64(F.lit(kind), F.lit(i), value), F.lit(FEATURES)).cast("int")
                  for i, value in enumerate(seen)]
        return F.struct(m["first"].alias("first"), m["last"].alias("last"),
                        sum(vote * 3 ** i for i, vote in enumerate(votes)).alias("votes"),
                        F.array(*hashes).alias("features"))

    return F.transform(matches(text, CANDIDATES[kind]), judged)


def agreed(counts: dict[int, int], turns: int = 50) -> list[float]:
    """How likely a candidate with each combination of votes is personal data.

    ``counts`` tells how many candidates have it. Expectation-maximisation alternates between these
    likelihoods and the labelers' reliabilities, the share of their votes that are right. A
    candidate without votes counts as ordinary.
    """
    reliable, share = [0.8] * 3, 0.5
    votes = [[code // 3 ** i % 3 for i in range(3)] for code in range(VOTES)]
    for _ in range(turns):
        likely = [0.0] * VOTES
        for code in range(1, VOTES):
            odds = math.log(share / (1 - share)) + sum(
                (0, 1, -1)[vote] * math.log(r / (1 - r))
                for vote, r in zip(votes[code], reliable, strict=True))
            likely[code] = 1 / (1 + math.exp(-odds))
        voted = {code: n for code, n in counts.items() if code}
        share = (sum(n * likely[code] for code, n in voted.items()) + DOUBT / 2) / (
            sum(voted.values()) + DOUBT)
        for i in range(3):
            right = sum(n * (likely[code] if votes[code][i] == 1 else 1 - likely[code])
                        for code, n in voted.items() if votes[code][i])
            cast = sum(n for code, n in voted.items() if votes[code][i])
            reliable[i] = min(0.99, max(0.5, (right + 0.8 * DOUBT) / (cast + DOUBT)))
    return likely


@dataclass(frozen=True)
class SpanClassifier:
    """By kind of candidate: the log odds of personal data, and what each feature adds to them."""

    odds: dict[str, float]
    weights: dict[str, list[float]]

    def accepts(self, kind: str, features: Column) -> Column:
        # One literal text, since thousands of literal numbers are slow to plan.
        weights = F.split(F.lit(",".join(f"{w:.4f}" for w in self.weights[kind])), ",")
        return F.aggregate(features, F.lit(self.odds[kind]), lambda odds, feature:
                           odds + F.get(weights.cast("array<double>"), feature)) > 0


def learn_spans(docs: DataFrame) -> SpanClassifier:
    """Train the classifier on all candidates in ``text``, by what the labelers agree on.

    Without candidates it accepts none.
    """
    def listed(kind: str) -> Column:
        """The candidates of a text; each also counts once for itself, as feature -1."""
        found = F.transform(candidates(F.col("text"), kind), lambda c: F.struct(
            F.lit(kind).alias("kind"), c["votes"].alias("votes"),
            F.array_append(c["features"], F.lit(-1)).alias("features")))
        return F.coalesce(found, F.array()).cast(
            "array<struct<kind: string, votes: int, features: array<int>>>")

    rows = (docs.select(F.explode(F.concat(*map(listed, CANDIDATES))).alias("c"))
            .select("c.kind", "c.votes", F.explode("c.features").alias("feature"))
            .groupBy("kind", "votes", "feature").count().collect())
    odds, weights = {}, {}
    for kind in CANDIDATES:
        likely = agreed({r["votes"]: r["count"] for r in rows
                         if r["kind"] == kind and r["feature"] < 0})
        good, bad = [0.0] * (FEATURES + 1), [0.0] * (FEATURES + 1)
        for r in rows:
            if r["kind"] == kind:
                good[r["feature"]] += likely[r["votes"]] * r["count"]
                bad[r["feature"]] += (1 - likely[r["votes"]]) * r["count"]
        share = (good[-1] + 1) / (good[-1] + bad[-1] + DOUBT)
        odds[kind] = math.log(share / (1 - share))
        weights[kind] = [math.log((g + share * DOUBT) / (b + (1 - share) * DOUBT)) - odds[kind]
                         for g, b in zip(good[:-1], bad[:-1], strict=True)]
    return SpanClassifier(odds, weights)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``personal``: kind, start and end (exclusive) of personal data in ``text``, by kind in
    the order of ``PATTERNS`` and ``CANDIDATES``, then by start.

    A null or empty text has none. A column of that name is replaced; all other columns and rows
    stay.
    """
    text = F.col("text")

    def learned(kind: str) -> Column:
        return _spans(F.filter(candidates(text, kind), lambda c: classifier.accepts(
            kind, c["features"])), kind)

    return docs.withColumn("personal", F.concat(*[exact_spans(text, kind) for kind in PATTERNS],
                                                *map(learned, CANDIDATES)))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: how much of each exact kind, and all spans."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet")).select("doc_id", "text")
    found = find_personal_data(docs, learn_spans(docs)).select("doc_id", "personal")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["first"], s["last"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("personal", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(of(*PATTERNS)), 256).alias("base_sha256"),
                        joined(F.col("personal")).alias("spans"))
