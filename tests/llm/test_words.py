"""Collocations, spelling variants and personal data against plain versions of them."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from subscriber_analytics.llm import personal, phrases, spelling

SMALL = str.maketrans({c: c + 32 for c in range(65, 91)})


def plain_collocations(rows, least, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        longest = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longest[p[i:i + k]] = max(longest[p[i:i + k]], a)
        found = []
        for p, a in often.items():
            if 100 * longest[p] < 80 * a:
                score, _, left, right = min(
                    (2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                    for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_are_those_of_all_texts(spark, odd_docs, no_docs):
    # Invented phrases; the sample sees few of them, so most are found by the second pass.
    texts = ["New York, new york city! the Big red bus\tstops here", "the big red bus. the end",
             "of the of the of the", "Ça va? ça va\x0bça va", "a" * 50 + " b", None, ""]
    rows = [(lang, text) for i, text in enumerate(texts) for lang in ("en", None, "fr")[i % 3:]
            for _ in range(9 + i)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for least, top, sample in ((9, 50, 1 / 8), (12, 3, 0.01), (9, 50, 1.0)):
        got = phrases.collocations(docs, least, top, sample).collect()
        assert got and sorted(map(tuple, got)) == plain_collocations(rows, least, top)
    odd = [(row.lang, row.text) for row in odd_docs.collect()]
    got = phrases.collocations(odd_docs, 4).collect()
    assert sorted(map(tuple, got)) == plain_collocations(odd, 4, 2_000)
    assert phrases.collocations(no_docs).count() == 0


def test_rare_phrases_are_never_passed_on_as_text(spark):
    # Invented words: each text has phrases of its own and one that all share.
    docs = spark.createDataFrame([("en", f"own{i} big red bus other{i}") for i in range(40)],
                                 "lang string, text string")
    proposed = phrases.frequent_hashes(docs, 2, 3)
    frequent = phrases.frequent_hashes(docs, 30, proposed=proposed)
    got = phrases.count_phrases(docs, frequent, proposed).where("words > 0").collect()
    assert {(row.phrase, row.f) for row in got} == {
        (phrase, 40) for phrase in ("big", "red", "bus", "big red", "red bus", "big red bus")}


def test_long_texts_are_cut_between_phrases(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 10)
    text = b"One two three four, five six! seven eight nine ten"
    parts = list(phrases._runs(text))
    assert len(parts) > 1
    assert b"".join(parts) == b"one two three four. five six. seven eight nine ten"


def plain_near(words):
    def edits(word):
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        letters = set("".join(words))
        return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
                | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}

    return {word: edits(word) & set(words) for word in words}


@given(st.lists(st.text("abé", min_size=4, max_size=9), min_size=1, max_size=60, unique=True))
@settings(deadline=None, max_examples=200)
def test_near_words_share_a_pivot_with_its_surroundings(words):
    counts = Counter(word[i:i + 2] for word in words for i in range(len(word) - 1))
    pivotal, every = {}, {}
    for word in words:
        searched, pivots = spelling.rare_pairs(word, counts)
        assert pivots[0] + 2 <= pivots[1] and set(pivots) <= set(searched)
        every[word] = {key for at in searched for key in spelling.surroundings(word, at)}
        pivotal[word] = {key for at in pivots for key in spelling.surroundings(word, at)}
    for word, near in plain_near(words).items():
        assert all(pivotal[word] & every[other] or pivotal[other] & every[word] for other in near)


def test_variants_follow_to_their_root(spark, no_docs):
    # Invented misspellings.
    text = ("Receive " * 400 + "recieve receeive receeive " + "receeve " * 20 + "RECEEVEE " * 2
            + "straße " * 3 + "strasse strassen strassen " + "x" * 3000 + " " + "x" * 3000)
    docs = spark.createDataFrame([(1, text), (None, "strasse strasse"), (3, None), (4, "")],
                                 "doc_id long, text string")
    counted = spelling.word_counts(spelling.letter_runs(docs, 5), 5)
    got = {row.word: row for row in spelling.spelling_variants(counted).collect()}
    words = {row.word: row.n for row in counted.collect()}
    near = plain_near([word for word in words if len(word) < 99])
    assert set(got) == set(words) and got["x" * 3000].n_near == 0
    assert {word: row.n_near for word, row in got.items() if len(word) < 99} == {
        word: len(found) for word, found in near.items()}
    assert (got["receevee"].form, got["receevee"].root, got["receevee"].form_n) == (
        "receeve", "receive", 20)
    assert got["strasse"].form is None and got["strasse"].root == "strasse"
    empty = spelling.word_counts(spelling.letter_runs(no_docs))
    assert spelling.spelling_variants(empty).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def holds(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(x) < 256 for x in value.split("."))
                if kind == "ip" else None, "phone": 8 <= len(digits) <= 15,
                "card": 16 <= len(digits) <= 19 and doubled % 10 == 0}[kind]

    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if holds(kind, m[0])]


def test_exact_personal_data(spark, odd_docs, no_docs):
    # Invented addresses and numbers.
    texts = ["a@b.c+d@e.f_@x..y@z.w a@b@c.de", "é🙂 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255 1.2.3",
             "4111 1111 1111 1111, 4111-1111-1111-1112 41111111111111110000 " * 3,
             "+1 (017) 555-7713 +1+12345678 +123 456. +1234567890123456", "+1 2345678 - " * 2_500,
             "a" * 5_000 + " 1" * 5_000 + "7" * 5_000, None, ""]
    docs = spark.createDataFrame([(text, "kept") for text in texts], "text string, first string")
    none = personal.SpanClassifier(dict.fromkeys(personal.CANDIDATES, -99.0),
                                   dict.fromkeys(personal.CANDIDATES, [0.0] * personal.FEATURES))
    for table in (docs, odd_docs):
        for row in personal.find_personal_data(table, none).collect():
            assert [tuple(span) for span in row.personal] == plain_spans(row.text)
    assert personal.find_personal_data(no_docs, personal.learn_spans(no_docs)).count() == 0


def test_labelers_teach_a_classifier(spark):
    # Invented people and numbers.
    personal_texts = [f"Please phone 555-{i:03}-{i * 7:04} today, my name is {name} Miller"
                      for i in range(40) for name in ("Anna", "James")]
    ordinary = [f"see invoice {10_000_000 + i} and The Old Bridge" for i in range(200)]
    docs = spark.createDataFrame([(text,) for text in personal_texts + ordinary], "text string")
    classifier = personal.learn_spans(docs)
    found = personal.find_personal_data(docs, classifier).select(
        "text", F.transform("personal", lambda s: s["kind"]).alias("kinds")).collect()
    assert all(row.kinds == (["number", "name"] if row.text.startswith("Please") else [])
               for row in found)


def test_agreement_finds_the_unreliable_labeler():
    # The third labeler contradicts two that agree.
    likely = personal.agreed({1 + 3 + 18: 500, 2 + 6 + 9: 500, 1: 50, 0: 1_000})
    assert likely[22] > 0.9 and likely[17] < 0.1 and likely[1] > 0.5 and likely[0] == 0
