"""Vocabulary pieces: the lattice, sampled encoding and language identification."""

import math
from collections import Counter

import numpy as np

from subscriber_analytics.llm.languages import (
    LanguageModel,
    _Scorer,
    document_languages,
    identify_languages,
    learn_languages,
)
from subscriber_analytics.llm.lattice import lattice_of, read_model
from subscriber_analytics.llm.segmentation import Sampler, decode, encode_documents, piece_weights


def segmentations(lattice, word):
    """Every way to cut a word into pieces, by trying all prefixes."""
    ids = {piece: i for i, piece in enumerate(lattice.bytes) if i >= 259}
    if not word:
        return [()]
    return [(ids[word[:n].encode()], *rest) for n in range(1, len(word) + 1)
            if word[:n].encode() in ids for rest in segmentations(lattice, word[n:])]


def test_likelihood_sums_all_segmentations():
    model = read_model()
    lattice = lattice_of(model)
    weights = np.random.default_rng(3).dirichlet(np.ones(lattice.size), 2).T
    scores = _Scorer(LanguageModel(model, ["a", "b"], weights)).texts(["the nation", "", "the"])
    for text, got in (("the nation", scores[0]), ("the", scores[2])):
        words = text.replace(" ", "| ").split("|")
        want = sum(np.log(sum(np.prod(weights[list(cut)], axis=0)
                              for cut in segmentations(lattice, word))) for word in words)
        assert np.allclose(got, want)
    assert not scores[1].any()


def test_segmentations_are_drawn_by_weight():
    lattice = lattice_of(read_model())
    weights = piece_weights(lattice, 0.5)
    n = 20_000
    ids, counts = Sampler(lattice, weights).sample([" nation"] * n, np.arange(n, dtype=np.uint64))
    ends = np.cumsum(counts)
    drawn = Counter(tuple(ids[b - c:b].tolist()) for b, c in zip(ends, counts, strict=True))
    chances = {cut: math.prod(weights[list(cut)]) for cut in segmentations(lattice, " nation")}
    assert set(drawn) <= set(chances)
    for cut, chance in chances.items():
        p = chance / sum(chances.values())
        assert abs(drawn[cut] - n * p) < 5 * math.sqrt(n * p * (1 - p)) + 1


def test_encoding_is_lossless_and_repeatable(odd_docs, no_docs):
    rows = encode_documents(odd_docs.withColumnRenamed("score", "n_pieces")).collect()
    again = {r.doc_id: r for r in encode_documents(odd_docs.coalesce(1)).collect()}
    lattice = lattice_of(read_model())
    assert len(rows) == 12
    for row in rows:
        assert row.piece_ids == again[row.doc_id].piece_ids
        if row.text is None:
            assert row.piece_ids is None and row.n_pieces is None and row.lossless is None
        else:
            assert row.lossless and row.n_pieces == len(row.piece_ids)
            assert (decode(lattice, row.piece_ids) if row.text else "") == row.text
    assert encode_documents(no_docs).count() == 0


def test_languages_of_odd_and_missing_texts(odd_docs, no_docs):
    model = learn_languages(odd_docs)
    rows = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 10}
    assert all(0 <= r.score <= 1 for r in rows.values())
    unlearned = identify_languages(odd_docs, learn_languages(no_docs))
    assert {(r.lang_pred, r.score) for r in unlearned.collect()} == {("und", 0.0)}
    assert identify_languages(no_docs, model).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id")
    rows = found.where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def plain_likelihood(lattice, weights, word):
    """The logarithm of the summed weight of all segmentations, one character after the other."""
    ids = {piece: i for i, piece in enumerate(lattice.bytes) if i >= 259}
    logs = [0.0]
    for end in range(1, len(word) + 1):
        parts = [logs[start] + math.log(weights[ids[word[start:end].encode()]])
                 for start in range(max(0, end - 20), end) if word[start:end].encode() in ids]
        logs.append(max(parts) + math.log(sum(math.exp(part - max(parts)) for part in parts)))
    return logs[-1]


def test_long_words_are_segmented_whole():
    model = read_model()
    lattice = lattice_of(model)
    weights = np.random.default_rng(4).dirichlet(np.ones(lattice.size), 2).T
    scorer = _Scorer(LanguageModel(model, ["a", "b"], weights))
    sampler = Sampler(lattice, piece_weights(lattice))
    for word in ("international" * 5, "nation" * 900, " " * 40 + "the", "自由民主" * 50):
        got = scorer.texts([word])[0]
        assert np.allclose(got, [plain_likelihood(lattice, w, word) for w in weights.T])
        # Many draws put a piece across any place, the 32nd character included.
        places = set()
        for seed in range(30):
            ids, _ = sampler.sample([word], np.array([seed], np.uint64))
            cuts = np.cumsum([len(lattice.bytes[i].decode()) for i in ids])
            assert cuts[-1] == len(word)
            places.add(32 in cuts)
        assert not word.startswith("nation") or False in places


def test_numerals_are_no_letters(spark, odd_docs):
    docs = spark.createDataFrame([("½ ² ① Ⅷ 7",), ("½ a",), ("ª",)], "text string")
    found = identify_languages(docs, learn_languages(odd_docs)).collect()
    assert [row.lang_pred == "und" for row in found] == [True, False, False]
