"""The corpus operators against brute force, on a small invented corpus."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import PASSAGE
from tokoshield.llm import (context_limits, decontaminate, language, language_model, packing, quality, repeated_text,
                            secrets, simhash, tokens, vector_search)
from tokoshield.llm.blind_trie import shared, sort_suffixes
from tokoshield.llm.components import connected_components
from tokoshield.llm.trigram_query import search, trigram_query


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_duplicates(corpus, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(corpus).collect()}
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert found[i].fingerprint % 2 ** 64 == prints[i]
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    assert {i: min(g) for i, g in group.items()} == {i: r.component_id for i, r in found.items()}


@pytest.mark.parametrize("bits", [2, 4])
def test_linked_pairs_lose_nothing(spark, bits):
    rng = random.Random(bits)
    prints = {0, (1 << 64) - 1} | {rng.getrandbits(64) for _ in range(30)}
    for x in list(prints):
        prints |= {x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(6)}
    prints = sorted(prints)
    rows = [(i, x - (1 << 64) * (x >> 63)) for i, x in enumerate(prints)]
    found = simhash.linked_pairs(spark.createDataFrame(rows, "node long, fingerprint long"), bits).collect()
    assert {tuple(r) for r in found} == {(i, j) for j, y in enumerate(prints) for i, x in enumerate(prints[:j])
                                         if (x ^ y).bit_count() <= bits}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {99: 99, 100: 99}


def test_secrets(corpus, texts):
    found = {r.doc_id: r for r in secrets.find_secrets(corpus).withColumn(
        "masked", secrets.redacted(F.col("text"), F.col("secrets"))).collect()}
    for i, text in texts.items():
        expected = sorted((a, n, b) for n, rule in enumerate(secrets.RULES) for a, b in rule.spans(text))
        assert [(x.start, x.kind, x.end) for x in found[i].secrets] == [(a, secrets.RULES[n].kind, b) for a, n, b in expected]
        assert found[i].id == "kept?"
    assert found[15].masked == 'x [secret]" y' and found[17].masked == found[18].masked == "[secret]"
    assert found[16].masked == "token: short [secret] [secret]" and found[0].masked is None


def test_trigram_query_is_necessary():
    for pattern, text in [(r"(abc|xyz)d?e+", "..xyzeee"), (r"a{2,}bcd", "aaabcd"), (r"(?:foo[0-9]bar)+", "foo1barfoo2bar"), (r"[ab]cde", "acde")]:
        query = trigram_query(pattern)
        codes = {int.from_bytes(text[i:i + 3].encode()): np.array([0]) for i in range(len(text) - 2)}
        assert re.search(pattern, text) and query is not None
        assert search(query, codes).tolist() == [0] and search(query, {}).tolist() == []
    assert trigram_query("[0-9a-f]+") is None and trigram_query("abc|x") is None


@pytest.mark.parametrize("block", [decontaminate.BLOCK_BYTES, 100])
def test_contamination(spark, corpus, texts, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [("a", PASSAGE), ("b", " ".join(PASSAGE.split()[20:35]) + " other"), ("c", "two words"), ("d", ""), ("e", None),
             (None, "one"), ("f", "nothing here")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in decontaminate.find_contamination(corpus, benchmark).collect()}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    for i, text in texts.items():
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item)
            for window in {tuple(own[k:k + 10]) for k in range(max(1, len(own) - 9))} - {()}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        names |= {name} - {None}
        r = found[i]
        assert r.n_words == len(words) and {x.item for x in r.matches} == names
        assert {k for x in r.hits for k in range(x.word, x.word + x.words)} == hit
    assert [x.words for x in found[10].matches if x.item == "a"] == [60]


@pytest.mark.parametrize("many", [repeated_text.MANY, 1, 3])
def test_repeated_text(corpus, texts, many):
    data = {i: t.encode() for i, t in texts.items()}
    size, count = repeated_text.LONGEST, {}
    for text in data.values():
        for at in range(len(text) - size + 1):
            count[text[at:at + size]] = count.get(text[at:at + size], 0) + 1
    for r in repeated_text.remove_repeated(corpus, many=many).collect():
        text = data[r.doc_id]
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            covered[at:at + size] |= count[text[at:at + size]] > 1
        assert bytes(r.kept) == bytes(b for b, c in zip(text, covered) if not c) and r.n_bytes == len(text)
        assert all(covered[x.start:x.end].all() for x in r.spans)


def test_deep_shallow_sort():
    rng = random.Random(2)
    strings = [b"same start" + bytes(rng.choices(b"ab", k=rng.randint(0, 25))) for _ in range(300)]
    order, common = sort_suffixes(strings, 10)
    ranked = [strings[i] for i in order]
    assert ranked == sorted(strings) and sorted(order) == list(range(300))
    assert common == [shared(a, b) for a, b in zip(ranked, ranked[1:])]


def test_languages(spark):
    # Invented words of two made-up languages.
    rng = random.Random(1)
    say = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    rows = [(i, say(("ka", "lo", "mi") if i % 2 else ("ße", "rtz", "un")), "aa" if i % 2 else "bb") for i in range(60)]
    rows += [(100, None, "aa"), (101, "", "bb"), (102, "12 – !", None), (103, "kalomikalo", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs.filter("doc_id < 40"))).collect()}
    assert all(found[i].lang_pred == rows[i][2] and found[i].score > 0.9 for i in range(60))
    assert [found[i].lang_pred for i in (100, 101, 102, 103)] == ["und", "und", "und", "aa"]
    nothing = language.identify(docs, language.train(docs.filter("false"))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_pieces_and_packing(corpus, texts):
    from tokenizers import Tokenizer
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(tokens.pieces(corpus, tokens.vocabulary_file(), longest=256), capacity=256).collect()
    ids: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and (r.length == 256 or r.piece == 0)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: coder.encode(t, add_special_tokens=False).ids + [2] for i, t in texts.items()}
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256


def test_plans_are_close_to_the_bound():
    rng = random.Random(5)
    for counts in ({n: rng.randint(0, 40) for n in range(1, 1024)}, {700: 10, 324: 10, 3: 5}, {1: 5000}, {}):
        plan = packing.plan_sequences(counts, 1024)
        used = {x.sequence + i for x in plan for i in range(x.count)}
        total = sum(n * c for n, c in counts.items())
        assert sum(x.count * x.length for x in plan) == total
        assert len(used) <= total / 1024 * 1.005 + 2


def test_context_limits(spark):
    lengths = [0, 3, 3, 8, 20]
    rows = context_limits.context_limits(context_limits.length_histogram(
        spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))).collect()
    assert {r.context_limit for r in rows} == set(lengths)
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.context_limit) for n in lengths) and r.total_tokens == sum(lengths)
        assert r.n_longer == sum(n > r.context_limit for n in lengths) and r.quantile == pytest.approx(1 - r.n_longer / 5)


def test_language_model(corpus, texts):
    trains = F.col("doc_id") % 3 != 0
    rows = language_model.score_texts(corpus, trains).collect()
    split = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), ""]
    learned = [w for i, t in texts.items() if i % 3 for w in split(t)]
    counts = {w: learned.count(w) for w in set(learned)}
    assert len(rows) == len(texts)
    for r in rows:
        words = split(texts[r.doc_id])
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(learned) + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), len(learned))
        assert r.base_score == pytest.approx(base) and r.score < 0
    likely = {r.doc_id: r.score / r.n_tokens for r in rows}
    assert likely[6] > likely[12]  # words of the corpus against one long unknown word
    assert all(r.score < 0 for r in language_model.score_texts(corpus, F.lit(False)).collect())


def test_language_model_knows_word_order(spark):
    # Made-up phrases; the last two texts hold the same words in a known and a new order.
    phrases = ["red fox runs home", "old dog sleeps here", "wet cat looks away"]
    learned = [(i, " ".join(random.Random(i).choices(phrases, k=20))) for i in range(30)]
    tried = [(100, " ".join(phrases)), (101, " ".join(reversed(" ".join(phrases).split())))]
    docs = spark.createDataFrame(learned + tried, "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert scores[100].base_score == pytest.approx(scores[101].base_score)
    assert scores[100].score > scores[100].base_score / 2 > scores[101].score


@pytest.mark.parametrize("least", [language_model.FREQUENT, 0.03])
def test_context_probabilities_add_up(spark, monkeypatch, least):
    # All words are frequent, or most are rare.
    monkeypatch.setattr(language_model, "FREQUENT", least)
    rng = random.Random(5)
    docs = spark.createDataFrame([(" ".join(rng.choices("abcdefgh", [40, 20, 9, 5, 3, 2, 1, 1], k=9)), True) for _ in range(40)], "text string, trains boolean")
    counts = language_model.word_counts(docs).checkpoint()
    words = counts.filter((F.col("n") >= least * 400) | (F.col("word") == "")).toArrow().sort_by("word")["word"].combine_chunks()
    pairs = language_model.pair_counts(docs, words).checkpoint()
    rare, seated, common = language_model.sample_seating(counts, pairs, words, 1)
    chance = dict(zip(words.to_pylist(), common.chance)) | {r.word: r.chance for r in rare.collect()}
    backoff = dict(zip(words.to_pylist(), common.backoff)) | {r.word: r.backoff for r in rare.collect()}
    name = lambda number, word: word or words[number].as_py()
    gain = {(name(r.a, r["first"]), name(r.b, r.second)): r.gain for r in seated.collect()}
    assert len(chance) == 9 and len(gain) == pairs.count()
    for before in chance:
        total = sum(backoff[before] * chance[word] * 10 ** gain.get((before, word), 0) for word in chance)
        assert total + backoff[before] * (1 - sum(chance.values())) == pytest.approx(1, abs=0.02)


def test_rare_pairs_count_in_large_corpora(spark, monkeypatch):
    # As in a corpus where these words and pairs are far below the shares kept in memory.
    monkeypatch.setattr(language_model, "FREQUENT", 0.5)
    monkeypatch.setattr(language_model, "FREQUENT_PAIR", 0.5)
    test_language_model_knows_word_order(spark)


def test_quality_rules(spark):
    # Invented texts: good ones have varied words, bad ones repeat a symbol.
    rng = random.Random(3)
    good = lambda: " ".join("".join(rng.choices("abcdeiou", k=rng.randint(2, 8))) for _ in range(40))
    rows = [(i, good() if i % 3 else "$$$ %%% " * 20, int(i % 3 > 0)) for i in range(150)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    stats = quality.with_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = quality.train(stats.filter("doc_id < 100"), "label")
    found = {r.doc_id: r.score for r in stats.select("doc_id", model.score().alias("score")).collect()}
    assert all((found[i] > 0.5) == bool(i % 3) for i in range(100, 150)) and 0 <= found[900] == found[901] <= 1
    assert stats.select(quality.train(stats.filter("false"), "label").score().alias("s")).distinct().collect()[0].s == 0.5


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(rng.normal(size=(900, 8)))}
    vectors |= {1000 + i: vectors[0] for i in range(60)}
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [None] * 8), (2003, [float("nan")] * 8), (2004, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    rows = vector_search.search(table, F.col("vec_id") % 20 == 0, count=10).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        scores = (matrix * np.array(vectors[query])).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        hits += len({i for i, _ in near} & set(ids[order].tolist()))
        assert len(near) == 10 and all(s == pytest.approx(scores[ids == i][0]) for i, s in near)
    assert hits >= 0.95 * 10 * len(found) and [i for i, _ in found[0]][:10] == list(range(1000, 1010))


def recall(spark, vectors: np.ndarray, every: int, count: int = 20) -> float:
    """The share of the true nearest vectors that are found, if all queries get ``count``."""
    ids = pa.array(range(len(vectors)))
    table = pa.table({"vec_id": ids, "embedding": pa.array(list(vectors.astype(np.float32)))})
    found: dict[int, set] = {i: set() for i in range(0, len(vectors), every)}
    for r in vector_search.search(spark.createDataFrame(table), F.col("vec_id") % every == 0, count).collect():
        found[r.query_id].add(r.vec_id)
    assert {len(near) for near in found.values()} == {count}
    scores = vectors[::every] @ vectors.T
    scores[np.arange(len(found)), list(found)] = -np.inf
    best = np.argpartition(-scores, count, axis=1)[:, :count]
    return sum(len(near & set(row.tolist())) for near, row in zip(found.values(), best)) / best.size


def test_nearest_vectors_of_different_lengths(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(30_000, 16)) * np.exp(rng.normal(size=(30_000, 1)))
    assert recall(spark, vectors, 100) >= 0.95


def test_nearest_vectors_among_many_lists(spark):
    # 700 lists: groups of all sizes, and vectors far from all others that ask, too.
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(3000, 16))
    vectors = centres[(3000 * rng.random(180_000) ** 2).astype(int)] + 0.3 * rng.normal(size=(180_000, 16))
    vectors[::6000] = rng.normal(size=(30, 16))
    vectors /= np.sqrt((vectors ** 2).sum(1, keepdims=True))
    assert recall(spark, vectors, 600) >= 0.95


def test_queries_read_enough_vectors():
    # Every list is the nearest one of a single vector, and the query lies on a centroid.
    centroids = vector_search.stretched(np.random.default_rng(2).normal(size=(300, 8)), 1.0)
    apart = vector_search.distances(centroids, centroids)
    index = vector_search.Index(centroids, np.argsort(apart, axis=1)[:, 1:17], np.arange(0, 300, 10), 1.0)
    for count in (21, 100, 400):
        row, lists, _ = vector_search.lists_to_read(centroids[:5, :-1], index, np.ones(300), count)
        assert all(len(set(lists[row == i])) >= min(count, 300) for i in range(5))


def test_empty_tables(spark, corpus):
    none = corpus.filter("false")
    empty = [simhash.near_duplicates(none), secrets.find_secrets(none), decontaminate.find_contamination(corpus.limit(0), none.select(F.col("id").alias("item_id"), "text")),
             repeated_text.remove_repeated(none), packing.pack(tokens.pieces(none, tokens.vocabulary_file())),
             language_model.score_texts(none, F.lit(True)), quality.with_statistics(none),
             vector_search.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [df.count() for df in empty] == [0] * len(empty)


def test_pipeline(spark, sf001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0


def test_stages_keep_unusual_rows(spark):
    import corpus_pipeline
    # Texts made up for the test: an id given twice, two rows without one, copies, and one without a letter.
    rows = [(1, "some words of a text"), (1, "another text with the same id"), (None, "a text that has no id at all"),
            (None, "one more of that kind, but different"), (2, "some words of a text"), (1, "some words of a text"), (3, "12 34 !")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i or 0, t) for i, t in [*rows[:4], rows[6]])
    # No row names a language, so none can be learned; only the text without letters goes.
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 6
    named = docs.selectExpr("doc_id", "text", "IF(doc_id = 1, 'en', NULL) AS lang")
    assert corpus_pipeline.keep_known_languages(spark, named, "").count() == 6
