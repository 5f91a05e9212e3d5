"""Text probabilities from a hierarchical Pitman-Yor model.

Every training token is a guest in the Chinese restaurant of its context, the word
before it. A word that opens a new table there sends a guest to the parent restaurant,
which all contexts share. A new table in the parent is spelled by a second hierarchy,
with a restaurant for each context of up to three bytes, whose parent is the context
without its first byte. So a word is likely if it often follows the one before it, or is
frequent, or is spelled like other words.

Spark seats all pairs of words in their contexts and all rare words in the shared
restaurant, each sweep given the seating and the spelling model of the one before. A pair
seen once has one table, so only the others are seated anew. Frequent words, of which there
can't be more than the inverse of their least share, are seated on the driver. Spark also
counts the bytes of the words at new tables; the driver then seats these counts, context by
context, from the longest to none. Their number depends on the scripts in use and not on the
size of the corpus. Probabilities are averaged over the sweeps after the first ones.

Counts cover all training texts. A document's score is a sum over its tokens: frequent
words and pairs are looked up in memory, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import split_words, text_slices, utf8
from tokoshield.session import ensure_checkpoint_dir, job_dir

FREQUENT, FREQUENT_PAIR = 1e-6, 2e-7
CONTEXT_BYTES = 3
DISCOUNT, STRENGTH = 0.5, 1.0
WARM_UP, SAMPLES = 2, 3
#: Words of many hundred bytes are less likely than a double can hold; they get this natural logarithm.
LEAST_LOG = -690.0
_BYTES = 257  # all bytes and the end of a word
#: The end of a text is a token of its own, which is spelled as an empty word.
END = ""
PAIR = ["a", "b", "first", "second"]


class Level(NamedTuple):
    """The restaurants of one context length; ``grams`` are contexts with the next byte."""

    grams: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray  # share of a context's probability that its parent gives


class Model(NamedTuple):
    """The spelling model and the restaurant that all contexts share."""

    levels: list[Level]  # longest contexts first
    guests: int
    tables: int


class Common(NamedTuple):
    """Frequent words and pairs with their probabilities. A pair is the number of its
    first word, times the number of words and one, plus the number of its second."""

    words: pa.Array
    chance: np.ndarray  # of each word in the shared restaurant
    backoff: np.ndarray  # share of each word's own restaurant that the shared one gives
    pairs: np.ndarray
    gain: np.ndarray  # logarithm of each pair's probability against that by back-off


def seat(guests: np.ndarray, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample the tables that the guests of each dish take. ``opening`` is the weight of
    a new table against the guests seated so far. Beyond 64 guests, an eighth more are
    seated at a time."""
    tables = np.minimum(guests, 1)
    order = np.argsort(-guests, kind="stable")
    sizes, seated = -guests[order], 1
    while True:
        some = order[:np.searchsorted(sizes, -seated, "left")]  # with more guests than are seated
        if not len(some):
            return tables
        group = np.minimum(guests[some] - seated, max(1, seated // 8 if seated >= 64 else 1))
        weight = opening[some]
        tables[some] += rng.binomial(group, weight / (weight + np.maximum(seated - DISCOUNT * tables[some], 1e-9)))
        seated += max(1, seated // 8 if seated >= 64 else 1)


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words with the three before it, and the word's number. Words
    begin with three zero bytes and end with one."""
    data, offsets = utf8(words)
    n, pad = len(words), CONTEXT_BYTES + 1
    starts = offsets[:-1] + pad * np.arange(n)
    line = np.zeros(len(data) + pad * n, np.uint32)
    word = np.repeat(np.arange(n), np.diff(offsets))
    line[np.arange(len(data)) + pad * word + CONTEXT_BYTES] = data
    sizes = np.diff(offsets) + 1
    owner = np.repeat(np.arange(n), sizes)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner]
    return line[at] << 24 | line[at + 1] << 16 | line[at + 2] << 8 | line[at + 3], owner


def _found(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at, known[at] == codes


def byte_chances(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The probability of each gram's last byte after the others."""
    if not levels:
        return np.full(len(codes), 1 / _BYTES)
    at, hit = _found(levels[0].grams, codes)
    out = levels[0].chance[at] if len(levels[0].grams) else np.zeros(len(codes))
    if not hit.all():
        miss = codes[~hit]
        at, known = _found(levels[0].contexts, miss >> 8)
        share = np.where(known, levels[0].backoff[at], 1.0) if len(levels[0].contexts) else 1.0
        out[~hit] = share * byte_chances(miss & _mask(len(levels) - 1), levels[1:])
    return out


def _mask(n_bytes: int) -> np.uint32:
    return np.uint32((1 << 8 * n_bytes) - 1)


def spelling_chances(words: pa.Array, levels: list[Level]) -> np.ndarray:
    codes, owner = spelled(words)
    codes, which = np.unique(codes, return_inverse=True)
    logs = np.bincount(owner, np.log(byte_chances(codes, levels))[which], len(words))
    return np.exp(np.maximum(logs, LEAST_LOG))


def seat_spelling(grams: np.ndarray, guests: np.ndarray, before: list[Level], rng: np.random.Generator) -> list[Level]:
    """Seat the bytes of all words at new tables, from the longest contexts to none."""
    counts = []
    for depth in range(CONTEXT_BYTES, -1, -1):
        parent = byte_chances(grams & _mask(depth), before[CONTEXT_BYTES + 1 - depth:])
        tables = seat(guests, STRENGTH * parent, rng)
        counts.append((grams, guests, tables))
        grams, at = np.unique(grams & _mask(depth), return_inverse=True)
        guests = np.bincount(at, tables, len(grams)).astype(np.int64)
    levels: list[Level] = []
    for depth, (grams, guests, tables) in enumerate(reversed(counts)):
        contexts, at = np.unique(grams >> 8, return_inverse=True)
        size = STRENGTH + np.bincount(at, guests, len(contexts))
        backoff = (STRENGTH + DISCOUNT * np.bincount(at, tables, len(contexts))) / size
        chance = (guests - DISCOUNT * tables) / size[at] + backoff[at] * byte_chances(grams & _mask(depth), levels)
        levels = [Level(grams, chance, contexts, backoff), *levels]
    return levels


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once. Columns of short words and small numbers take far less
    room in Parquet than in a checkpoint."""
    folder = job_dir(rows.sparkSession, "language-model")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) for all words of all documents (text, trains) and the end of text: how
    often each occurs in the texts to train with."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=16 << 20):
            found, trains = split_words(batch.column("text")), batch.column("trains").to_numpy(zero_copy_only=False)
            words = found.words.dictionary_encode()
            own = np.repeat(trains, np.diff(found.bounds))
            n = np.bincount(words.indices.to_numpy(zero_copy_only=False)[own], minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.dictionary, pa.array([END])]),
                                              pa.array(np.append(n, trains.sum()), pa.int64())], ["word", "n"])

    return documents.select("text", "trains").mapInArrow(task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Tokens(NamedTuple):
    """The tokens of some texts. Text i has tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    names: pa.Array  # distinct words; frequent ones are empty here
    numbers: np.ndarray  # of the distinct words among the frequent ones, or the number after the last
    tokens: np.ndarray  # places in ``names``
    before: np.ndarray  # of the token before each; the first follows an end
    bounds: np.ndarray


def named(distinct: pa.Array, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    numbers = pc.fill_null(pc.index_in(distinct, words), len(words)).to_numpy(zero_copy_only=False).astype(np.int64)
    return pc.if_else(pa.array(numbers == len(words)), distinct, pa.scalar("", distinct.type)), numbers


def numbered(texts: pa.Array, words: pa.Array) -> Tokens:
    found = split_words(texts)
    coded = found.words.dictionary_encode()
    end = len(coded.dictionary)
    names, numbers = named(pa.concat_arrays([coded.dictionary, pa.array([END], coded.dictionary.type)]), words)
    tokens = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.bounds[1:], end)
    return Tokens(names, numbers, tokens, np.append(end, tokens[:-1]), found.bounds + np.arange(len(found.bounds)))


def pair_counts(documents: DataFrame, words: pa.Array) -> DataFrame:
    """(a, b, first, second, n): how often each pair of words occurs in documents (text).
    Frequent words have their number in a or b, and others their name in first or second."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=16 << 20):
            found = numbered(batch.column("text"), words)
            pairs, n = np.unique(found.before * len(found.names) + found.tokens, return_counts=True)
            a, b = pairs // len(found.names), pairs % len(found.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.numbers[a], pa.int32()), pa.array(found.numbers[b], pa.int32()), found.names.take(pa.array(a)),
                 found.names.take(pa.array(b)), pa.array(n, pa.int64())], [*PAIR, "n"])

    return (documents.select("text").mapInArrow(task, "a int, b int, first string, second string, n long")
            .groupBy(*PAIR).agg(F.sum("n").alias("n")))


def seat_words(words: pa.Array, guests: np.ndarray, model: Model, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Seat the guests of each word anew in the restaurant that all contexts share: the
    tables they take, and the probability of each word there."""
    opening = (STRENGTH + DISCOUNT * model.tables) * spelling_chances(words, model.levels)
    tables = seat(guests, opening, rng)
    return tables, (guests - DISCOUNT * tables + opening) / (STRENGTH + model.guests)


def _seat_batch(batch: pa.RecordBatch, model: Model, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The random numbers depend on the batch only, so a task that runs again draws the same."""
    first = sum(batch.column("word")[0].as_py().encode()) if batch.num_rows else 0
    rng = np.random.default_rng([seed, first, batch.num_rows])
    return seat_words(batch.column("word"), batch.column("guests").to_numpy(), model, rng)


def _spelled_grams(words: pa.Array, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each gram is spelled at the words' tables."""
    codes, owner = spelled(words)
    codes, which = np.unique(codes, return_inverse=True)
    n = np.bincount(which, tables[owner], len(codes)).astype(np.int64)
    return codes[n > 0], n[n > 0]


def word_totals(counts: DataFrame, pairs: DataFrame, tables: str) -> DataFrame:
    """``counts`` (number, word, n, guests, opened) with the ``tables`` of the pairs added: as
    guests of their second word, and as tables opened in the context of their first."""
    none = F.lit(0).cast("long")
    of = lambda number, word, guests, opened: F.struct(
        F.col(number).alias("number"), F.col(word).alias("word"), none.alias("n"), guests.alias("guests"), opened.alias("opened"))
    sides = pairs.select(F.inline(F.array(of("b", "second", F.col(tables), none), of("a", "first", none, F.col(tables)))))
    return counts.unionByName(sides).groupBy("number", "word").agg(*(F.sum(x).alias(x) for x in ("n", "guests", "opened")))


def with_words(pairs: DataFrame, rare: DataFrame, size: int) -> DataFrame:
    """``pairs`` with ``chance`` of the second word and ``opened`` and ``total`` of the first
    from ``rare`` (word, n, opened, chance); 0 where the word is one of the ``size`` frequent ones."""
    def add(rows: DataFrame, number: str, name: str, values: dict[str, str]) -> DataFrame:
        some = rare.select(F.col("word").alias(name), *(F.col(x).alias(y) for x, y in values.items()))
        others = rows.filter(F.col(number) < size).withColumns({y: F.lit(0).cast(some.schema[y].dataType) for y in values.values()})
        return rows.filter(F.col(number) == size).join(some, name).unionByName(others)

    return add(add(pairs, "b", "second", {"chance": "chance"}), "a", "first", {"opened": "opened", "n": "total"})


def sample_seating(counts: DataFrame, pairs: DataFrame, words: pa.Array, seed: int) -> tuple[DataFrame, DataFrame, Common]:
    """Seat all words (word, n) and ``pairs``. Returns (word, n, chance, backoff) of rare words,
    ``pairs`` with the logarithm ``gain`` of their probability against that by back-off,
    and the frequent words."""
    size = len(words)

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, numbers = named(batch.column("word"), words)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), names, batch.column("n")], ["number", "word", "n"])

    none = F.lit(0).cast("long")
    every = counts.mapInArrow(number, "number int, word string, n long").withColumns({"guests": none, "opened": none})
    once = pairs.filter("n = 1").withColumn("tables", F.lit(1).cast("long"))
    fixed = stored(word_totals(every, once, "tables"))
    more = pairs.filter("n > 1").withColumns({"tables": F.lit(1).cast("long"), "taken": none})
    model, models = Model([], 1, 1), []

    def state() -> tuple[DataFrame, dict[str, np.ndarray], int]:
        totals = stored(word_totals(fixed, more, "tables"))
        own = totals.filter(F.col("number") < size).toArrow().sort_by("number")
        return (totals.filter(F.col("number") == size), {x: own[x].to_numpy() for x in ("n", "guests", "opened")},
                totals.agg(F.coalesce(F.sum("guests"), F.lit(0))).first()[0])

    for sweep in range(WARM_UP + SAMPLES):
        rng = np.random.default_rng(seed + sweep)
        rare, own, guests = state()
        model = model._replace(guests=guests)
        shared, chance = seat_words(words, own["guests"], model, rng)

        def spell(batches: Iterable[pa.RecordBatch], model: Model = model, turn: int = sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grams = _spelled_grams(batch.column("word"), _seat_batch(batch, model, seed + turn)[0])
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in grams], ["gram", "n"])

        def place(batches: Iterable[pa.RecordBatch], turn: int = sweep, chance: np.ndarray = np.append(chance, 0),
                  opened: np.ndarray = np.append(own["opened"], 0)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "n", "taken", "chance", "opened")}
                draws = np.random.default_rng([seed, turn, int(x["n"].sum()), int(x["a"].sum()), int(x["b"].sum())])
                tables = seat(x["n"], (STRENGTH + DISCOUNT * (opened[x["a"]] + x["opened"])) * (chance[x["b"]] + x["chance"]), draws)
                yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in (*PAIR, "n")), pa.array(tables),
                                                  pa.array(x["taken"] + tables * (turn >= WARM_UP))], [*PAIR, "n", "tables", "taken"])

        more = stored(with_words(more, word_chances(rare, [model], seed + sweep), size).mapInArrow(place, more.schema))
        found = rare.mapInArrow(spell, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        seen, seen_n = _spelled_grams(words, shared)
        grams, at = np.unique(np.concatenate([seen, found["gram"].to_numpy().astype(np.uint32)]), return_inverse=True)
        spelled_n = np.bincount(at, np.concatenate([seen_n, found["n"].to_numpy()]), len(grams)).astype(np.int64)
        # Every word at a table ends once.
        model = Model(seat_spelling(grams, spelled_n, model.levels, rng), guests, int(spelled_n[grams & 0xFF == 0].sum()))
        models.append(model)

    more = more.withColumn("mean", F.col("taken") / SAMPLES)
    rare, own, guests = state()
    models = [model._replace(guests=guests) for model in models[WARM_UP:]]
    chance = sum(seat_words(words, own["guests"], model, np.random.default_rng(seed))[1] for model in models) / SAMPLES
    # The tables of each context, as means over the same sweeps as those of its pairs.
    opened = (fixed.select("number", "word", "opened").unionByName(more.select(F.col("a").alias("number"), F.col("first").alias("word"), F.col("mean").alias("opened")))
              .groupBy("number", "word").agg(F.sum("opened").alias("opened")))
    own_opened = opened.filter(F.col("number") < size).toArrow().sort_by("number")["opened"].to_numpy()
    backoff = (STRENGTH + DISCOUNT * own_opened) / (STRENGTH + own["n"])
    rare = stored(word_chances(rare, models, seed).drop("opened").join(opened.filter(F.col("number") == size).drop("number"), "word"))

    def gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, tables, totals = np.append(chance, 0), np.append(own_opened, 0), np.append(own["n"], 0)
        for batch in batches:
            x = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "n", "mean", "chance", "opened", "total")}
            by_backoff = (STRENGTH + DISCOUNT * (tables[x["a"]] + x["opened"])) * (chances[x["b"]] + x["chance"])
            gain = np.log10(1 + (x["n"] - DISCOUNT * x["mean"]) / by_backoff)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in (*PAIR, "n")), pa.array(gain)], [*PAIR, "n", "gain"])

    seated = once.select(*PAIR, "n", F.lit(1.0).alias("mean")).unionByName(more.select(*PAIR, "n", "mean"))
    seated = stored(with_words(seated, rare, size).mapInArrow(gains, "a int, b int, first string, second string, n long, gain double"))
    share = (STRENGTH + DISCOUNT * F.col("opened")) / (STRENGTH + F.col("n"))
    return rare.select("word", "n", "chance", share.alias("backoff")), seated, Common(words, chance, backoff, np.zeros(0, np.int64), np.zeros(0))


def word_chances(rare: DataFrame, models: list[Model], seed: int) -> DataFrame:
    """(word, n, opened, chance): each word's probability in the restaurant that all
    contexts share, averaged over the models."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mean = sum(_seat_batch(batch, model, seed)[1] for model in models) / len(models)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("word", "n", "opened")), pa.array(mean)], ["word", "n", "opened", "chance"])

    return rare.mapInArrow(task, "word string, n long, opened long, chance double")


def score_texts(documents: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                seed: int = 11) -> DataFrame:
    """(``id_col``, n_tokens, n_known, train_tokens, base_score, score) for every document.

    The model learns from the documents for which ``trains`` holds. Tokens are the
    words of a text, with A-Z in lower case, and one end. ``score`` is the log10
    probability of all tokens; ``base_score`` is that of single words with one added
    to each count; n_known counts tokens seen in training. A null text is an empty
    one. Repeated rows are scored each for itself and count as often in training."""
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(text_col).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    counts = stored(word_counts(texts))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    is_frequent = (F.col("n") >= max(1.0, FREQUENT * tokens)) | (F.col("word") == END)
    frequent = counts.filter(is_frequent).toArrow().sort_by("word")
    words = frequent["word"].combine_chunks()
    pairs = stored(pair_counts(texts.filter("trains"), words))
    rare, seated, common = sample_seating(counts, pairs, words, seed)
    in_memory = (F.col("a") < len(words)) & (F.col("b") < len(words)) & (F.col("n") >= FREQUENT_PAIR * tokens)
    code = F.col("a").cast("long") * (len(words) + 1) + F.col("b")
    known_pairs = seated.filter(in_memory).select(code.alias("pair"), "gain").toArrow().sort_by("pair")
    common = common._replace(pairs=known_pairs["pair"].to_numpy(), gain=known_pairs["gain"].to_numpy())
    base = np.log10((frequent["n"].to_numpy() + 1) / (tokens + distinct + 1))
    known = frequent["n"].to_numpy() > 0

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rare words and pairs add nothing here.
        size = len(common.words)
        chance, backoff = np.append(np.log10(common.chance), 0), np.append(np.log10(common.backoff), 0)
        for batch in text_slices(batches):
            found, rows = numbered(batch.column("text"), common.words), batch.num_rows
            text = np.repeat(np.arange(rows), np.diff(found.bounds))
            a, b = found.numbers[found.before], found.numbers[found.tokens]
            score = chance[b] + backoff[a]
            at, hit = _found(common.pairs, a * (size + 1) + b)
            score[hit] += common.gain[at[hit]]
            # What is joined: pairs, rare words as such (a is -1) and as contexts (b is -1).
            pair, word, context = np.flatnonzero(~hit), np.flatnonzero(b == size), np.flatnonzero(a == size)
            none = len(found.names) - 1  # the end of a text, whose name is empty
            owner = np.concatenate([text[pair], text[word], text[context]])
            order = np.argsort(owner, kind="stable")
            column = lambda *parts: np.concatenate(parts)[order]
            fill = lambda places, value: np.full(len(places), value)
            keys = pa.StructArray.from_arrays(
                [pa.array(column(a[pair], fill(word, -1), a[context]), pa.int32()), pa.array(column(b[pair], b[word], fill(context, -1)), pa.int32()),
                 found.names.take(pa.array(column(found.before[pair], fill(word, none), found.before[context]))),
                 found.names.take(pa.array(column(found.tokens[pair], found.tokens[word], fill(context, none))))], PAIR)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(found.bounds)),
                 *(pa.array(np.bincount(text, values, rows)) for values in (np.append(known, 0)[b], np.append(base, 0)[b], score)),
                 pa.ListArray.from_arrays(pa.array(ends), keys)], ["id", "n_tokens", "known", "base", "score", "others"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, known double, base double, score double, others array<struct<a: int, b: int, first: string, second: string>>"
    scored = stored(rows.mapInArrow(task, schema).withColumn("row", F.monotonically_increasing_id()))
    size, zero = F.lit(len(words)), F.lit(0.0)
    parts = [seated.filter(~in_memory).select(*PAIR, zero.alias("known"), zero.alias("base"), F.col("gain").alias("score")),
             rare.select(F.lit(-1).alias("a"), size.alias("b"), F.lit("").alias("first"), F.col("word").alias("second"),
                         (F.col("n") > 0).cast("double").alias("known"),
                         F.log10((F.col("n") + 1) / F.lit(tokens + distinct + 1)).alias("base"), F.log10("chance").alias("score")),
             rare.select(size.alias("a"), F.lit(-1).alias("b"), F.col("word").alias("first"), F.lit("").alias("second"),
                         zero.alias("known"), zero.alias("base"), F.log10("backoff").alias("score"))]
    others = (scored.select("row", F.inline("others")).join(reduce(DataFrame.unionByName, parts), PAIR).groupBy("row")
              .agg(*(F.sum(part).alias(f"more_{part}") for part in ("known", "base", "score"))))
    total = {part: F.col(part) + F.coalesce(F.col(f"more_{part}"), F.lit(0)) for part in ("known", "base", "score")}
    return scored.join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", F.round(total["known"]).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), total["base"].alias("base_score"), total["score"].alias("score"))
