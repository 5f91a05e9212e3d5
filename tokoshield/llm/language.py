"""Language identification by words first, then by ever shorter pieces of words.

A word that the model knows adds, for each language, the logarithm of its frequency
there. An unknown word adds the mean over its known character 4-grams, or else
3-grams, 2-grams or single characters. The language with the largest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokoshield.llm.arrow_text import Words, split_words, text_slices

UNDETERMINED = "und"
LONGEST_GRAM = 4
#: Added to each count, so that a word seen in one language isn't impossible in another.
SMOOTHING = 0.1

#: Bytes of words of letters. Characters beyond ASCII all count as letters here.
LETTER_BYTES = np.zeros(256, bool)
LETTER_BYTES[ord("a"):ord("z") + 1] = LETTER_BYTES[128:] = True


class Grams(NamedTuple):
    codes: np.ndarray  # sorted
    scores: np.ndarray  # one row per code, one column per language


class LanguageModel(NamedTuple):
    languages: list[str]
    words: pa.Array
    scores: np.ndarray  # one row per word, one column per language
    grams: list[Grams]  # longest first


def letter_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts.cast(pa.string())), LETTER_BYTES)


def character_grams(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the words as numbers, and the word each belongs to. Each word
    has a space at either end. Characters whose codes differ by a multiple of 65536
    are taken for one another."""
    line = f" {' '.join(words.to_pylist())} "
    letters = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    blank = letters == 32
    count = len(letters) - n + 1
    if count < 1 or not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, valid = np.zeros(count, np.uint64), np.ones(count, bool)
    for i in range(n):
        codes = codes << np.uint64(16) | letters[i:i + count]
        if 0 < i < n - 1 or n == 1:  # a space can only be at the ends
            valid &= ~blank[i:i + count]
    word = np.cumsum(blank)[:count] - 1
    return codes[valid], word[valid]


def log_frequencies(counts: np.ndarray) -> np.ndarray:
    """Smoothed logarithms of the share of each row in its column."""
    counts = counts + SMOOTHING
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def train(documents: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "lang") -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, chosen by a hash
    of their id. Rows without a text or a label are left out."""
    rows = documents.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                            F.col(label_col).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    chosen = F.lit(False)
    for lang in languages:
        share = int(1_000_000 * min(1.0, per_language / sizes[lang]))
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                found = letter_words(texts).words.value_counts()
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), found.field(0),
                                                  found.field(1)], ["lang", "word", "n"])

    counts = (rows.filter(chosen).select("text", "lang").mapInArrow(task, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow().combine_chunks())
    words = pc.unique(counts["word"])
    table = np.zeros((len(words), len(languages)))
    row = pc.index_in(counts["word"], words).to_numpy()
    column = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    table[row, column] = counts["n"].to_numpy()
    grams = []
    for n in range(LONGEST_GRAM, 0, -1):
        codes, word = character_grams(words, n)
        codes, at = np.unique(codes, return_inverse=True)
        seen = np.stack([np.bincount(at, table[word, k] > 0, len(codes)) for k in range(len(languages))], axis=1) \
            if languages else np.zeros((0, 0))
        grams.append(Grams(codes, log_frequencies(seen)))
    return LanguageModel(languages, words, log_frequencies(table), grams)


def unknown_word_scores(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """For each word and language, the mean score of the longest n-grams that the model knows."""
    out = np.zeros((len(words), len(model.languages)), np.float32)
    todo = np.arange(len(words))
    for n, (known, scores) in zip(range(LONGEST_GRAM, 0, -1), model.grams):
        codes, word = character_grams(words.take(pa.array(todo)), n)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        hit = known[at] == codes if len(known) else np.zeros(len(codes), bool)
        at, word = at[hit], word[hit]
        counts = np.bincount(word, minlength=len(todo))
        found = counts > 0
        for k in range(len(model.languages)):
            total = np.bincount(word, scores[at, k], len(todo))
            out[todo[found], k] = total[found] / counts[found]
        todo = todo[~found]
    return out


def identify(documents: DataFrame, model: LanguageModel, text_col: str = "text", language_col: str = "lang_pred",
             score_col: str = "score") -> DataFrame:
    """``documents`` with the likeliest language and its probability among those learned.

    A text that is null or has no letter is "und" with score 0, and so is every text
    if nothing was learned. Columns that already have one of the two names are replaced."""
    documents = documents.drop(language_col, score_col)
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, 2 << 20):
            texts = batch.column(text_col)
            best, score = most_likely(texts, model)
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(best)), pa.array(score)],
                                             [*batch.schema.names, language_col, score_col])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
                       + [f"`{language_col}` string", f"`{score_col}` double"])
    return documents.mapInArrow(task, schema)


def most_likely(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's language and its probability."""
    best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    if not model.languages or not len(texts):
        return best, score
    found = letter_words(texts)
    coded = found.words.dictionary_encode()
    at = pc.index_in(coded.dictionary, model.words)
    unknown = at.is_null()
    scores = model.scores[pc.fill_null(at, 0).to_numpy(zero_copy_only=False)]
    scores[unknown.to_numpy(zero_copy_only=False)] = unknown_word_scores(coded.dictionary.filter(unknown), model)
    which = coded.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    totals = np.stack([np.bincount(text, scores[which, k], len(texts)) for k in range(len(model.languages))], axis=1)
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best[has_letter] = totals.argmax(axis=1)[has_letter]
    score[has_letter] = (odds.max(axis=1) / odds.sum(axis=1))[has_letter]
    return best, score


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))
