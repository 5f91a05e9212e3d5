"""Aligned tokens against a walk along both lists, with the vocabularies' own libraries."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tokoshield.llm import token_alignment, tokens

ODD = [None, "", " ", "a", "<|endoftext|> </s><s>", "é😀 b\n\n c  ", "w▁x", "a\x00b", "１２ ﬁ ﷺ", "\t\ttab", "don't  DON'T", "long " * 9000]


def byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies print each byte as one character: printable ones as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def walk(text: str | None, byte_level, pieces, alphabet) -> tuple[list, list, list, list]:
    """Ids of both vocabularies, linked pairs and groups of one text."""
    a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = pieces.encode(text) if text else []
    spelt_a = [bytes(alphabet[c] for c in byte_level.id_to_token(i)) for i in a]
    spelt_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(spelt_a) != f" {text}".encode() or b"".join(spelt_b) != f" {text}".encode():
        return [], [], [], []
    owner_a, owner_b = ([n for n, token in enumerate(side) for _ in token] for side in (spelt_a, spelt_b))
    met = sorted(set(zip(owner_a, owner_b)))
    groups, start = [], (0, 0)
    for at in range(1, len(owner_a) + 1):
        ends = at == len(owner_a) or owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]
        if ends:
            stop = owner_a[at - 1] + 1, owner_b[at - 1] + 1
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), start, stop)))
            start = stop
    return a, b, [(a[i], b[j]) for i, j in met], groups


@pytest.mark.parametrize("in_memory", [token_alignment.IN_MEMORY, 300])
def test_alignment(spark, corpus, texts, in_memory):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    texts = texts | dict(enumerate(ODD, 1000))
    rows = corpus.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(ODD, 1000)), "doc_id long, text string"))
    walked = {i: walk(text, byte_level, pieces, byte_alphabet()) for i, text in texts.items()}
    counts = Counter(pair for _, _, pairs, _ in walked.values() for pair in pairs)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for b in {b for _, b in counts}}
    expected = {i: (len(a), len(b), len(groups), len(pairs), sum(counts[p] == highest[p[1]] for p in pairs),
                    sum(counts[p] for p in pairs), ";".join(groups)) for i, (a, b, pairs, groups) in walked.items()}
    found = token_alignment.align(rows.withColumn("a", F.lit(0)), tokens.vocabulary_file(), token_alignment.piece_model(), in_memory=in_memory)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected


def test_empty_table(spark, corpus):
    assert token_alignment.align(corpus.limit(0), tokens.vocabulary_file(), token_alignment.piece_model()).count() == 0


def test_tasks_receive_few_texts_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    rows, before = spark.range(0, 3_000, 1, 1), spark.conf.get(token_alignment.BATCH_SETTING)
    with token_alignment.small_batches(spark):
        received = [row.n for row in rows.mapInArrow(sizes, "n long").collect()]
    assert sum(received) == 3_000 and max(received) == token_alignment.BATCH_ROWS
    assert spark.conf.get(token_alignment.BATCH_SETTING) == before
