import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import packing, token_counts
from quarry.llm.tokens import Encoder, tokenizer_path

ODD = ["", "One  two\n\tTHREE!!", "it's 's<|endoftext|>x y", "a\x0bb\x0cc\x1cd\x85e", "é ̈x İI ΑΣ ΑΣΑ", "'ll 've x'", "\x00 a", "naïve 123 …", "日本語 text", "end. end.. é. …. x'. a!s \".,\" <|endoftext|>. 7% %7%"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_ids_are_those_of_the_library(name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        want = SentencePieceProcessor(model_file=path).encode(ODD)
    else:
        from tokenizers import Tokenizer
        want = [e.ids for e in Tokenizer.from_file(path).encode_batch(ODD, add_special_tokens=False)]
    mine = Encoder(path)
    assert mine.by_word == (name == "word_bpe_49k.json")
    assert [np.frombuffer(x, "<u4").tolist() for x in mine.packed([t.encode() for t in ODD])] == want


def library_ids(texts):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(tokenizer_path())
    return [e.ids for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_and_cache(spark, scratch):
    texts = ODD + [None, ODD[1], "many " * 3000]
    df = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, digest binary")
    want = [(i, len((t or "").encode()), len(ids), len(ids) > 2048) for (i, t), ids in zip(enumerate(texts), library_ids(texts))]
    assert sorted(tuple(r) for r in token_counts.count_tokens(df, scratch).collect()) == want
    stored = spark.read.parquet(os.path.join(scratch, "*"))
    assert stored.count() == len({t or "" for t in texts})
    more = df.union(spark.createDataFrame([(99, "new text", b"")], df.schema))
    assert token_counts.count_tokens(more, scratch).count() == len(texts) + 1
    assert spark.read.parquet(os.path.join(scratch, "*")).count() == len({t or "" for t in texts}) + 1
    assert token_counts.count_tokens(df.limit(0), scratch).count() == 0


def check_packing(rows, texts, room):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for (i, _), ids in zip(enumerate(texts), library_ids(texts)):
        ids, at = np.array([*ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at: at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for s in sequences.values():
        at = 0
        for r in sorted(s, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= room
    return sum(r.length for r in rows) / (room * len(sequences))


def test_packing_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 30)
    texts = ODD * 12 + [None, "many " * 700]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    assert check_packing(packing.pack_sequences(df, room=64).collect(), texts, 64) > 0.9
    assert packing.pack_sequences(df.limit(0)).count() == 0


def test_large_ids_survive_next_to_a_null_one(spark):
    ids = [2**62 + i for i in range(30)] + [None]
    df = spark.createDataFrame([(i, "some words") for i in ids], "doc_id long, text string")
    assert {r.doc_id for r in packing.pack_sequences(df).collect()} == set(ids)


def test_first_fit_matches_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 50, 300)
    free, want = [], np.zeros(300, int)
    for i in np.argsort(-lengths, kind="stable"):
        b = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
        free += [50] * (b == len(free))
        free[b] -= lengths[i]
        want[i] = b
    assert (packing.first_fit_decreasing(lengths, 50)[0] == want).all()


def test_query_on_documents(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(rows)))
    assert check_packing(packing.packed_documents(spark, root).collect(), [r.text for r in rows], 2048) > 0.97
    assert token_counts.document_token_counts(spark, root).count() == len(rows)
