"""Packing and token files against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from thermograph.llm import packing, token_files, tokens

TEXTS = [
    None, "", " ", "One word.", "two  spaces and\ttabs \n next,line.\n\nNew paragraph. ", "dots... and,commas, e.g. 3.14",
    "<|endoftext|> is text here", "a\x01b \x01 c", "no break  wide 　 spaces", "é́ combining ́x",
    "日本語 テキスト。 it's we'll I'D", "x" * 5000, "long text, " * 3000,
]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "clashing", 1) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clashing", 1), (None, "no id", "", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, pack int")


def _ids(name, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_packed_pieces_hold_every_id_once_without_gaps(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.cut_documents(docs, path)).collect()
    encode = _ids("word_bpe_49k.json", 1)
    want = []
    for doc in docs.collect():
        ids = encode(doc.text)
        want += [(str(doc.doc_id), s, np.array(ids[s : s + 2048], "<u4").tobytes()) for s in range(0, len(ids), 2048)]
    assert sorted((str(r.doc_id), r.start, bytes(r.ids)) for r in rows) == sorted(want)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and sorted(filled) == list(range(len(filled)))


def test_places_are_found_without_shuffling_the_ids(spark):
    draw = random.Random(2)
    rows = [(i, draw.randint(1, 9), bytes([i % 256])) for i in range(2000)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long, ids binary").repartition(7), max_tokens=16)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan
    found = packed.collect()
    assert sorted((r.doc_id, r.length, bytes(r.ids)) for r in found) == rows
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 16 and sorted(filled) == list(range(len(filled)))


def test_patterns_place_every_length_with_little_padding():
    rng = random.Random(1)
    histogram = {n: rng.randrange(1, 400) for n in range(1, 101)}
    patterns = packing.packing_patterns(histogram, 100)
    placed = dict.fromkeys(histogram, 0)
    for count, content in patterns:
        assert sum(n * k for n, k in content) <= 100
        for n, k in content:
            placed[n] += count * k
    assert placed == histogram
    assert sum(n * c for n, c in histogram.items()) > 0.95 * 100 * sum(count for count, _ in patterns)


def test_assembled_sequences_are_padded(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(packing.cut_documents(docs.limit(5), path))
    for row in packing.sequences(packed).collect():
        assert len(row.ids) == 4 * 2048 and sum(row.lengths) == row.n_tokens


def test_numbers_of_removed_pieces_are_not_packed_by(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(docs.coalesce(1), path).where("start > 0 OR doc_id <> 0")
    with pytest.raises(ValueError, match="drop"):
        packing.pack(pieces)
    assert packing.pack(pieces.drop(*packing.NUMBERS)).count() == pieces.count()


def test_no_documents_give_no_sequences(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(packing.cut_documents(docs.where("false"), path)).count() == 0


def test_token_files_give_back_all_documents_in_order(spark, docs, scratch):
    name = "byte_bpe_50k.json"
    token_files.write_token_files(docs, f"{scratch}/files", os.path.join(os.environ["TOKENIZER_DIR"], name), length=64)
    rows = token_files.with_global_start(token_files.read_token_files(spark, f"{scratch}/files")).collect()
    encode, start = _ids(name, 0), 0
    want = sorted((-1 if d.doc_id is None else d.doc_id, zlib.crc32(np.array(encode(d.text), "<u4"))) for d in docs.collect())
    rows = sorted(rows, key=lambda r: r.start)
    assert [(-1 if r.doc_id is None else r.doc_id, zlib.crc32(bytes(r.ids))) for r in rows] == want
    for row in rows:
        assert row.start == start and len(row.ids) == 4 * row.n_tokens
        start += row.n_tokens


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_letters_share_calls_and_keep_their_ids(vocabulary):
    coder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    library, given = coder.tokenizer, []

    class Counted:
        def __getattr__(self, name):
            def call(texts, **options):
                given.extend(texts)
                return getattr(library, name)(texts, **options)

            return call

    coder.tokenizer = Counted()
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeXYZ", k=draw.randint(1, 12))) for _ in range(3000)]
    text = " ".join(words) + " it's 0 a0 00b x-0 caf\u00e9 0.5, end."
    (_, ids, bounds), = coder.encode(pa.array([text, None, "0"]), 1)
    expected = [library.encode(t, add_special_tokens=False).ids + [1] for t in (text, "", "0")]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected
    assert len(given) < 100


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_accents_and_marks_after_words_cost_no_calls_of_their_own(vocabulary):
    coder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))
    library, given = coder.tokenizer, []

    class Counted:
        def __getattr__(self, name):
            def call(texts, **options):
                given.extend(texts)
                return getattr(library, name)(texts, **options)

            return call

    coder.tokenizer = Counted()
    draw = random.Random(6)
    # Made-up words, many of them with marks behind them.
    words = ["".join(draw.choices("abc\u00e9\u00fc\u00d1\u00df", k=draw.randint(1, 12))) for _ in range(3000)]
    text = " ".join(w + draw.choice(["", "", "!!", "$$$", ")", "-x", "]{", "'s", "=\u0338"]) for w in words[:2000])
    text += " " + " ".join(w + draw.choice(["", "&&&", ":", "?"]) for w in words[2000:])
    (_, ids, _), = coder.encode(pa.array([text]), 1)
    assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, 1]
    assert len(given) < 400
