"""Secrets, fingerprints, languages, page texts and tool calls on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from thermograph.llm import languages, pages, secrets, syncmers, tool_calls


def _der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_structure(spark):
    # All credentials are made up for the test.
    key = _der(0x30, _der(2, b"\0") + _der(2, b"\x55" * 120) + _der(2, b"\1\0\1"))
    coded = base64.b64encode(key).decode()
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    rows = [
        (0, None), (1, ""), (2, 'Password : "abcdef", token=short'), (3, f"é AKIA{'A1' * 8} {'0a' * 12}"), (4, f"see {coded} end"),
        (5, "see " + "Abcd" * 40), (6, f"x {header}.e30abc.c2lnbmF0dXJl"), (7, key.hex()),
        (8, f"-----BEGIN PRIVATE KEY-----\n{coded[:64]}\n{coded[64:]}\n-----END PRIVATE KEY-----"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = docs.select("doc_id", secrets.joined_spans(secrets.secret_spans(F.col("text"))).alias("s"), secrets.redacted(F.col("text")).alias("r"))
    got = {r.doc_id: (r.s, r.r) for r in spans.collect()}
    assert got[0] == ("", None) and got[1] == ("", "") and got[5] == ("", rows[5][1])
    assert got[2][0] == "assign:0:18" and got[3][0] == "access:2:22,hex:23:47"
    assert got[4] == (f"key:4:{4 + len(coded)}", "see [REDACTED] end")
    assert got[6][0].startswith("signed_token:2:") and "key:0:" in got[7][0] and got[8][0].startswith("private_key:0:")


def test_public_keys_and_signatures_are_no_secrets():
    # All keys are made up for the test.
    number, name, bits = _der(2, b"\x55" * 64), _der(0x30, _der(6, b"\x2a\x03")), _der(3, b"\0" + b"\x55" * 64)
    ssh = b"".join(len(part).to_bytes(4, "big") + part for part in (b"ssh-ed25519", b"\x55" * 32))
    public = [number * 2, name + bits, _der(0x30, number) + name + bits, number * 3]
    for data in (ssh, *(_der(0x30, body) for body in public)):
        assert secrets.find_secrets(f"see {base64.b64encode(data).decode()} end") == []
    octets, version = _der(4, b"\x55" * 40), _der(2, b"\0")
    for body in (version + name + octets, _der(2, b"\1") + octets, name + octets, version + number * 8):
        assert [s[0] for s in secrets.find_secrets(f"see {base64.b64encode(_der(0x30, body)).decode()} end")] == ["key"]


def test_signed_tokens_behind_other_characters_and_in_long_runs():
    # Made-up tokens for the test.
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    token = f"{header}.e30.c2ln"
    assert secrets.find_secrets(f"a.b.x{token}.{token}") == [("signed_token", 5, 5 + len(token)), ("signed_token", 6 + len(token), 6 + 2 * len(token))]
    begun = time.perf_counter()
    assert secrets.find_secrets("eyJ" * 400_000) == []
    assert time.perf_counter() - begun < 5


def test_fingerprints_compare_each_document_with_its_successor(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n)) for n in (80, 200, 3, 120)]
    rows = [*enumerate([*texts, None, "", texts[1]]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS run", "1 AS place")
    got = {r.doc_id: r for r in syncmers.compare_neighbours(docs).collect()}
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    assert got[1].fingerprint == got[6].fingerprint != got[0].fingerprint
    assert got[1].near_edited > 0.5 and got[1].near_next < 0.1
    assert syncmers.compare_neighbours(docs.where("false")).count() == 0


def test_languages_are_found_a_few_megabytes_at_a_time(spark):
    models = {"en": np.full(1 << 16, -11.0, np.float32)}

    @F.pandas_udf("string")
    def batch_size(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: f"{len(pages)} {page[:9]}")

    # Made-up texts of 10 kB in one partition, 30 MB in all.
    rows = spark.range(3000, numPartitions=1).select("id", F.repeat(F.lit("some words"), 1000).alias("page"))
    empty = [F.lit("").alias(name) for name in ("declared", "suffix", "host")]
    found = languages.identify(rows.select("id", batch_size("page").alias("text"), *empty), models)
    sizes = rows.select(F.xxhash64(F.lit("3000 some word")).alias("text_id")).limit(1)
    assert found.count() == 3000
    assert found.join(sizes, "text_id").count() == 0  # no batch held all of them


def test_languages_of_held_out_texts(spark):
    words = {"aa": ["thing", "with", "that", "shore"], "bb": ["über", "nicht", "schön", "zwei"]}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(120) for lang in words]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    models = languages.learn_models(table.where("id < 60"))
    evidence = table.where("id >= 60").selectExpr("id", "text", "lang", "'' AS declared", "null AS suffix", "lang AS host")
    odd = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 !", "aa")], "id long, text string, lang string")
    got = languages.identify(evidence, models).collect()
    truth = {(r.id, r.text_id) for r in evidence.select("id", F.xxhash64("text").alias("text_id")).collect()}
    assert len(got) == 120 and {(r.id, r.text_id) for r in got} == truth and all(r.accepted for r in got)
    texts = {r.text_id: r.lang for r in evidence.select(F.xxhash64("text").alias("text_id"), "lang").collect()}
    assert sum(r.language == texts[r.text_id] for r in got) > 117
    odd = odd.selectExpr("id", "text", "null AS declared", "null AS suffix", "null AS host")
    assert [(r.language, r.accepted) for r in languages.identify(odd, models).collect()] == [(None, False)] * 3


def test_foreign_and_garbled_texts_have_no_language(spark):
    english = (
        "the people of the town came down to the river in the morning and they talked about the weather and the price of "
        "bread while their children played near the old bridge where the boats were waiting for the men who would go out "
        "to sea again before the end of the day and come back with fish for all the houses on the hill"
    ).split()
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(english, k=40)), "en") for i in range(300)]
    models = languages.learn_models(spark.createDataFrame(rows, "id long, text string, lang string"))
    texts = [
        "The children came back to the town and talked about the boats on the river.", "In the morning the men go out.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)),  # garbled on purpose for the test
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    evidence = table.selectExpr("id", "text", "'en' AS declared", "null AS suffix", "null AS host")
    got = {r.id: (r.language, r.accepted) for r in languages.identify(evidence, models).collect()}
    assert got == {i: ("en", True) if i < 2 else (None, False) for i in range(len(texts))}


def test_page_text_leaves_the_furniture_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header><h1>Site</h1></header>"
        "<div id='menu'><a>Home</a></div><div class='content'><h1>Head</h1><p>One two three\n four five <b>six</b>seven."
        "<p>More&nbsp;text &lt;here&gt; for you all.</p><div class='advert'>Buy now</div><ul><li>One item is here</ul></div>"
        "<div id='comments'><p>A long and very nice comment by a reader</p></div><footer>Imprint</footer></body></html>"
    )
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p>unclosed"), (5, "u", "<!-- never ends")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text")
    got = {r.page_id: r.text for r in pages.extract(table, pages.learn_weights(table)).collect()}
    assert got[1] == "Head\nOne two three four five sixseven.\nMore text <here> for you all.\nOne item is here"
    assert (got[2], got[3], got[4], got[5]) == ("", "", "unclosed", "")


def test_layout_names_around_an_article_do_not_hide_it():
    text = "<p>One two three four five six seven.</p>"
    shown = [
        f"<body class='single has-sidebar'>{text}</body>", f"<article class='post comments-open'>{text}</article>",
        f"<main id='search'>{text}</main>", f"<div class='with-sidebar'><article>{text}</article></div>",
        f"<form id='page'><main>{text}</main></form>", f"<head><title>T</title><body>{text}</body>",
    ]
    assert [pages.content(p, pages.PRIOR) for p in shown] == ["One two three four five six seven."] * len(shown)
    hidden = [f"<ol class='comment-list'><article>{text}</article></ol>", f"<aside><article>{text}</article></aside>"]
    assert [pages.content(p, pages.PRIOR) for p in hidden] == ["", ""]


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    # Calls and results are made up for the test.
    schemas = {"add": {"type": "object", "properties": {"b": {"type": "integer"}}, "required": ["b"]}}
    calls = [
        (1, "c", "add", '{"b": 1, "a": 2}', ["b"]), (1, "b", "add", '{"b":1}', ["a"]), (1, "a", "add", '{"b":"x"}', None),
        (1, "d", "add", "{}", ["e"]), (1, "e", "add", "{}", ["d"]), (2, "a", "other", "no json", []), (2, None, "add", "{}", []),
        (2, "b", "add", '{"b":1}', ["missing"]), (2, "c", "add", '{"b":1}', []), (1, "c", "add", '{"b": 1, "a": 2}', ["b"]),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after array<string>")
    results = spark.createDataFrame([(1, "c", "3"), (1, "b", "2"), (2, None, "x")], "conv_id long, call_id string, content string")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.step, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "invalid"), (1, "b"): (1, "ok"), (1, "c"): (2, "ok"), (1, "d"): (None, "cyclic"),
        (1, "e"): (None, "cyclic"), (2, "a"): (0, "unknown_tool"), (2, "b"): (None, "cyclic"), (2, "c"): (0, "unanswered"),
    }
    assert got[1, "c"].message == (
        '[{"role":"assistant","tool_calls":[{"arguments":{"a":2,"b":1},"id":"c","name":"add"}]},'
        '{"content":"3","role":"tool","tool_call_id":"c"}]'
    )
