"""Prefix tree, vector forest, spelling trie and call ordering against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from thermograph.llm import neighbours, prefixes, spellings, tool_calls

TURNS = "conv_id long, turn int, role string, text string, id string"


def tree_rows(spark, rows, **options):
    turns = prefixes.numbered_turns(spark.createDataFrame(rows, TURNS))  # "id" is an extra column here
    convs = turns.select("conv_id").union(spark.createDataFrame([(99,)], "conv_id long")).distinct()
    return [tuple(r) for r in prefixes.prefix_tree(turns, convs, **options).collect()]


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, n = children[node], len(members[node])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((n - 1) * len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, n, len(below), leaves[node],
            saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("turns_per_range", [3, 50_000])
def test_prefix_tree_equals_a_plain_one(spark, turns_per_range):
    # The turns are made up for the test.
    draw = random.Random(5)
    conversations = {c: tuple((draw.choice("ua"), draw.choice(["é", "bb", "ccc"])) for _ in range(draw.randrange(6))) for c in range(60)}
    conversations |= {c: (("u", "same"), ("a", "")) for c in range(990, 1012)} | {99: ()}
    rows = [
        (c, i if i else None, role, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]
    conversations = {c: t for c, t in conversations.items() if t or c == 99}
    assert sorted(tree_rows(spark, rows, turns_per_range=turns_per_range), key=str) == sorted(plain_tree(conversations), key=str)


def test_prefix_tree_of_a_long_conversation_and_of_none(spark):
    got = tree_rows(spark, [(1, i, "u", str(i), None) for i in range(3000)])
    assert len(got) == 3001 and max(r[1] for r in got) == 3000
    empty = spark.createDataFrame([], TURNS)
    turns = prefixes.numbered_turns(empty)
    assert prefixes.prefix_tree(turns, turns.select("conv_id")).count() == 0


def exact(vectors, query, k):
    scores = [(-float(np.dot(np.float64(v), np.float64(vectors[query]))), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(scores)[:k]]


@pytest.mark.parametrize("kind", ["far", "close", "long"])
def test_nearest_vectors_are_found(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "ROWS", 700)  # several blocks
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((2000, 24))
    if kind == "close":
        vectors = vectors[draw.integers(0, 100, 2000)] + 0.05 * vectors
    if kind == "long":
        vectors *= draw.uniform(0.1, 5, (2000, 1))
    vectors = dict(enumerate(vectors.astype(np.float32)))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    got = neighbours.nearest_vectors(frame, frame.where("vec_id % 40 = 0"), k=10).collect()
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(float(np.dot(np.float64(vectors[r.vec_id]), np.float64(vectors[r.query_id]))), abs=1e-9)
    assert len(found) == 50 and all(len(f) == 10 for f in found.values())
    hits = sum(len(set(f) & set(exact(vectors, q, 10))) for q, f in found.items())
    assert hits >= 0.9 * 500


def test_odd_vectors_take_no_part(spark):
    rows = [
        (0, [1.0, 0.0], 1), (1, [0.0, 0.0], 1), (2, None, 1), (3, [float("nan"), 1.0], 1), (4, [None, 1.0], 1), (5, [], 1),
        (6, [2.0, 0.0], 1), (7, [2.0, 0.0], 1), (8, [-1.0, 5.0], 1), (9, [1.0, 1.0, 1.0], 1), (None, [9.0, 9.0], 1),
        (10, [float("inf"), 1.0], 1),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = neighbours.nearest_vectors(frame, frame, k=2)
    assert {tuple(r) for r in got.where("query_id IN (0, 9, 1)").collect()} == {(0, 1, 6, 2.0), (0, 2, 7, 2.0)}
    assert neighbours.nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def test_spellings_equal_a_search_through_all_edits(spark):
    draw = random.Random(2)
    letters = "abeqtuéÿ"
    counts = {"".join(draw.choices(letters, k=draw.randrange(1, 6))): draw.randrange(1, 200) for _ in range(1500)}
    counts |= {"x" * 300: 7, "x" * 299: 70, "x" * 301: 70}
    got = spellings.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    forms = {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters + "x") if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 5 * n else None, len(near))
    assert len(got) == len(counts)
    for r in got:
        root = r.word
        while forms[root][0]:
            root = forms[root][0]
        assert (r.form, r.n_near, r.root, r.n) == (*forms[r.word], root, counts[r.word])
        assert r.form_n == (counts[r.form] if r.form else None)
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spellings, "_WINDOW", 5)
    rows = [(1, "Straße ÉTÉ-été x×y ŝabc ABC", None), (2, None, None), (None, "abc", None)]
    got = spellings.count_words(spark.createDataFrame(rows, "doc_id long, text string, word string"), 1, 1).collect()
    assert {r.word: r.n for r in got} == {"straße": 1, "ÉtÉ": 1, "été": 1, "x×y": 1, "abc": 3}


def test_calls_are_ordered_like_a_plain_sort(spark):
    draw = random.Random(3)
    calls = {("long", f"c{i}"): [f"c{i - 1}"] if i else [] for i in range(1000)}
    for g in range(40):
        size = draw.randrange(1, 12)
        for i in range(size):  # every third graph may have circles and calls that don't exist
            others = range(size + 1) if g % 3 == 0 else range(i)
            calls[f"g{g}", f"c{i}"] = [f"c{j}" for j in draw.sample(others, min(len(others), draw.choice([0, 1, 1, 2, 3])))]
    steps, before = {}, -1
    while len(steps) > before:
        before = len(steps)
        for (conv, call), after in calls.items():
            if all((conv, other) in steps for other in after):
                steps[conv, call] = 1 + max((steps[conv, other] for other in after), default=-1)
    frame = spark.createDataFrame([(*key, after) for key, after in calls.items()], "conv_id string, call_id string, after array<string>")
    assert {(r.conv_id, r.call_id): r.step for r in tool_calls.ordered_steps(frame).collect()} == steps


def test_json_numbers():
    assert tool_calls.canonical(tool_calls.parsed('{"b": 1.0, "a": 1.5}')) == '{"a":1.5,"b":1}'
    for text in ("NaN", "[Infinity]", "1e999"):
        with pytest.raises(ValueError):
            tool_calls.parsed(text)
