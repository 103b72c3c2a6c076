"""Near duplicates, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random

import pytest

from thermograph.llm import benchmarks, near_duplicates, repeated_lines


def _texts(seed):
    """Made-up documents for the test: loose copies of a few bases, short ones, and odd ones."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(400)]
    texts = [None, "", " \t ", "one", "ONE", "one two", "A b", "a B"]
    for _ in range(4):
        base = rng.choices(words, k=rng.choice([6, 30, 150]))
        for _ in range(12):
            copy = [rng.choice(words) if rng.random() < 0.04 else w for w in base]
            texts.append(" ".join(copy))
    return texts + [rng.choice(texts) for _ in range(6)]


@pytest.mark.parametrize("words", [2, 5])
def test_components_equal_those_of_all_pairs(spark, words):
    texts = _texts(words)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        n = min(words, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS node", "1 AS n")
    got = near_duplicates.near_duplicates(docs, words=words).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)
    ]


def test_a_text_longer_than_one_window_hashes_like_its_words(monkeypatch):
    text = " ".join(f"word{i}  x" for i in range(300)) + "y" * 500
    whole = near_duplicates.word_hashes(text)
    monkeypatch.setattr(near_duplicates, "_WINDOW", 100)
    assert (near_duplicates.word_hashes(text) == whole).all() and len(whole) == 600


def test_repeated_lines_stay_only_where_they_are_first(spark):
    line = "This line of more than eight words stands in several documents."
    rows = [(2, f"Own.\n{line}\nEnd."), (1, f"{line}\n{line.upper()}"), (3, None), (4, ""), (None, line), (5, "Short.\nShort.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS digest")
    got = {r.doc_id: (r.text, r.removed) for r in repeated_lines.remove_repeated(docs).collect()}
    assert got[1][0] == line + "\n" and got[2][0] == "Own.\nEnd." and got[None][0] == ""
    assert got[3] == (None, None) and got[4] == ("", None) and got[5] == ("Short.\nShort.", None)
    assert [tuple(s) for s in got[2][1]] == [(5, 5 + len(line), 1)]


def test_passages_go_to_the_word_wherever_they_begin(spark):
    # All texts are made up for the test.
    rng = random.Random(4)

    def words(n, end=""):
        return " ".join("".join(rng.choices("abcdefgh", k=6)) + end for _ in range(n))

    amid, loud, short, own = words(60), words(70, "!!"), words(40), [words(30) for _ in range(8)]
    rows = [
        (1, f"{own[0]} {amid} {own[1]}"), (2, f"{own[2]} {amid} {own[3]}"), (3, f"{own[4]} {loud}"), (4, f"{loud} {own[5]}"),
        (5, f"{own[6]} {short} x"), (6, f"{own[7]} {short} y"), (7, "so " * 64), (None, amid),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_lines.remove_repeated(docs, "sentence", passage_words=50).collect()}
    assert all(got[i].text == rows[i - 1][1] for i in (1, 3, 5, 6))
    assert got[2].text == f"{own[2]} {own[3]}" and got[4].text == own[5] and got[None].text == ""
    assert [tuple(s) for s in got[2].removed] == [(len(own[2]) + 1, len(own[2]) + 1 + len(amid), 1)]
    assert got[7].text == "so "


def test_texts_are_cut_into_units_once(spark, monkeypatch):
    made, cut = spark.sparkContext.accumulator(0), repeated_lines._digests

    def counted(*given):
        def count(batches):
            for batch in batches:
                made.add(batch.num_rows)
                yield batch

        units = cut(*given)
        return units.mapInArrow(count, units.schema)

    monkeypatch.setattr(repeated_lines, "_digests", counted)
    line = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(i, f"{line}\n{line} {i}") for i in range(10)], "doc_id long, text string")
    assert len(repeated_lines.remove_repeated(docs).where("removed IS NOT NULL").collect()) == 9
    assert made.value == 20


def test_items_are_found_with_edits_and_nowhere_else(spark):
    rng = random.Random(5)

    def text(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))

    items = [(i, text(40)) for i in range(5)] + [(9, None), (8, "too short")]
    edited = list(items[1][1].upper())
    for at in (20, 70, 120):
        edited[at] = "#"
    del edited[50]
    rows = [(0, text(300)), (1, text(90) + " " + items[0][1] + " " + text(50)), (2, text(9) + "".join(edited)), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (300, 2_000_000):
        got = {(r.doc_id, r.item_id): r for r in benchmarks.find_items(docs, bench, block_characters=size).collect()}
        assert set(got) == {(1, 0), (2, 1)}
        exact = got[1, 0]
        assert rows[1][1][exact.start : exact.end] == items[0][1] and exact.edits == 0
        assert got[2, 1].edits == 4
    assert benchmarks.find_items(docs, bench.where("false")).count() == 0
