"""The trie of conversation prefixes: which conversations begin alike, and what that saves.

Distinct turns are numbered, so a conversation is a sequence of numbers, and equal
conversations are one sequence with a count. Sequences are dealt out in ranges of
their order. Each range is a ternary search tree, filled from the median outwards
so that it stays balanced; one pass from its last node to its first adds up
members, leaves and savings. Only nodes on the first and the last sequence of a
range can go on in another one: these boundary nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.llm.shared import stored

CHUNK = 1000
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_ROOT = hashlib.blake2b(b"", digest_size=16).digest()
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = (
    "path binary, parent binary, boundary boolean, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, size long"
)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``id`` (equal for equal turns) and ``size`` (UTF-8 bytes of the text).

    Null roles and texts are empty. Turns are ordered by number, null first, and
    those of one number by role and text.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    # The length keeps role and text apart.
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"), digest.alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    rows = stored(rows.select("conv_id", "digest", "size", (F.row_number().over(order) - 1).alias("place")), "turns")
    known = stored(rows.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("id")), "turn-ids")
    return rows.join(known, "digest").select("conv_id", "place", "id", "size")


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns with the number, the smallest and a checksum of its conversations."""
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "id", "size"))).alias("found"))
    whole = conversations.join(whole, "conv_id", "left").select(
        "conv_id", F.coalesce("found.id", F.array().cast("array<long>")).alias("ids"),
        F.coalesce("found.size", F.array().cast("array<long>")).alias("sizes"),
    )
    # Ids are joined in chunks of neighbouring ones first, so a sequence that many share is no heavy group.
    chunks = whole.groupBy("ids", F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("convs"),
        F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"),
    )
    joined = F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "convs")))["convs"], ",")
    return chunks.groupBy("ids").agg(
        F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"),
        F.sha2(joined, 256).alias("ends_sha256"),
    )


def _medians(count: int) -> Iterator[int]:
    """All positions below ``count``, the middle of every stretch before its halves."""
    stretches = [(0, count)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(low, middle), (middle + 1, high)]


class PrefixTree:
    """Ternary search tree: every node has a turn, smaller and larger siblings, and its first child.

    Node 0 is the root. A node always stands behind its parent.
    """

    def __init__(self) -> None:
        self.turn, self.size, self.smaller, self.larger, self.child = [0], [0], [0], [0], [0]
        self.parent, self.depth = [-1], [0]

    def _new(self, turn: int, size: int, parent: int) -> int:
        for column, value in (
            (self.turn, turn), (self.size, size), (self.smaller, 0), (self.larger, 0), (self.child, 0),
            (self.parent, parent), (self.depth, self.depth[parent] + 1),
        ):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """The nodes on the way of ``turns``, the root included."""
        way = [0]
        for turn, size in zip(turns, sizes):
            links, at = self.child, way[-1]
            while links[at]:
                at = links[at]
                if self.turn[at] == turn:
                    break
                links = self.smaller if turn < self.turn[at] else self.larger
            else:
                links[at] = at = self._new(turn, size, way[-1])
            way.append(at)
        return way


def _subtree(size: int, sums: list[int]) -> None:
    """Completes a node whose children are added up."""
    sums[2] += not sums[1]
    sums[3] += (sums[0] - 1) * size


def _range(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All nodes of one range of sequences; boundary nodes hold only what is theirs alone."""
    found = [part for part in parts if len(part)]
    if not found:
        return
    rows = pd.concat(found, ignore_index=True)
    order = sorted(range(len(rows)), key=lambda i: rows["ids"][i].tolist())
    tree, ends, boundary = PrefixTree(), {}, {0}
    for middle in _medians(len(order)):
        i = order[middle]
        way = tree.insert(rows["ids"][i].tolist(), rows["sizes"][i].tolist())
        ends[way[-1]] = i
        if middle in (0, len(order) - 1):
            boundary.update(way)

    count = len(tree.turn)
    paths: dict[int, bytes] = {0: _ROOT}
    for node in sorted(boundary - {0}):
        paths[node] = hashlib.blake2b(paths[tree.parent[node]] + tree.turn[node].to_bytes(8, "little"), digest_size=16).digest()
    sums = [[0] * len(_SUMS) for _ in range(count)]
    least: list[int | None] = [None] * count
    for node in range(count - 1, -1, -1):
        if node in ends:
            sums[node][0] += int(rows["n"][ends[node]])
            first = int(rows["conv_id"][ends[node]])
            least[node] = first if least[node] is None else min(first, least[node])
        if node in boundary:
            continue
        _subtree(tree.size[node], sums[node])
        above = sums[tree.parent[node]]
        for i, value in enumerate((sums[node][0], 1, *sums[node][2:])):
            above[i] += value
        least[tree.parent[node]] = min(x for x in (least[node], least[tree.parent[node]]) if x is not None)
    columns: dict[str, list[Any]] = {
        "path": [paths.get(node) for node in range(count)],
        "parent": [paths.get(parent) for parent in tree.parent],
        "boundary": [node in boundary for node in range(count)],
        "conv_id": least, "depth": tree.depth,
        "parent_conv_id": [None if parent in boundary or parent < 0 else least[parent] for parent in tree.parent],
        **{name: [s[i] for s in sums] for i, name in enumerate(_SUMS)},
        "ends_sha256": [rows["ends_sha256"][ends[node]] if node in ends else _NO_ENDS for node in range(count)],
        "size": tree.size,
    }
    for at in range(0, count, 100_000):
        yield pd.DataFrame({name: pd.Series(column[at : at + 100_000], dtype=object) for name, column in columns.items()})


def _merged(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Boundary nodes of all ranges, each once and complete."""
    found = [part for part in parts if len(part)]
    if not found:
        return
    rows = pd.concat(found, ignore_index=True)
    nodes: dict[bytes, dict[str, Any]] = {}
    for row in rows.to_dict("records"):
        node = nodes.setdefault(row["path"], row | {"sums": [0] * len(_SUMS), "least": []})
        node["sums"] = [a + int(row[name]) for a, name in zip(node["sums"], _SUMS)]
        if not pd.isna(row["conv_id"]):
            node["least"].append(int(row["conv_id"]))
        if row["ends_sha256"] != _NO_ENDS:
            node["ends_sha256"] = row["ends_sha256"]
    deepest = sorted(nodes.values(), key=lambda node: -node["depth"])
    for node in deepest:
        _subtree(int(node["size"]), node["sums"])
        node["conv_id"] = min(node["least"])
        if node["depth"]:
            above = nodes[node["parent"]]
            above["sums"] = [a + b for a, b in zip(above["sums"], (node["sums"][0], 1, *node["sums"][2:]))]
            above["least"].append(node["conv_id"])
    for node in deepest:
        node |= dict(zip(_SUMS, node["sums"]))
        node["parent_conv_id"] = nodes[node["parent"]]["conv_id"] if node["depth"] else None
    yield pd.DataFrame(deepest, dtype=object)[list(rows.columns)]


def prefix_tree(turns: DataFrame, conversations: DataFrame, turns_per_range: int = 50_000) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``place``, ``id`` and ``size`` (see
    :func:`numbered_turns`); ``conversations`` has every ``conv_id`` once, also of
    those without turns. A node of ``depth`` d stands for the first d turns of its
    ``n_convs`` members, of which ``conv_id`` is the smallest; ``parent_conv_id``
    is its parent's. ``n_leaves`` counts the childless nodes in its subtree, itself
    included, and ``saved_tokens`` sums up how many bytes of last turns need not be
    repeated there. ``ends_sha256`` is the checksum of the conversations that end
    at the node. Without conversations there are no rows.
    """
    sequences = stored(_sequences(turns, conversations), "sequences")
    total = sequences.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    ranges = max(1, -(-total // turns_per_range))
    nodes = stored(sequences.repartitionByRange(ranges, "ids").mapInPandas(_range, _NODES), "range-nodes")
    # As many rows as two sequences of each range have turns.
    merged = stored(nodes.where("boundary").coalesce(1).mapInPandas(_merged, _NODES), "boundary-nodes")

    def result(rows: DataFrame, parent: Column) -> DataFrame:
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), *_SUMS, "ends_sha256")

    parents = merged.select(F.col("path").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("NOT boundary").join(parents, "parent", "left")
    return result(inner, F.coalesce("parent_conv_id", "above")).unionByName(result(merged, F.col("parent_conv_id")))
