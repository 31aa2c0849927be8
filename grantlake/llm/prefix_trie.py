"""The trie of all conversations: which beginnings they share.

Conversations are sorted by their turns, so those that share a beginning are
neighbours. Each task holds a run of them and joins neighbours by union-find,
the longest shared beginnings first; every merge makes a branching node, and
the turns between two branchings become nodes with one child. Only the nodes on
the two edges of a task's tree can go on in other tasks. Those are added up by
the turns that lead to them, less what neighbouring tasks both counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from grantlake.llm.staging import saved

_DIGEST = 16  # bytes that stand for a turn
_IDS = 100_000  # conv_ids in a piece of a list of conversations

NODE = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_PARTS = (", ".join(f"{c} long" for c in NODE) + ", parent_conv_id long, ends_sha256 string, key binary, parent_key binary, "
          "ends string, part int, first binary, last binary, chars array<int>")
_SCHEMA = pa.schema([*((c, pa.int64()) for c in [*NODE, "parent_conv_id"]), ("ends_sha256", pa.string()), ("key", pa.binary()),
                     ("parent_key", pa.binary()), ("ends", pa.string()), ("part", pa.int32()), ("first", pa.binary()),
                     ("last", pa.binary()), ("chars", pa.list_(pa.int32()))])


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    n = 0
    while n < min(len(a), len(b)) and a[n : n + _DIGEST] == b[n : n + _DIGEST]:
        n += _DIGEST
    return n // _DIGEST


def _keys(path: bytes) -> list[bytes]:
    """A name for each beginning of a path, from the empty one on."""
    state = blake2b(digest_size=_DIGEST)
    keys = [state.digest()]
    for at in range(0, len(path), _DIGEST):
        state.update(path[at : at + _DIGEST])
        keys.append(state.digest())
    return keys


class _Tree:
    """Nodes of the trie of some sorted, different paths, as lists by node number."""

    def __init__(self, paths: list[bytes], chars: list[list[int]], members: list[list[int]]):
        self.depth = [len(p) // _DIGEST for p in paths]
        self.conv_id = [ids[0] for ids in members]
        self.n_convs = [len(ids) for ids in members]
        self.n_children, self.n_leaves, self.saved_tokens = ([0] * len(paths) for _ in range(3))
        self.parent = [-1] * len(paths)
        self._chars = chars
        self._path = list(range(len(paths)))  # one of the paths below each node
        top, joined = list(range(len(paths))), list(range(len(paths)))

        def find(x: int) -> int:
            while joined[x] != x:
                joined[x] = x = joined[joined[x]]
            return x

        shared = [0, *(shared_turns(a, b) for a, b in zip(paths, paths[1:]))]
        for right in sorted(range(1, len(paths)), key=lambda i: (-shared[i], i)):
            a, b = find(right - 1), find(right)
            if self.depth[top[a]] > shared[right]:
                top[a] = self._above(top[a], shared[right])
            self._attach(self._above(top[b], shared[right] + 1), top[a])
            joined[b] = a
        self.root = top[find(0)]
        if self.depth[self.root]:
            self.root = self._above(self.root, 0)
        self._close(self.root)

    def _close(self, node: int) -> None:
        """Add a node's own share, once all that belongs below it is known."""
        self.n_leaves[node] += self.n_children[node] == 0
        if self.depth[node]:
            self.saved_tokens[node] += (self.n_convs[node] - 1) * self._chars[self._path[node]][self.depth[node] - 1]

    def _attach(self, child: int, parent: int) -> None:
        self._close(child)
        self.parent[child] = parent
        self.conv_id[parent] = min(self.conv_id[parent], self.conv_id[child])
        self.n_children[parent] += 1
        for values in (self.n_convs, self.n_leaves, self.saved_tokens):
            values[parent] += values[child]

    def _above(self, node: int, depth: int) -> int:
        """The node at ``depth`` over ``node``, or itself; those between are made too."""
        while self.depth[node] > depth:
            parent = len(self.depth)
            self.depth.append(self.depth[node] - 1)
            self.conv_id.append(self.conv_id[node])
            self._path.append(self._path[node])
            self.parent.append(-1)
            for values in (self.n_convs, self.n_children, self.n_leaves, self.saved_tokens):
                values.append(0)
            self._attach(node, parent)
            node = parent
        return node


def _part_rows(paths: list[bytes], chars: list[list[int]], members: list[list[int]], part: int) -> Iterator[dict]:
    """Finished nodes of one task's tree, sums for those on its edges, and the edges themselves."""
    tree = _Tree(paths, chars, members)
    keys: dict[int, bytes] = {}
    for end in {0, len(paths) - 1}:
        node = end
        for key in reversed(_keys(paths[end])):
            keys[node] = key
            node = tree.parent[node]
    for node in range(len(tree.depth)):
        row = {c: getattr(tree, c)[node] for c in NODE}
        parent = tree.parent[node]
        if node in keys:
            yield row | {"key": keys[node], "parent_key": keys.get(parent)}
            for at in range(0, len(members[node]) if node < len(members) else 0, _IDS):
                ids = members[node][at : at + _IDS]
                yield {"key": keys[node], "conv_id": ids[0], "ends": ",".join(map(str, ids))}
        else:
            ends = ",".join(map(str, members[node])) if node < len(members) else ""
            yield row | {"ends_sha256": sha256(ends.encode()).hexdigest(), "parent_key": keys.get(parent),
                         "parent_conv_id": None if parent in keys else tree.conv_id[parent]}
    yield {"part": part, "first": paths[0], "last": paths[-1], "chars": chars[0]}


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, _SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, _SCHEMA)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one task's tree; conversations arrive sorted by path, then ``conv_id``."""
    paths, chars, members = [], [], []
    for batch in batches:
        for conv_id, path, lengths in zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist(), batch["chars"]):
            if not paths or path != paths[-1]:
                paths.append(path)
                chars.append(lengths.as_py())
                members.append([])
            members[-1].append(conv_id)
    if paths:
        yield from _batches(_part_rows(paths, chars, members, TaskContext.get().partitionId()))


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that neighbouring tasks share."""
    def rows() -> Iterator[dict]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            shared, saved_tokens = shared_turns(row["before"], row["first"]), 0
            ended = shared * _DIGEST == len(row["before"])  # what seemed a leaf goes on in the next task
            for depth, key in reversed(list(enumerate(_keys(row["first"][: shared * _DIGEST])))):
                saved_tokens += row["chars"][depth - 1] if depth else 0
                yield {"key": key, "depth": depth, "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -int(ended),
                       "saved_tokens": saved_tokens}

    yield from _batches(rows())


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the pieces of each ``key``, which arrive in order."""
    key, state, found = None, None, []
    for row in (x for batch in batches for x in batch.to_pylist()):
        if row["key"] != key:
            if state:
                found.append((key, state.hexdigest()))
            key, state = row["key"], sha256()
        else:
            state.update(b",")
        state.update(row["ends"].encode())
    if state:
        found.append((key, state.hexdigest()))
    yield pa.record_batch([pa.array([x[i] for x in found], k) for i, k in enumerate((pa.binary(), pa.string()))],
                          ["key", "ends_sha256"])


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per ``conv_id`` its ``path``, 16 bytes for each turn, and the ``chars`` (code points) of each turn's text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct("turn", role.alias("role"), F.substring(digest, 1, 2 * _DIGEST).alias("digest"), F.length(text).alias("chars"))
    rows = turns.select("conv_id", turn.alias("row"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id").distinct(), allowMissingColumns=True)
    listed = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return listed.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("rows.digest", "")).alias("path"),
                         F.col("rows.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a sequence of turns with which at least one conversation begins;
    the root is the empty sequence. Returns ``conv_id`` (the smallest of those
    conversations), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that
    storing each shared turn below the node, or at it, once would save) and
    ``ends_sha256``, a digest of the conversations that end there: their ids in
    rising order, joined by commas.

    Turns are ordered by ``turn``, null first, then by role and a digest of the
    text; repeated rows count as turns. Null roles and texts are empty. Rows with a
    null ``conv_id`` are ignored. ``conv_ids`` names conversations that may have
    no turns. Other columns are ignored. A conversation must fit into a task, by
    the digests of its turns; equal conversations may be spread over many.
    """
    order = ["path", "conv_id"]
    paths = saved(conversation_paths(turns, conv_ids), "paths")  # the sort reads them twice
    parts = saved(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_build, _PARTS), "tree-parts")

    # One row per task.
    before = F.lag("last").over(Window.orderBy("part"))
    borders = parts.filter("part is not null").select(before.alias("before"), "first", "chars").filter("before is not null")
    sums = parts.filter("key is not null and ends is null").unionByName(borders.mapInArrow(_counted_twice, _PARTS))
    total = [F.sum(c).alias(c) for c in NODE[2:]]
    ends = (parts.filter("ends is not null").select("key", "conv_id", "ends").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(_digests, "key binary, ends_sha256 string"))
    edges = saved(sums.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *total,
                                          F.max("parent_key").alias("parent_key"))
                  .join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "tree-edges")

    columns = [*NODE, "parent_key", "ends_sha256"]
    inner = parts.filter("depth is not null and key is null")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter("parent_key is not null").select(columns).unionByName(edges.select(columns)).join(parents, "parent_key", "left")
    result = [*NODE[:2], "parent_conv_id", *NODE[2:], "ends_sha256"]
    return inner.filter("parent_key is null").select(result).unionByName(below.select(result))
