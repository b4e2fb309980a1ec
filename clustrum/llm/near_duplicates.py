"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Trees of chosen paths bring similar documents together.  A tree branches the
documents by their least shingles under a hash of its own: similar sets mostly
share them.  Only nodes that are still large branch again, by the least shingle
under the next hash.  All documents of a small node are compared by short
signatures, a node that stays large to the end is taken as one candidate group,
and several independent trees make it unlikely that a pair never meets.

Candidate groups are then settled on the full shingle sets.  Only what belongs
together is asked for, not a list of pairs, so two documents that are already
tied are not compared again: a group of copies costs about as many comparisons
as it has members.  A large group is dealt into tiles over many tasks; a few
members go to all tiles and tie them, and whoever remains outside the group's
largest part is compared with everybody.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustrum.llm.arrays import hash_spans, lower_ascii, mix, prefix_hash, text_blocks, word_spans
from clustrum.llm.components import connected_components
from clustrum.llm.exchange import key_groups, pack_texts

#: Independent trees; a pair at the threshold of 0.8 misses all of them in under 2 of 100 cases at full depth.
TREES = 4

#: Shingles that lead from the root of a tree, and from each later level.
BRANCHES = (2, 1, 1, 1)

#: A node with more documents branches again; its pairs are the most that one task compares.
NODE = 10_000

#: Documents, and shingles in all, of a candidate group that one task compares.
TILE, TILE_SHINGLES = 1000, 1_000_000

#: Members of a large group that are sent to all of its tiles.
SHARED = 8

#: Bytes of a signature, each from another least shingle.
SIGNATURE = 48

#: White space separates words: space, and tab to carriage return.
_WORD = np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = False

_TOKENS = sum(BRANCHES)


def word_shingles(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each row as sorted 64-bit hashes, and the bounds of each row's.

    Words are parted by white space and A-Z count as a-z.  A row of fewer than
    ``n`` words has one shingle of them all; a row without words has none.
    """
    rows = len(bounds) - 1
    folded = lower_ascii(data)
    starts, ends, row = word_spans(folded, bounds, _WORD)
    words = hash_spans(prefix_hash(folded), starts, ends)
    count = np.bincount(row, minlength=rows)
    size = max(len(words) - n + 1, 0)
    found = np.full(size, n, np.uint64)
    for i in range(n if size else 0):
        found = mix(found + words[i:i + size])
    whole = row[:size] == row[n - 1:n - 1 + size]
    found, of = found[whole], row[:size][whole]
    first = np.r_[0, np.cumsum(count)]
    short = np.flatnonzero((count > 0) & (count < n))
    alone = count[short].astype(np.uint64)
    for i in range(n - 1):
        more = count[short] > i
        alone[more] = mix(alone[more] + words[first[short[more]] + i])
    found, of = np.r_[found, alone], np.r_[of, short]
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.searchsorted(of[new], np.arange(rows + 1))


def _profile(n: int):
    odd = mix(np.arange(1, TREES * len(BRANCHES) + SIGNATURE + 3, dtype=np.uint64)) | np.uint64(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document: its set's size and identity, its way down the trees and a signature."""
        for rows, data, bounds in text_blocks(batches):
            found, cut = word_shingles(data, bounds, n)
            size = np.diff(cut)
            some = np.flatnonzero(size)
            begin, length = cut[some], size[some]
            identity = np.zeros((2, len(size)), np.uint64)
            tokens = np.zeros((len(size), TREES * _TOKENS), np.uint64)
            signature = np.zeros((len(size), SIGNATURE), np.uint8)
            if len(some):
                hashes = iter(odd)
                for i in (0, 1):
                    identity[i, some] = np.add.reduceat(mix(found * next(hashes)), begin)
                column = 0
                for _ in range(TREES):
                    for branches in BRANCHES:
                        value = found * next(hashes)
                        for left in range(branches - 1, -1, -1):
                            least = np.minimum.reduceat(value, begin)
                            tokens[some, column] = least
                            column += 1
                            if left:
                                value[value == np.repeat(least, length)] = np.uint64(2 ** 64 - 1)
                for i in range(SIGNATURE):
                    signature[some, i] = mix(np.minimum.reduceat(found * next(hashes), begin)) >> np.uint64(56)
            flat = pa.array(tokens.reshape(-1).view(np.int64))
            at = pa.array(np.arange(0, tokens.size + 1, tokens.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(size.astype(np.int64)), *(pa.array(x.view(np.int64)) for x in identity),
                 pa.ListArray.from_arrays(at, flat), pa.array([s.tobytes() for s in signature], pa.binary())],
                names=["doc_id", "size", "set_a", "set_b", "tokens", "signature"])

    return profile, "doc_id long, size long, set_a long, set_b long, tokens array<long>, signature binary"


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the parts that hold ``a[i]`` and ``b[i]`` a common root, for every i."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def connect(group: np.ndarray, root: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
    """Unite rows of the same group that are similar, directly or over others.

    ``group`` is sorted.  Every pair of a group is either compared or already
    united, with each other row at growing distances, all groups at once.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    number = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(group)]))
    end = np.r_[starts[1:], len(group)][number]
    at, distance = np.arange(len(group)), 0
    while True:
        distance += 1
        at = at[at + distance < end[at]]
        if not len(at):
            return
        apart = at[root[at] != root[at + distance]]
        if len(apart):
            found = apart[similar(apart, apart + distance)]
            if len(found):
                _unite(root, found, found + distance)
                united = np.minimum.reduceat(root, starts) == np.maximum.reduceat(root, starts)
                at = at[~united[number[at]]]


def _links(doc_id: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(doc_id[tied]), pa.array(doc_id[root[tied]])], names=["a", "b"])


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int, weight: str | None = None
                  ) -> Iterator[pa.Table]:
    """Tables of whole groups, several small ones together."""
    held, total = [], 0
    for group in key_groups(batches, keys):
        here = group[weight].to_numpy().sum() if weight else len(group)
        if held and total + here > most:
            yield pa.concat_tables(held)
            held, total = [], 0
        held.append(group)
        total += here
    if held:
        yield pa.concat_tables(held)


def _candidates(threshold: float):
    least = (threshold - 3.5 * (threshold * (1 - threshold) / SIGNATURE) ** 0.5) * SIGNATURE

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tie the documents of each node whose signatures may belong to similar sets."""
        for node in _whole_groups(batches, ["node"], 20_000):
            size = node["size"].to_numpy()
            signs = np.frombuffer(b"".join(node["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)

            def similar(a, b):
                near = np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b])
                near[near] = np.count_nonzero(signs[a[near]] == signs[b[near]], axis=1) >= least
                return near

            root = np.arange(len(node))
            connect(node["node"].to_numpy(), root, similar)
            yield _links(node["doc_id"].to_numpy(), root)

    return compare


def _meetings(sets: DataFrame, threshold: float) -> DataFrame:
    """Ties ``(a, b)`` between documents that meet in a node of any tree and look similar."""
    from_root, later = BRANCHES[0], _TOKENS - BRANCHES[0]
    rows = sets.select("doc_id", "size", "signature", F.explode(F.array(*[
        F.struct(F.xxhash64(F.lit(t), F.element_at("tokens", t * _TOKENS + b + 1)).alias("node"),
                 F.slice("tokens", t * _TOKENS + from_root + 1, later).alias("rest"))
        for t in range(TREES) for b in range(from_root)])).alias("way")).select("doc_id", "size", "signature", "way.*")
    ties = []
    small = None
    for level in range(1, len(BRANCHES) + 1):
        large = (rows.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
                 .where(F.col("n") > NODE).select("node", "least").checkpoint())
        rest = rows.join(large, "node", "left_anti").drop("rest")
        small = rest if small is None else small.union(rest)
        if large.isEmpty():
            break
        if level == len(BRANCHES):
            ties.append(rows.join(large, "node").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
        else:
            rows = (rows.join(large.select("node"), "node", "left_semi")
                    .withColumn("node", F.xxhash64("node", F.element_at("rest", level))))
    found = (small.repartition("node").sortWithinPartitions("node").select("node", "doc_id", "size", "signature")
             .mapInArrow(_candidates(threshold), "a long, b long"))
    for more in ties:
        found = found.union(more)
    return found.where("a != b")


def _settle(n: int, threshold: float):
    import zstandard

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tie the documents of each tile whose full shingle sets are similar."""
        unpack = zstandard.ZstdDecompressor().decompress
        for tile in _whole_groups(batches, ["family", "tile", "chunk"], TILE_SHINGLES // 2, "size"):
            texts = [unpack(t.as_py()) for t in tile["packed"]]
            bounds = np.r_[0, np.cumsum([len(t) for t in texts])]
            found, cut = word_shingles(np.frombuffer(b"".join(texts), np.uint8), bounds, n)
            del texts
            size = np.diff(cut)
            values, rank = np.unique(found, return_inverse=True)
            members = np.repeat(np.arange(len(size)), size) * len(values) + rank  # sorted, as each row's shingles are

            def similar(a, b):
                near = np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]) - 1e-9
                a, b = a[near], b[near]
                if len(a):
                    begin = np.r_[0, np.cumsum(size[a])]
                    take = np.arange(begin[-1]) + np.repeat(cut[a] - begin[:-1], size[a])
                    wanted = rank[take] + np.repeat(b, size[a]) * len(values)
                    place = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
                    common = np.add.reduceat(members[place] == wanted, begin[:-1], dtype=np.int64)
                    near[near] = common >= threshold * (size[a] + size[b] - common) - 1e-9
                return near

            # Rows start as united as they were found before.
            place = np.unique(np.c_[tile["family"], tile["tile"], tile["chunk"]], axis=0, return_inverse=True)[1].ravel()
            _, first, again = np.unique(np.c_[place, tile["label"]], axis=0, return_index=True, return_inverse=True)
            root = first[again.ravel()]
            connect(place, root, similar)
            yield _links(tile["doc_id"].to_numpy(), root)

    return compare


def _tied(documents: DataFrame, dealt: DataFrame, n: int, threshold: float) -> DataFrame:
    """Ties ``(a, b)`` within each tile; texts are packed before they are first shuffled, to find their tiles."""
    place = ["family", "tile", "chunk"]
    return (pack_texts(documents).join(dealt, "doc_id").repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(_settle(n, threshold), "a long, b long"))


def _links_within(documents: DataFrame, members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Ties ``(a, b)`` that connect the similar documents of each family; ``members`` has doc_id, size, family."""
    families = members.groupBy("family").agg(F.count("*").alias("n"), F.greatest(
        F.ceil(F.count("*") / TILE), F.ceil(F.sum("size") / TILE_SHINGLES)).cast("int").alias("tiles"))
    members = members.join(families, "family").withColumn(
        "tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")).checkpoint()
    everywhere = F.pmod(F.xxhash64("doc_id", F.lit("shared")), F.col("n")) < SHARED
    tiles = F.when((F.col("tiles") > 1) & everywhere, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array("tile"))
    dealt = members.select("doc_id", "size", "family", F.explode(tiles).alias("tile"), F.lit(0).alias("chunk"),
                           F.col("doc_id").alias("label"))
    ties = _tied(documents, dealt, n, threshold).checkpoint()
    large = members.where("tiles > 1")
    if large.isEmpty():
        return ties

    parts = connected_components(ties).withColumnsRenamed({"node": "doc_id", "component": "label"})
    large = (large.join(parts, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")).checkpoint())
    main = (large.groupBy("family", "label").agg(F.count("*").alias("n")).groupBy("family")
            .agg(F.max(F.struct("n", "label"))["label"].alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
            .where("outside > 0").withColumn("chunks", F.ceil(F.col("outside") / TILE).cast("int")))
    open_ = large.join(main, "family")
    chunk = F.pmod(F.xxhash64("doc_id", F.lit("chunk")), F.col("chunks")).cast("int")
    rows = ["doc_id", "size", "family", "tile", "chunk", "label"]
    all_members = open_.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(rows)
    outsiders = (open_.where("label != main").withColumn("chunk", chunk)
                 .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(rows))
    return ties.union(_tied(documents, all_members.union(outsiders), n, threshold)).checkpoint()


def group_near_duplicates(documents: DataFrame, threshold: float = 0.8, n: int = 5, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Return ``key, n_shingles, component_id, kept`` for every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word shingles is at least ``threshold``, which full sets confirm.
    ``component_id`` is the least key that can be reached over links, and the
    document with that key is ``kept``.  A text that is null, empty or only
    white space has no shingles and no links.  Keys must be integers; rows
    that repeat a key are alike to this, a null key gives null results.  Other
    columns are left out.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("threshold must be between 0.5 and 1")
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profile, schema = _profile(n)
    profiles = documents.mapInArrow(profile, schema).checkpoint()
    identity = ["set_a", "set_b"]
    copies = (profiles.where("size > 0").groupBy(*identity)
              .agg(F.min("doc_id").alias("representative"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint())
    listed = (profiles.join(copies, identity, "left")
              .withColumn("representative", F.coalesce("representative", "doc_id")))
    sets = listed.where("size > 0 and doc_id = representative").select("doc_id", "size", "tokens", "signature")
    families = connected_components(_meetings(sets, threshold)).withColumnsRenamed(
        {"node": "doc_id", "component": "family"})
    members = families.join(profiles.select("doc_id", "size"), "doc_id")
    components = connected_components(_links_within(documents, members, n, threshold)).withColumnsRenamed(
        {"node": "representative", "component": "component_id"})
    found = (listed.select("doc_id", "size", "representative").join(components, "representative", "left")
             .withColumn("component_id", F.coalesce("component_id", "representative")))
    return found.select(F.col("doc_id").alias(key), F.col("size").alias("n_shingles"), "component_id",
                        (F.col("doc_id") == F.col("component_id")).alias("kept"))
