"""Find near-duplicate documents: all pairs whose word n-grams overlap enough.

Chosen-path join: in each of several runs, a document samples about two of its
n-grams by a shared hash, so similar documents are likely to sample a common
one.  The documents of an n-gram form a bucket; a large bucket is split again by
n-grams sampled from further hashes.  Within small buckets all signatures are
compared, and documents that may be similar are tied into families.  The
families then decide: there the whole n-gram sets of all members are compared,
so every link is exact, and members that never met in a bucket are found too.

Documents with equal n-gram sets are represented by one of them throughout.
Large families are compared in tiles, and links are counted where they are
found, so neither copies nor pairs are ever listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustrum.llm.arrays import hash_spans, lower, mix, prefix_hash, text_blocks, word_spans
from clustrum.llm.components import connected_components
from clustrum.llm.exchange import key_groups, pack_texts

#: Chance that a pair at the threshold meets in a bucket, even where buckets were split twice.
RECALL = 0.99

#: N-grams that a document samples per hash, on average.
SAMPLED = 2.0

#: How often a bucket can be split.
DEPTH = 3

#: A bucket with more documents is split.
BUCKET = 10_000

#: Documents of a bucket whose signatures are compared at once.
_BLOCK = 1500

#: Members of a family, or of one of its tiles, that are compared at once.
TILE = 1500

_SIGNATURE = 32


def ngrams(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-grams of each row as sorted 64-bit hashes, and the bounds of each row's.

    Words are runs of letters and digits, case is folded.  A row with fewer
    than ``n`` words has one n-gram of them all; one without words has its
    bytes, if any, for an n-gram.
    """
    rows = len(bounds) - 1
    folded = lower(data)
    sums = prefix_hash(folded)
    starts, ends, row = word_spans(folded, bounds)
    words = hash_spans(sums, starts, ends)
    count = np.bincount(row, minlength=rows)
    first = np.r_[0, np.cumsum(count)]
    size = np.maximum(len(words) - n + 1, 0)
    grams = np.zeros(size, np.uint64)
    for i in range(n):
        grams = mix(grams + words[i:i + size]) if size else grams
    whole = row[:size] == row[n - 1:n - 1 + size]
    grams, of = grams[whole], row[:size][whole]
    short = np.flatnonzero((count < n) & (np.diff(bounds) > 0))
    extra = np.array([
        np.bitwise_xor.reduce(mix(words[first[r]:first[r + 1]] + np.arange(count[r], dtype=np.uint64)))
        if count[r] else hash_spans(sums, bounds[r:r + 1], bounds[r + 1:r + 2])[0] for r in short], np.uint64)
    grams, of = np.r_[grams, extra], np.r_[of, short]
    order = np.lexsort((grams, of))
    grams, of = grams[order], of[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])
    return grams[new], np.searchsorted(of[new], np.arange(rows + 1))


def runs_needed(threshold: float, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met with the chance ``recall``, split or not."""
    shared = 2 * threshold / (1 + threshold)  # of either document's n-grams, at equal sizes
    met = (1 - math.exp(-SAMPLED * shared)) ** DEPTH
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _profiles(runs: int, n: int):
    odd = mix(np.arange(1, runs * DEPTH + _SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document: its set's identity and size, a signature and the sampled n-grams."""
        for rows, data, bounds in text_blocks(batches, "text"):
            grams, cut = ngrams(data, bounds, n)
            size = np.diff(cut)
            some = np.flatnonzero(size)
            if not len(some):
                continue
            of, begin = np.repeat(np.arange(len(size)), size), cut[some]
            identity = [np.add.reduceat(mix(grams * odd[i]), begin) for i in (0, 1)]
            least = np.empty((len(some), _SIGNATURE), np.uint8)
            for i in range(_SIGNATURE):
                least[:, i] = mix(np.minimum.reduceat(grams * odd[runs * DEPTH + i], begin)) >> np.uint64(56)
            below = np.minimum(SAMPLED / np.maximum(size, 1), 1.0) * 2.0 ** 32
            bar = below.astype(np.uint64)[of]
            chosen = []
            for i in range(runs * DEPTH):
                at = np.flatnonzero((grams * odd[i]) >> np.uint64(32) <= bar)
                kept = np.searchsorted(of[at], np.r_[some, len(size)])
                values = mix(grams[at] + odd[i]).view(np.int64)
                chosen.append(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), pa.array(values)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(some)), *[pa.array(x.view(np.int64)) for x in identity],
                 pa.array(size[some].astype(np.int32)), pa.array([r.tobytes() for r in least], pa.binary()),
                 *chosen],
                names=["doc_id", "set_a", "set_b", "size", "signature", *[f"c{i}" for i in range(runs * DEPTH)]])

    columns = ", ".join(f"c{i} array<long>" for i in range(runs * DEPTH))
    return profile, f"doc_id long, set_a long, set_b long, size int, signature binary, {columns}"


def _forest(linked: np.ndarray, names: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what a boolean matrix links: one for each node but the first of a component."""
    left, edges = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start], todo = False, [start]
        while todo:
            here = todo.pop()
            new = np.flatnonzero(linked[here] & left)
            left[new] = False
            edges += [(int(names[here]), int(names[x])) for x in new]
            todo += new.tolist()
    return edges


def _ties(threshold: float):
    margin = 4.2 * math.sqrt(threshold * (1 - threshold) / _SIGNATURE)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tie the documents of each bucket whose signatures may belong to similar sets."""
        for bucket in key_groups(batches, ["bucket"]):
            names, sizes = bucket["doc_id"].to_numpy(), bucket["size"].to_numpy()
            if len(names) < 2:
                continue
            signs = np.frombuffer(b"".join(bucket["signature"].to_pylist()), np.uint8).reshape(-1, _SIGNATURE)
            edges = []
            for low in range(0, len(names), _BLOCK):
                for other in range(low, len(names), _BLOCK):
                    part = np.r_[low:min(low + _BLOCK, len(names)),
                                 other:min(other + _BLOCK, len(names)) if other > low else other]
                    like = np.zeros((len(part), len(part)), np.uint8)
                    for i in range(_SIGNATURE):
                        like += signs[part, i][:, None] == signs[part, i]
                    near = sizes[part][:, None] >= threshold * sizes[part]
                    edges += _forest((like >= (threshold - margin) * _SIGNATURE) & near & near.T, names[part])
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*edges)], names=["a", "b"])

    return compare


def _buckets(profiles: DataFrame, runs: int) -> DataFrame:
    """Rows ``(bucket, doc_id, size, signature)`` of buckets with several documents, large ones split."""
    deeper = [f"d{i}" for i in range(1, DEPTH)]
    rows = profiles.select("doc_id", "size", "signature", F.explode(F.array(*[
        F.struct(F.lit(r).alias("run"), *[F.col(f"c{r * DEPTH + d}").alias(f"d{d}") for d in range(DEPTH)])
        for r in range(runs)])).alias("p")).select("doc_id", "size", "signature", "p.*")
    rows = rows.withColumn("bucket", F.explode("d0")).drop("d0", "run")
    done = None
    for level in range(DEPTH):
        if level:
            rows = (rows.withColumn("_next", F.explode(f"d{level}"))
                    .withColumn("bucket", F.xxhash64("bucket", "_next")).drop("_next", f"d{level}"))
        count = rows.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
        if level < DEPTH - 1:
            # Few buckets are large: at most one for every BUCKET rows.
            large = count.where(F.col("_n") > BUCKET).select("bucket").checkpoint()
            small = rows.join(large, "bucket", "left_anti").drop(*deeper)
            done = small if done is None else done.union(small)
            if large.isEmpty():
                return done
            rows = rows.join(large, "bucket", "left_semi")
        else:
            done = done.union(rows.drop(*deeper))
    return done


def _compare_sets(n: int, threshold: float):
    import zstandard

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact links within each family, or between two of its tiles."""
        unpack = zstandard.ZstdDecompressor().decompress
        for members in key_groups(batches, ["family", "low", "high"]):
            names, tile = members["doc_id"].to_numpy(), members["tile"].to_numpy()
            weight = members["copies"].to_numpy()
            low, high = members["low"][0].as_py(), members["high"][0].as_py()
            sets = []
            for packed in members["packed"]:
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                sets.append(ngrams(data, np.array([0, len(data)]), n)[0])
            size = np.array([len(s) for s in sets])
            common = _overlaps(sets)
            linked = common >= threshold * (size[:, None] + size - common) - 1e-6
            np.fill_diagonal(linked, False)
            if low != high:  # pairs within one tile are counted where it is alone
                linked &= tile[:, None] != tile
            edges = _forest(linked, names)
            a, b = zip(*edges) if edges else ((), ())
            empty = [None] * len(edges)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*names.tolist(), *empty], pa.int64()),
                 pa.array([*(linked @ weight).tolist(), *empty], pa.int64()),
                 pa.array([*[None] * len(names), *a], pa.int64()),
                 pa.array([*[None] * len(names), *b], pa.int64())], names=["doc_id", "links", "a", "b"])

    return compare


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of membership matrices over some n-grams at a time."""
    common = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(column, minlength=len(value)) > 1
    place = np.cumsum(shared) - 1
    use = shared[column]
    row, column = row[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    np.fill_diagonal(common, 0)
    width = max(64, (1 << 22) // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        member = np.zeros((len(sets), width), np.float32)
        member[row[a:b], column[a:b] - start] = 1
        common += member @ member.T
    return common


def join_similar(documents: DataFrame, threshold: float = 0.8, n: int = 5, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Return ``key, class_id, representative, n_links`` for every document.

    Two documents are linked when the Jaccard similarity of their word
    ``n``-grams is at least ``threshold``.  ``class_id`` is the least key that
    can be reached over links, ``representative`` the least key with the same
    n-gram set, and ``n_links`` the number of other documents linked with this
    one, copies included.  Documents with a null or empty text are alone in
    their class.  Keys must be unique integers; other columns are left out.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = documents.sparkSession
    documents = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    runs = runs_needed(threshold)
    profile, schema = _profiles(runs, n)
    profiles = documents.mapInArrow(profile, schema).checkpoint()
    identity = ["set_a", "set_b"]
    same = profiles.groupBy(*identity).agg(F.min("doc_id").alias("representative"),
                                           F.count("*").alias("copies")).checkpoint()
    single = profiles.join(same.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi")
    by = "bucket"
    ties = (_buckets(single, runs).repartition(by).sortWithinPartitions(by)
            .select("bucket", "doc_id", "size", "signature").mapInArrow(_ties(threshold), "a long, b long"))
    families = connected_components(ties).withColumnsRenamed({"node": "doc_id", "component": "family"}).checkpoint()

    tiles = families.groupBy("family").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    members = (families.join(tiles, "family").withColumn("tile", tile)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
               .select("doc_id", "family", "tile", F.least("tile", "other").alias("low"),
                       F.greatest("tile", "other").alias("high"))
               .join(same.select(F.col("representative").alias("doc_id"), "copies"), "doc_id"))
    place = ["family", "low", "high"]
    found = (pack_texts(documents).join(members, "doc_id")
             .repartition(*place).sortWithinPartitions(*place)
             .mapInArrow(_compare_sets(n, threshold), "doc_id long, links long, a long, b long").checkpoint())
    classes = connected_components(found.where("a is not null")).withColumnsRenamed(
        {"node": "representative", "component": "class_id"})
    links = (found.where("doc_id is not null").groupBy(F.col("doc_id").alias("representative"))
             .agg(F.sum("links").alias("links")))
    of_set = (same.join(classes, "representative", "left").join(links, "representative", "left")
              .select(*identity, "representative", F.coalesce("class_id", "representative").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    listed = profiles.select("doc_id", *identity).join(of_set, identity).drop(*identity)
    return (documents.select("doc_id").join(listed, "doc_id", "left")
            .select(F.col("doc_id").alias(key), F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("representative", "doc_id").alias("representative"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
