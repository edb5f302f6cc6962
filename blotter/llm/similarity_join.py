"""Exact near-duplicate join of documents by the Jaccard similarity of their word shingles.

Two sets that are similar enough differ in at most H shingles, where H follows from
their sizes. The universe of shingles is cut by hash into segments, more of them than H,
so similar sets agree on a whole segment. Each set is therefore indexed by the part it
has in each segment, for its own band of sizes and for the next larger band. Where short
parts would bring together too many unrelated texts, a segment also gets every part with
one shingle deleted and then counts for two, so that half as many, longer parts do: an
estimate of the index rows and of chance meetings picks the cheaper allocation per band.

Shingles that many texts share, such as those of license lines, are left out of the parts,
or they would bring unrelated texts together. Similar sets differ as little without them, so
nothing is lost. Which ones they are is counted over all texts.

Sets also meet by chance, the more the larger the corpus. A sketch of each set, the parity of
its shingles in each of some buckets, tells most such meetings: sketches differ in at most as
many bits as their sets do in shingles, so sets whose sketches differ in more than H bits
aren't similar. Only the others are candidates.

Candidates that hang together form groups. Each group is compared exactly, all
against all by a matrix product inside one task; a large group is cut into blocks, and
each pair of blocks is a task of its own. No pair is ever written: a task returns only
which documents hang together, and the links of all tasks are then connected.

Equal sets are one node from the start, so thousands of exact copies cost one comparison.
Null and empty texts have an empty set and are linked with nothing. Ids may repeat or be
null; every row is judged by its own text.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.components import forest
from blotter.llm.frames import map_texts
from blotter.llm.words import SPACED, mix, runs, texts, word_numbers, word_spans
from blotter.operators.graph import connected_components
from blotter.sources.files import stored

#: Documents and shingles that one task compares with each other at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 2_000_000
#: Rows of met sets that a task merges before it passes them on.
ROWS_HELD = 500_000
#: Counters for shingles, and the parts in which they are added up.
BUCKETS, BUCKET_PARTS = 1 << 20, 64


def shingle_set(text: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of a text; a shorter text is one shingle."""
    starts, ends = word_spans(text, SPACED)
    if not len(starts):
        return np.zeros(0, np.uint64)
    return np.unique(runs(word_numbers(text, starts, ends), min(size, len(starts))))


class Bands:
    """The bands of set sizes and how each band's segments are allocated."""

    def __init__(self, threshold: float, documents: int) -> None:
        self.share = Fraction(str(threshold))
        self.documents = documents
        self.starts = [1]
        self.plans: dict[int, tuple[int, int, int]] = {}

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, -(-self.starts[-1] * self.share.denominator // self.share.numerator)))
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def plan(self, band: int) -> tuple[int, int, int]:
        """(segments, how many of them count for two, weight that short parts may lose)."""
        if band not in self.plans:
            self.plans[band] = self._allocate(band)
        return self.plans[band]

    def _allocate(self, band: int) -> tuple[int, int, int]:
        while len(self.starts) < band + 2:
            self.of(self.starts[-1])
        least, most = self.starts[max(0, band - 1)], self.starts[band + 1] - 1
        differing = int((1 - self.share) / (1 + self.share) * 2 * most)
        if not differing:
            return 0, 0, 0  # only equal sets are similar enough
        plans = []
        for double in (False, True):
            weight = 1 + double
            for spare in range(2 * differing + 1):
                segments = -(-(differing + 1 + spare) // weight)
                each = least / segments
                short = segments * exp(-each) * (1 + each * double)
                if weight * (short + 3 * short**0.5) <= spare + 0.01:
                    chance = segments * self.documents * exp(-each) / 10_000  # unrelated sets that share a few shingles
                    break
            else:  # small sets: short parts can't be spared
                spare, segments = 0, -(-(differing + 1) // weight)
                chance = segments * self.documents * exp(-least / segments) / 100
            plans.append((segments + most * double + chance, segments, segments * double, spare))
        return min(plans)[1:]


def index_keys(shingles: np.ndarray, bands: Bands, common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """The keys under which a set is indexed, by its shingles other than the common ones."""
    keys = []
    own = bands.of(len(shingles))
    if len(common):
        shingles = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]
    for band in (own, own + 1):
        segments, double, spare = bands.plan(band)
        if not segments:
            continue
        place = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        edges = np.searchsorted(place, np.arange(segments + 1, dtype=np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        parts, sizes = sums[edges[1:]] - sums[edges[:-1]], np.diff(edges)
        names = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        weight = 2 if double else 1
        # Empty parts are left out if enough others must agree.
        floor = 1 if weight * int((sizes < weight).sum()) <= spare else 0
        keep = sizes >= floor
        keys.append(mix(parts[keep] ^ names[keep]))
        if double:
            at = place.astype(np.int64)
            at_keep = sizes[at] > floor
            keys.append(mix((parts[at] - shingles)[at_keep] ^ names[at][at_keep]))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of some buckets, packed. There are at
    least four buckets for each shingle, and their number is a power of two."""
    buckets = 64 << (len(shingles) // 16).bit_length()
    return np.packbits(np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets).astype(np.uint8) & 1)


def _folded(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches as rows of the shortest one's length. Buckets whose numbers end alike are added."""
    width = min(map(len, sketches))
    return np.array([np.bitwise_xor.reduce(s.reshape(-1, width)) if len(s) > width else s for s in sketches])


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def sketch_links(sketches: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, j) that connect all sketches which differ in at most ``most`` bits, and few others.

    Sketches near a first one are linked with it alone, so a group of near copies takes one
    comparison each. Two such groups are linked if members of both could be near each other.
    """
    rows = _folded(sketches)
    left, centers, links = np.arange(len(rows)), [], []
    while len(left):
        distance = _apart(rows[left], rows[left[0]])
        near = distance <= most
        centers.append((left[0], distance[near].max()))
        links.append((left[near], np.full(near.sum(), left[0])))
        left = left[~near]
    center, radius = np.array(centers).T
    for k in range(len(center) - 1):
        near = _apart(rows[center[k + 1:]], rows[center[k]]) <= most + radius[k] + radius[k + 1:]
        links.append((center[k + 1:][near], np.full(near.sum(), center[k])))
    i, j = map(np.concatenate, zip(*links))
    return i[i != j], j[i != j]


def _slices(batches, rows: int = 1000):
    """Smaller batches, which bound what a task holds of its texts' shingles."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def common_shingles(docs: DataFrame, text_col: str, shingle_words: int, documents: int,
                    share: float = 0.001, least: int = 10) -> np.ndarray:
    """The shingles of at least ``share`` of all ``documents``, and of ``least`` of them.

    Every text is counted, in two passes. The first counts shingles by the bucket their hash falls
    into; a shingle is at most as frequent as its bucket, so the second pass only counts the
    shingles of full buckets one by one, and few of them are shuffled.
    """
    least = max(least, ceil(share * documents))

    def fill(batches):
        counts = np.zeros(BUCKETS, np.uint32)
        for batch in _slices(batches):
            for text in texts(batch.column(0)):
                counts[_bucket(shingle_set(text, shingle_words))] += np.uint32(1)
        parts = counts.reshape(BUCKET_PARTS, -1)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([parts[k].tobytes() for k in some], pa.binary())], names=["part", "counts"])

    def add_up(batches):
        sums = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(
            [np.packbits(c >= least).tobytes() for c in sums.values()], pa.binary())], names=["part", "full"])

    chosen = docs.select(text_col)
    full = np.zeros((BUCKET_PARTS, BUCKETS // BUCKET_PARTS), bool)
    for row in chosen.mapInArrow(fill, "part bigint, counts binary").repartition("part").mapInArrow(add_up, "part bigint, full binary").collect():
        full[row.part] = np.unpackbits(np.frombuffer(row.full, np.uint8))
    if not full.any():
        return np.zeros(0, np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(full))

    def shingled(batches):
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in _slices(batches):
            sets = (shingle_set(t, shingle_words) for t in texts(batch.column(0)))
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s[wanted[_bucket(s)]] for s in sets)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["shingle", "times"])

    often = chosen.mapInArrow(shingled, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return np.sort(np.array([r.shingle for r in often.select("shingle").collect()], np.int64).view(np.uint64))


def _bucket(shingles: np.ndarray) -> np.ndarray:
    """The bucket that each shingle is counted in."""
    return (shingles & np.uint64(BUCKETS - 1)).astype(np.int64)


def _node(shingles: np.ndarray) -> int:
    """One number for a set, the same for equal sets."""
    return int(mix(shingles).sum().view(np.int64))


def _most_apart(size: int, share: Fraction) -> int:
    """How many shingles similar sets of at most this size can differ in."""
    return int((1 - share) / (1 + share) * 2 * size)


def _candidates(docs: DataFrame, nodes: DataFrame, text_col: str, shingle_words: int, bands: Bands) -> DataFrame:
    """Links (node, near) that connect all similar sets. ``nodes`` has each node's n and sketch.

    Of near copies in one batch, only one is sent under a key that they share, so a key that
    many sets have doesn't gather in one task.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text_col, shingle_words, bands.documents))
    share = bands.share

    def indexed(batches):
        for batch in _slices(batches):
            index, sketches, sizes = {}, [], []
            for text in texts(batch.column(0)):
                shingles = shingle_set(text, shingle_words)
                if len(shingles) and (node := _node(shingles)) not in index:
                    index[node] = index_keys(shingles, bands, common.value).view(np.int64)
                    sketches.append(sketch(shingles))
                    sizes.append(len(shingles))
            if not index:
                continue
            names = np.array(list(index), np.int64)
            keys, places = np.concatenate(list(index.values())), np.repeat(np.arange(len(index)), [len(k) for k in index.values()])
            order = np.argsort(keys, kind="stable")
            keys, places = keys[order], places[order]
            first = np.ones(len(keys), bool)
            first[1:] = keys[1:] != keys[:-1]
            leader = places[first][np.cumsum(first) - 1]
            pairs, of_pair = np.unique((places * len(names) + leader)[~first], return_inverse=True)
            near = np.array([_apart(*_folded([sketches[a], sketches[b]])) <= _most_apart(max(sizes[a], sizes[b]), share)
                             for a, b in zip((pairs // len(names)).tolist(), (pairs % len(names)).tolist())], bool)
            sent = first.copy()
            sent[~first] = ~near[of_pair]
            a, b = pairs[near] // len(names), pairs[near] % len(names)
            link = np.arange(sent.sum() + len(a)) >= sent.sum()
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([keys[sent], names[a]])), pa.array(np.concatenate([names[places[sent]], names[a]])),
                pa.array(np.concatenate([keys[sent], names[b]]), mask=~link)], names=["key", "node", "near"])

    def together(batches):
        """The sets that share a key, as rows (meeting, node, null); keys with the same sets are one
        meeting. Links pass as they are. Keys come in order, so only the last can go on."""
        last, found, waiting = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
        for batch in _with_end(batches):
            if batch is None:
                keys, nodes = last
                last = last[0][:0], last[1][:0]
            else:
                link = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
                if link.any():
                    yield pa.RecordBatch.from_arrays([pa.nulls(int(link.sum()), pa.int64()), batch.column(1).filter(pa.array(link)),
                                                      batch.column(2).drop_null()], names=["meeting", "node", "near"])
                keys = np.concatenate([last[0], batch.column(0).to_numpy()[~link]])
                nodes = np.concatenate([last[1], batch.column(1).to_numpy()[~link]])
                done = keys != keys[-1] if len(keys) else np.zeros(0, bool)
                last = keys[~done], nodes[~done]
                keys, nodes = keys[done], nodes[done]
            found.append(_meetings(keys, nodes))
            waiting += len(found[-1])
            if waiting > ROWS_HELD or batch is None:
                rows = np.unique(np.concatenate(found), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.nulls(len(rows), pa.int64())],
                                                 names=["meeting", "node", "near"])
                found, waiting = [], 0

    def near_ones(batches):
        for meetings in _groups(batches):
            found = []
            for rows in meetings:
                names = np.array([r[1] for r in rows], np.int64)
                # Each may stand for others, as far away as similar sets can be.
                most = 3 * _most_apart(max(r[2] for r in rows), share)
                i, j = sketch_links([np.frombuffer(r[3], np.uint8) for r in rows], most)
                found.append((names[i], names[j]))
            yield _links(found)

    met = stored(docs.select(text_col).mapInArrow(indexed, "key bigint, node bigint, near bigint")
                 .repartition("key").sortWithinPartitions("key")
                 .mapInArrow(together, "meeting bigint, node bigint, near bigint"), "meetings")
    meetings = met.where("near is null").select("meeting", "node").distinct().join(nodes, "node").select("meeting", "node", "n", "sketch")
    checked = meetings.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(near_ones, "node bigint, near bigint")
    return met.where("near is not null").select("node", "near").union(checked)


def _with_end(batches):
    yield from batches
    yield None


def _groups(batches):
    """Rows that are sorted by their first column, as lists of whole groups, batch by batch."""
    group = []
    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if group and row[0] != group[0][0]:
                done.append(group)
                group = []
            group.append(row)
        yield done
    if group:
        yield [group]


def _meetings(keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Rows (meeting, node) of the keys with several nodes, named by their nodes."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[new], nodes[new]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    of_key = np.cumsum(first) - 1
    sums = np.zeros(int(first.sum()), np.uint64)
    np.add.at(sums, of_key, mix(nodes.view(np.uint64)))
    several = (np.bincount(of_key) > 1)[of_key] if len(keys) else np.zeros(0, bool)
    return np.stack([sums.view(np.int64)[of_key][several], nodes[several]], axis=1)


def linked(sets: list[np.ndarray], share: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of sets that are similar enough, all compared with all."""
    sizes = np.array([len(s) for s in sets])
    tokens, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(columns, minlength=len(tokens)) > 1
    number = np.cumsum(shared) - 1
    rows, columns = rows[shared[columns]], number[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 8_000_000 // len(sets))
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(columns, [first, first + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - first)), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - common
    i, j = np.nonzero(np.triu(share.denominator * common >= share.numerator * union, 1))
    return i, j


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                   threshold: float = 0.8) -> DataFrame:
    """Per document: its id, n_shingles (the size of its set) and component_id, the smallest id
    that links of similar documents reach from it, its own included."""
    return _grouped(docs, id_col, text_col, shingle_words, threshold).select(id_col, "n_shingles", "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, threshold: float) -> DataFrame:
    """The same with row_, a number for the row's id and text, and root, one for its group."""
    keyed = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text_")).withColumn(
        "row_", F.xxhash64(id_col, "text_"))
    bands = Bands(threshold, docs.count())
    share = bands.share

    def measure(column: pa.Array) -> list[pa.Array]:
        sets = [shingle_set(text, shingle_words) for text in texts(column)]
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([sketch(s).tobytes() for s in sets], pa.binary())]

    both = keyed.select(F.struct(id_col, "row_").alias("key_"), "text_")
    sets = stored(map_texts(both, "key_", "text_", [
        T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()), T.StructField("sketch", T.BinaryType())], measure)
        .select("key_.*", "n_shingles", "node", "sketch"), "shingle-sets")

    known = sets.where("node is not null").groupBy("node").agg(F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))
    meeting = connected_components(_candidates(keyed, known, "text_", shingle_words, bands), "candidates")
    members = meeting.union(meeting.select("root", "root").distinct())
    nodes = sets.groupBy("node").agg(F.min("row_").alias("row_"), F.max("n_shingles").alias("n")).join(members, "node")
    blocks = nodes.groupBy("root").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    tasks = (nodes.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("row_", "node", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("group")))

    def compare(batches):
        def links(group: list[tuple[int, bytes]]):
            found = {}
            for node, text in group:
                found.setdefault(node, text)
            names = np.array(list(found), np.int64)
            i, j = linked([shingle_set(np.frombuffer(t, np.uint8), shingle_words) for t in found.values()], share)
            return forest(names[i], names[j])

        last, group = None, []
        for batch in batches:
            out = []
            for key, node, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last and group:
                    out.append(links(group))
                    group = []
                last = key
                group.append((node, text))
            yield _links(out)
        if group:
            yield _links([links(group)])

    texts_of = (keyed.join(tasks, "row_").select("group", "node", F.col("text_").cast("binary"))
                .repartition("group").sortWithinPartitions("group"))
    components = connected_components(texts_of.mapInArrow(compare, "node bigint, near bigint"), "near-duplicates")
    rows = sets.select(id_col, "row_", "n_shingles", "node")
    smallest = rows.where("node is not null").groupBy("node").agg(F.min(id_col).alias("least"))
    named = smallest.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(named.join(groups, "root").select("node", "root", "component_id"), "node", "left")
            .select(id_col, "row_", "n_shingles", F.coalesce("root", "row_").alias("root"),
                    F.coalesce("component_id", id_col).alias("component_id")))


def _links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    node, near = (np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(near)], names=["node", "near"])


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                  threshold: float = 0.8) -> DataFrame:
    """The documents that stay when one of each group of near duplicates is kept: the one with
    the smallest id. Repeated rows count as copies. All columns are kept."""
    groups = _grouped(docs, id_col, text_col, shingle_words, threshold)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col(id_col).isNull(), id_col, "row_")).alias("first")).select("first.row_")
    keyed = docs.withColumn("row_", F.xxhash64(id_col, F.col(text_col).cast("string")))
    return keyed.join(first, "row_", "left_semi").dropDuplicates(["row_"]).select(*docs.columns)
