"""Exact Jaccard join of documents on word shingles, and the groups its links form.

Size-aware heavy-light join. Documents with equal shingle sets collapse into one node first. All
sets share one order of shingles, rare ones first, so two similar sets must meet in the short
prefixes of both. Light (small) sets enumerate the fixed-size subsets (pairs) of their prefix, which
few strangers share; heavy (large) sets post single shingles into inverted lists that are scanned.
The boundary is the size up to which enumeration costs less than scanning.

As a corpus grows, ever more strangers share a list. So a task that holds a list first compares the
sketches of its sets, and only pairs that may link leave it. Those of short lists are checked exactly.
Long lists (large groups of near copies) yield no pairs, but clusters that no link leaves: they are cut
into blocks, and each task compares two blocks and returns a spanning forest of the links it finds.

Nothing is approximate: frequencies only choose the order and the boundary, any of which gives
the same links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.components import component_roots
from fleetcast.llm.storage import Workspace
from fleetcast.llm.words import WHITE_SPACE, hash_words, mix, shingle_sets, slices

#: Shingles whose frequency is broadcast at most (16 bytes each).
FREQUENT_SHINGLES = 1_000_000
#: Lists of up to so many sets yield pairs; the members of longer ones are compared in blocks.
SHORT_LIST = 64
#: Sets of a list that a task compares with one another or with as many others.
LIST_BLOCK = 8192
#: Shingles in a block of sets (8 bytes each); a longer set is a block of its own.
BLOCK_SHINGLES = 60_000
#: Bits of the filter that finds the documents whose sets are needed for checking.
FILTER_BITS = 1 << 27
_COUNTED_AT_ONCE = 4_000_000
#: Bits of a set's sketch: the parity of its shingles in each of so many cells. Fewer tell small sets apart.
SKETCH_BITS, SMALL_SKETCH_BITS = 2048, 512


def _sets(column, width: int):
    """(first row, end row, shingles, bounds) for each slice of a text column."""
    for first, end, data, offsets in slices(column):
        hashes, _, _, firsts = hash_words(data, offsets, WHITE_SPACE)
        yield first, end, *shingle_sets(hashes, firsts, width)


def _nodes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit identity for each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(0x51ED270B)))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _fold(words: np.ndarray) -> np.ndarray:
    """Small sketches from full ones, a row each."""
    return np.bitwise_xor.reduce(words.reshape(len(words), SKETCH_BITS // SMALL_SKETCH_BITS, SMALL_SKETCH_BITS // 64), axis=1)


def _sketches(values: np.ndarray, bounds: np.ndarray, percent: int) -> pa.Array:
    """Parity bits of each set. Sketches of two sets differ in no more bits than the sets in shingles."""
    # Strangers differ in about half of the bits, which must be more than linked sets of this size may.
    small = 2 * np.diff(bounds) * (100 - percent) <= 0.4 * SMALL_SKETCH_BITS * (100 + percent)
    n, words = len(bounds) - 1, [np.zeros(0, np.int64)]
    for start in range(0, n, 1000):
        part = bounds[start:start + 1001]
        rows = np.repeat(np.arange(len(part) - 1) * SKETCH_BITS, np.diff(part))
        cells = rows + (values[part[0]:part[-1]] & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
        odd = np.bincount(cells, minlength=(len(part) - 1) * SKETCH_BITS) & 1
        full = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_BITS // 64)
        folded, used = small[start:start + 1000, None], np.ones(full.shape, bool)
        used[:, SMALL_SKETCH_BITS // 64:] = ~folded
        full[:, :SMALL_SKETCH_BITS // 64] = np.where(folded, _fold(full), full[:, :SMALL_SKETCH_BITS // 64])
        words.append(full[used])
    ends = np.concatenate([[0], np.cumsum(np.where(small, SMALL_SKETCH_BITS, SKETCH_BITS) // 64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(words)))


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(values that occur more than once, how often each, number of distinct values); sorts in place, as copies would double a task's memory."""
    values.sort()
    # Whether a value equals the one before; a place more closes the last run.
    same = np.zeros(len(values) + 1, bool)
    np.equal(values[1:], values[:-1], out=same[1:-1])
    first, last = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
    return values[first], last - first + 1, len(values) - int(np.count_nonzero(same))


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The most frequent shingles with their counts, sorted by shingle, and the mean length of an inverted list."""

    def count(batches):
        held, size, postings, lists = np.empty(_COUNTED_AT_ONCE, np.uint64), 0, 0, 0

        def flush():
            nonlocal size, postings, lists
            found, times, distinct = _repeated(held[:size])
            postings, lists, size = postings + size, lists + distinct, 0
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names)

        names = ["shingle", "times"]
        for batch in batches:
            for _, _, values, _ in _sets(batch.column(0), width):
                if size and size + len(values) > len(held):
                    yield flush()
                if len(values) > len(held):
                    held = np.empty(len(values), np.uint64)
                held[size:size + len(values)] = values
                size += len(values)
        if size:
            yield flush()
        yield pa.RecordBatch.from_arrays([pa.array([None, None], pa.int64()), pa.array([postings, -lists])], names)

    counts = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy(
        "shingle", F.when(F.col("shingle").isNull(), F.col("times") > 0).alias("kind")).agg(F.sum("times").alias("times"))
    space = Workspace(docs.sparkSession, "shingle-counts")
    counts = space.keep(counts, "counts")
    totals = {r["kind"]: abs(r["times"]) for r in counts.where("shingle is null").collect()}
    counts, least, held = counts.where("shingle is not null"), 4, 0
    levels = counts.where(F.col("times") >= least).groupBy(F.floor(F.log2("times")).alias("level")).count().collect()
    for level, n in sorted(levels, reverse=True):
        held += n
        if held > FREQUENT_SHINGLES:
            least = 2 ** (level + 1)
            break
    table = counts.where(F.col("times") >= least).select("shingle", "times").toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], table["times"].to_numpy()[order], totals.get(True, 0) / max(1, totals.get(False, 0))


def _light_boundary(percent: int, list_length: float) -> int:
    """Largest set size for which pairs of the prefix cost less than scanning the lists of its shingles."""
    size = 2
    while size < 1000:
        prefix = size - (percent * size + 99) // 100 + 1
        if prefix * (prefix + 1) / 2 > prefix * (1 + list_length):
            break
        size += 1
    return size - 1


def _keys(values: np.ndarray, times: np.ndarray, percent: int, light: int) -> np.ndarray:
    """Join keys of one set: pairs of prefix shingles for a light set, single ones where a heavy set may match it."""
    n = len(values)
    prefix = n - (percent * n + 99) // 100 + 1
    if times.any():
        values = values[np.argsort(times, kind="stable")]
    single = mix(values[:prefix] + np.uint64(1))
    if n > light or n < 2:
        return single
    head = values[:prefix + 1]
    i, j = np.triu_indices(len(head), 1)
    pairs = mix(np.minimum(head[i], head[j]) * np.uint64(0x9E3779B97F4A7C15) ^ np.maximum(head[i], head[j]))
    return np.concatenate([pairs, single]) if 100 * n >= percent * light else pairs


def _signatures(docs: DataFrame, width: int, percent: int, frequent) -> DataFrame:
    """(doc_id, copy, n_shingles, node, sketch, keys): copy is the text's hash; node is null for an empty set; keys once for the equal sets of a batch."""
    shingles, counts, list_length = frequent
    shared = docs.sparkSession.sparkContext.broadcast((shingles, counts, _light_boundary(percent, list_length)))

    def sign(batches):
        known, times, light = shared.value
        for batch in batches:
            for first, end, values, bounds in _sets(batch.column("text"), width):
                weights = np.zeros(len(values), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    weights = np.where(known[at] == values, times[at], 0)
                nodes, sizes = _nodes(values, bounds), np.diff(bounds)
                fresh = np.zeros(len(nodes), bool)
                fresh[np.unique(nodes, return_index=True)[1]] = True
                keys = [_keys(values[a:b], weights[a:b], percent, light) if new and b > a else values[:0]
                        for a, b, new in zip(bounds[:-1].tolist(), bounds[1:].tolist(), fresh.tolist())]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, end - first), batch.column("copy").slice(first, end - first), pa.array(sizes), pa.array(nodes, mask=sizes == 0),
                    _sketches(values, bounds, percent),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64)))],
                    ["doc_id", "copy", "n_shingles", "node", "sketch", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), "text").mapInArrow(
        sign, "doc_id long, copy long, n_shingles long, node long, sketch array<long>, keys array<long>")


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of the wanted documents; a few others may pass the filter, which does no harm."""
    slot = F.xxhash64(F.col("doc_id").cast("long")).bitwiseAND(F.lit(FILTER_BITS - 1))
    words = wanted.select(slot.alias("slot")).selectExpr("slot div 64 as word", "shiftleft(1L, cast(slot % 64 as int)) as bit")
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches):
        bits = shared.value
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            hit = (bits[slots >> 6] >> (slots & 63)) & 1 == 1
            for _, _, values, bounds in _sets(batch.column("text").filter(pa.array(hit)), width):
                yield pa.RecordBatch.from_arrays([
                    pa.array(_nodes(values, bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))],
                    ["node", "shingles"])

    return docs.select(slot.alias("slot"), "text").mapInArrow(pick, "node long, shingles array<long>")


def _forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span the components of the sets whose Jaccard similarity reaches the threshold."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), often[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 8192):
        part = (column >= start) & (column < start + 8192)
        cells = np.zeros((n, 8192), np.float32)
        cells[row[part], column[part] - start] = 1
        common += cells @ cells.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, seen = [], np.zeros(n, bool)
    for root in range(n):
        if seen[root]:
            continue
        seen[root], queue = True, [root]
        while queue:
            i = queue.pop()
            found = np.flatnonzero(near[i] & ~seen)
            seen[found] = True
            links += [(i, j) for j in found.tolist()]
            queue += found.tolist()
    return links


class _ListedSets:
    """Sizes and sketches of the sets of some lists, to tell which pairs may link."""

    def __init__(self, rows: pa.Table, percent: int):
        self.percent, self.sizes = percent, rows["n_shingles"].to_numpy()
        sketches = rows["sketch"].combine_chunks()
        words, bounds = sketches.values.to_numpy().view(np.uint64), sketches.offsets.to_numpy()
        full = np.diff(bounds) == SKETCH_BITS // 64
        self.full = words[bounds[:-1][full][:, None] + np.arange(SKETCH_BITS // 64)]
        self.at = np.where(full, np.cumsum(full) - 1, -1)
        self.small = np.empty((len(full), SMALL_SKETCH_BITS // 64), np.uint64)
        self.small[~full] = words[bounds[:-1][~full][:, None] + np.arange(SMALL_SKETCH_BITS // 64)]
        self.small[full] = _fold(self.full)

    def may_link(self, i, j: np.ndarray) -> np.ndarray:
        """Which of the pairs (i, j) no size or sketch rules out; ``i`` may be one row for all."""
        i = np.broadcast_to(i, j.shape)
        a, b = self.sizes[i], self.sizes[j]
        # |A xor B| = |A| + |B| - 2 |A and B|, so linked sets differ in at most this share of their sizes' sum.
        most = (a + b) * (100 - self.percent) // (100 + self.percent)
        found = np.flatnonzero(100 * np.minimum(a, b) >= self.percent * np.maximum(a, b))
        for sketches, at in ((self.small, np.arange(len(self.at))), (self.full, self.at)):
            x, y = at[i[found]], at[j[found]]
            known = (x >= 0) & (y >= 0)
            apart = np.zeros(len(found), np.int64)
            apart[known] = np.bitwise_count(sketches[x[known]] ^ sketches[y[known]]).sum(axis=1, dtype=np.int64)
            found = found[apart <= most[found]]
        near = np.zeros(len(j), bool)
        near[found] = True
        return near


def _list_links(rows: pa.Table, percent: int):
    """(a, b, crowded) for the sets of whole lists, sorted by list: every pair that may link, of crowded lists a spanning forest."""
    sets, unit, node = _ListedSets(rows, percent), rows["unit"].to_numpy(), rows["node"].to_numpy()
    crowded = rows["crowded"].to_numpy()
    calm, step = np.flatnonzero(~crowded), 1
    while len(calm):
        calm = calm[calm + step < len(unit)]
        calm = calm[unit[calm] == unit[calm + step]]
        near = calm[sets.may_link(calm, calm + step)]
        yield node[near], node[near + step], False
        step += 1
    starts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(unit)]):
        if not crowded[start]:
            continue
        left, queue = np.arange(start, end), []
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
            i = queue.pop()
            near = sets.may_link(i, left)
            found, left = left[near], left[~near]
            yield np.full(len(found), node[i]), node[found], True
            queue += found.tolist()


def _possible_links(lists: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(a, b, crowded) from lists (list, node, n_shingles, length), compared by sketch where a list lies."""
    blocks = F.ceil(F.col("length") / LIST_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    units = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.xxhash64("list", F.least(own, k), F.greatest(own, k)))
    grouped = lists.select("node", "n_shingles", (F.col("length") > SHORT_LIST).alias("crowded"), F.explode(units).alias("unit")).join(sketches, "node").repartition(
        "unit").sortWithinPartitions("unit").select("unit", "node", "n_shingles", "crowded", "sketch")

    def compare(batches):
        def links(held):
            for a, b, crowded in _list_links(pa.Table.from_batches(held), percent):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)),
                                                      pa.array(np.full(len(a), crowded))], ["a", "b", "crowded"])

        held = []
        for batch in batches:
            unit = batch.column("unit").to_numpy()
            # The last list of a batch may go on in the next one.
            last = int(np.searchsorted(unit, unit[-1])) if len(unit) else 0
            if last or held and len(unit) and held[-1].column("unit")[-1].as_py() != unit[0]:
                yield from links([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield from links(held)

    return grouped.mapInArrow(compare, "a long, b long, crowded boolean").distinct()


def _block_links(members: DataFrame, sets: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """Links inside clusters (cluster, node, n_shingles) of any size, compared block against block."""
    # Similar sets are at most one level of size apart.
    level = F.floor(F.log("n_shingles") / (1.001 * F.log(F.lit(100 / min(percent, 99)))))
    members = members.withColumn("level", level.cast("int"))
    weights = members.groupBy("cluster", "level").agg(F.ceil(F.sum(F.greatest("n_shingles", F.lit(200))) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    above = weights.select("cluster", (F.col("level") - 1).alias("level"), F.col("blocks").alias("above"))
    below = weights.select("cluster", (F.col("level") + 1).alias("level"), F.col("blocks").alias("below"))
    weights = weights.join(above, ["cluster", "level"], "left").join(below, ["cluster", "level"], "left")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A unit is a pair of blocks, named by the lower one's level and both numbers.
    units = members.join(weights, ["cluster", "level"]).withColumn("own", own).select("node", F.explode(F.concat(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
            F.col("cluster"), F.col("level"), F.lit(0).alias("kind"), F.least("own", k).alias("i"), F.greatest("own", k).alias("j"))),
        F.when(F.col("above").isNotNull(), F.transform(F.sequence(F.lit(0), F.col("above") - 1), lambda k: F.struct(
            F.col("cluster"), F.col("level"), F.lit(1).alias("kind"), F.col("own").alias("i"), k.alias("j")))).otherwise(F.array()),
        F.when(F.col("below").isNotNull(), F.transform(F.sequence(F.lit(0), F.col("below") - 1), lambda k: F.struct(
            F.col("cluster"), (F.col("level") - 1).alias("level"), F.lit(1).alias("kind"), k.alias("i"), F.col("own").alias("j")))).otherwise(F.array()),
    )).alias("unit")).select("node", F.xxhash64("unit").alias("unit"))
    grouped = units.join(sets, "node").repartition("unit").sortWithinPartitions("unit")

    def compare(batches):
        unit, nodes, held = None, [], []

        def links():
            found = _forest(held, percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in found], pa.int64()),
                                               pa.array([nodes[j] for _, j in found], pa.int64())], ["a", "b"])

        for batch in batches:
            lists = batch.column("shingles")
            values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            for k, (u, node) in enumerate(zip(batch.column("unit").to_pylist(), batch.column("node").to_pylist())):
                if u != unit:
                    yield links()
                    unit, nodes, held = u, [], []
                nodes.append(node)
                held.append(values[bounds[k]:bounds[k + 1]].copy())
        yield links()

    return space.keep(grouped.select("unit", "node", "shingles").mapInArrow(compare, "a long, b long"), "block-links")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by word-shingle similarity: (doc_id, n_shingles, component_id).

    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of distinct
    ``width``-word shingles; A-Z count as a-z, and words are separated by white space. A document of
    fewer words has its whole sequence as one shingle. A null or wordless text has an empty set and
    links with nothing. ``component_id`` is the smallest doc_id reachable by links, the document's own
    included. Repeated rows are kept, a null doc_id counts only if no other of its group has an id, and
    other columns are ignored. ``percent`` lies between 51 and 100.
    """
    placed = _placed(docs, width, percent)
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _placed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, copy, n_shingles, root) for each row: copy is the text's hash, root the same in a whole group and null without words."""
    if not 51 <= percent <= 100:
        raise ValueError("percent must lie between 51 and 100")
    spark = docs.sparkSession
    space = Workspace(spark, "near-duplicates")
    signed = space.keep(_signatures(docs, width, percent, _frequent(docs, width)), "signatures")

    postings = signed.where("size(keys) > 0").select("node", "n_shingles", F.explode("keys").alias("key"))
    lists = postings.repartition("key").dropDuplicates(["key", "node"])
    # Equal lists (a group of copies shares many shingles) are compared once.
    lists = space.keep(lists.selectExpr("node", "n_shingles", "count(1) over (partition by key) as length",
                                        "bit_xor(xxhash64(node)) over (partition by key) as list").where("length > 1")
                       .dropDuplicates(["list", "node"]), "lists")
    sketches = signed.where("size(keys) > 0").groupBy("node").agg(F.first("sketch").alias("sketch"))
    possible = space.keep(_possible_links(lists, sketches, percent), "possible-links")
    pairs, crowded = possible.where("not crowded").select("a", "b"), possible.where("crowded").select("a", "b")

    stars = component_roots(crowded, space, "clusters")
    crowd = stars.union(stars.select("root", "root").distinct()).toDF("node", "cluster").join(
        signed.groupBy("node").agg(F.first("n_shingles").alias("n_shingles")), "node")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowd.select("node")).distinct()
    firsts = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(involved, "node", "left_semi")
    sets = space.keep(_sets_of(docs, firsts, width), "sets")

    checked = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b").select(
        "a", "b", (F.size("left") + F.size("right")).alias("both"), F.size(F.array_intersect("left", "right")).alias("common"))
    links = checked.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b")
    links = links.union(_block_links(crowd, sets, percent, space))

    roots = component_roots(links, space, "links")
    return signed.select("doc_id", "copy", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "copy", "n_shingles", F.coalesce("root", "node").alias("root"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id, a null one only if no other has an id.

    Rows count by doc_id and text, so an id that two different texts share loses only the text that is a copy. Of repeated
    rows any one stays. Texts without words are no copies of each other; only repeated rows with an id go.
    """
    rows = _placed(docs, width, percent).groupBy("doc_id", "copy").agg(F.count("*").alias("n"), F.min("root").alias("root"))
    firsts = rows.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "copy")).alias("first"))
    kept = Workspace(docs.sparkSession, "distinct-documents").keep(rows.join(firsts, "root", "left").where(
        "root is null or (doc_id <=> first.doc_id and copy = first.copy)").select(
        F.struct("doc_id", "copy").alias("row"), F.expr("n > 1 and (doc_id is not null or root is not null)").alias("repeated")), "kept")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy")).alias("row"))
    single = keyed.join(kept.where("not repeated"), "row", "left_semi")
    return single.union(keyed.join(kept.where("repeated"), "row", "left_semi").dropDuplicates(["row"]).select(single.columns)).select("doc.*")
