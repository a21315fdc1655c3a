"""Documents whose sets of word n-grams are alike, by an exact prefix-filtered join.

1. All n-grams are ordered rare first. Two sets with a Jaccard similarity of ``PERCENT`` or more share an
   n-gram within a short prefix of this order, so only prefixes are shuffled, by n-gram.
2. Documents that meet at a prefix n-gram are compared only if their sizes (length filter) and the places
   of the n-gram (positional filter) allow enough overlap, and if sketches of the sets differ in few enough
   bits (bitmap filter). Before two sets are intersected, the sizes of their parts on either side of a pivot
   are (suffix filter).
3. A group of near copies meets at many n-grams. Each document is first compared with one centre, an
   earlier document, then with its neighbours in order of size, and at last all pairs that aren't connected yet
   are compared. That finds the same groups as comparing all pairs, without listing the pairs within a group.

N-grams and sets are handled as 64-bit hashes, of which 48 bits are kept to compare two sets. Equal sets are one
node from the start.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.stored import stored
from salesgrid.llm.text_pieces import blocks, mix, ragged, words
from salesgrid.llm.workers import map_batches
from salesgrid.operators.components import connected_components

GRAM = 5
PERCENT = 80
SLOTS = 1 << 20  # of the frequency table, which therefore has a fixed size
CROWDED = 100_000  # documents of an n-gram that one task compares with the same centre, about
FEW_PAIRS = 500_000  # pairs of 16 bytes that are broadcast at most
LEAST_MEETINGS = 3  # that similar sets have within slightly longer prefixes than one meeting needs
PART_SEEN = 8  # times as many meetings are allowed for where a pair's n-grams have been compared in part
SKETCH = [f"sketch_{i}" for i in range(8)]  # columns of 64 bits each
NEIGHBOURS = 16  # of the same n-gram that a document is compared with in the first go


def gram_sets(texts: list[str]) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its word n-grams; fewer words make one n-gram, none make none."""
    found = words(texts)
    sizes = np.diff(found.rows)
    counts = np.where(sizes >= GRAM, sizes - GRAM + 1, np.minimum(sizes, 1))
    first = ragged(found.rows[:-1], counts)
    end = np.repeat(found.rows[1:], counts)
    keys = np.append(found.keys, np.uint64(0))
    grams = np.zeros(len(first), np.uint64)
    for i in range(GRAM):
        grams = mix(grams * np.uint64(0x9FB21C651E98DF25) + np.where(first + i < end, keys[np.minimum(first + i, len(keys) - 1)], 0))
    return [np.unique(g) for g in np.split(grams, np.cumsum(counts)[:-1])]


def _node(grams: np.ndarray) -> int:
    """One number for a set, equal for equal sets."""
    total = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total]))[0].astype(np.int64))


def sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that tell for groups of n-grams whether the set holds an odd number of them. A bit only differs between two sets
    if an n-gram of its group is in one of them alone."""
    bits = 64 * len(SKETCH)
    odd = np.bincount((mix(grams) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def needed_overlap(left: Column, right: Column) -> Column:
    """Common n-grams that sets of these sizes need: PERCENT / (100 + PERCENT) of their sum."""
    return F.ceil((left + right) * PERCENT / (100 + PERCENT))


def enough_meetings(meetings: Column, size: Column, other_size: Column, times: int) -> Column:
    """Whether sets that meet at so many n-grams of their prefixes can be alike: all else they share lies behind one of
    the prefixes. Where only some of the meetings were counted, ``times`` allows for the others."""
    behind = F.ceil(F.greatest(size, other_size) * PERCENT / 100) - 1
    return meetings * times + behind >= needed_overlap(size, other_size)


def _sum_tables(parts: DataFrame, slots: int) -> np.ndarray:
    """Add up tables of counts that came in rows (part, counts); the sum has a fixed size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    table = np.zeros(slots, np.uint32)
    for part, counts in map_batches(parts.repartition("part"), add, "part int, counts binary").toPandas().itertuples(index=False):
        table[part * _PART:(part + 1) * _PART] = np.frombuffer(counts, np.uint32)
    return table


_PART = 1 << 14


def _table_rows(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    used = [i for i in range(len(table) // _PART) if table[i * _PART:(i + 1) * _PART].any()]
    yield pa.RecordBatch.from_arrays([
        pa.array(used, pa.int32()), pa.array([table[i * _PART:(i + 1) * _PART].tobytes() for i in used], pa.binary())],
        ["part", "counts"])


def gram_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents hold the n-grams of each slot; every document counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for texts in blocks(batch.column(0).to_pylist()):
                grams = np.concatenate(gram_sets(texts))
                table += np.bincount((grams % SLOTS).astype(np.int64), minlength=SLOTS).astype(np.uint32)
        yield from _table_rows(table)

    return _sum_tables(map_batches(docs.select("text"), run, "part int, counts binary"), SLOTS)


def _members(nodes: DataFrame) -> np.ndarray:
    """A table that tells for sure which sets are not among the nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            table[batch.column(0).to_numpy().view(np.uint64) % SLOTS] = 1
        yield from _table_rows(table)

    return _sum_tables(map_batches(nodes, run, "part int, counts binary"), SLOTS)


def prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """(doc_id, node, size, prefix) per document: its rarest n-grams in order, one of which any similar set
    has among its own. Only the first of equal sets in a task carries them."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1).to_pylist()):
                sets = gram_sets(texts)
                nodes = [_node(s) for s in sets]
                kept: list[np.ndarray | None] = []
                for node, grams in zip(nodes, sets):
                    if node in seen or not len(grams):
                        kept.append(None)
                        continue
                    seen.add(node)
                    rare_first = np.lexsort((grams, shared.value[grams % SLOTS]))
                    length = len(grams) - (len(grams) * PERCENT + 99) // 100 + 1
                    kept.append(grams[rare_first[:length]].view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)), pa.array(nodes, pa.int64()),
                    pa.array([len(s) for s in sets], pa.int32()), pa.array(kept, pa.list_(pa.int64()))],
                    ["doc_id", "node", "size", "prefix"])
                done += len(texts)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id bigint, node bigint, size int, prefix array<bigint>")


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, node, size) and the set's sketch per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1).to_pylist()):
                sets = gram_sets(texts)
                bits = np.ascontiguousarray(np.stack([sketch(s) for s in sets]).T)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)), pa.array([_node(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int32()), *map(pa.array, bits)], ["doc_id", "node", "size", *SKETCH])
                done += len(texts)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       ", ".join(["doc_id bigint, node bigint, size int", *[f"{c} bigint" for c in SKETCH]]))


def _with_centres(postings: DataFrame, *dealt_by: str) -> DataFrame:
    """Postings of n-grams that nodes of similar sizes share, each with a centre: the n-gram's first node by size
    that is large enough for a similarity. A node that is too far from the next smaller and the next larger one
    is too far from all; only for dealt n-grams (salt > 0) these may be in another task. A posting's rank counts the n-gram's nodes in that order. A task reads its
    postings in order and holds a batch at a time."""
    names = ["gram", "salt", "size", "node", "place"]
    added = ["rank", "c_size", "c_node", "c_place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((5, 0), np.int64)  # the last row given out, and one that waits for its successor
        given, group, rank, centre = 0, None, 0, (0, 0, 0)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = [c.to_numpy().astype(np.int64) for c in batch.columns]
                rows = np.concatenate([rows, np.stack(new)], axis=1)
            if not rows.shape[1]:
                continue
            repeated = np.r_[False, (rows[:4, 1:] == rows[:4, :-1]).all(axis=0)]
            rows = rows[:, ~repeated]
            near = np.r_[False, (rows[:2, 1:] == rows[:2, :-1]).all(axis=0) & (rows[2, :-1] * 100 >= PERCENT * rows[2, 1:])]
            shared = near | np.r_[near[1:], False] | (rows[1] > 0)
            end = rows.shape[1] - (batch is not None)
            give = given + np.flatnonzero(shared[given:end])
            centres = np.empty((len(give), 4), np.int64)
            for k, (gram, salt, size, node, place) in enumerate(rows[:, give].T.tolist()):
                rank = rank + 1 if (gram, salt) == group else 0
                if not rank or centre[0] * 100 < PERCENT * size:
                    group, centre = (gram, salt), (size, node, place)
                centres[k] = (rank, *centre)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*rows[:, give], *np.ascontiguousarray(centres.T))],
                                             [*names, *added])
            given = min(1, end)
            rows = rows[:, max(end - 1, 0):]

    ordered = (postings.select(*[F.col(c).cast("long") for c in names]).repartition(*dealt_by)
               .sortWithinPartitions("gram", "salt", "size", "node"))
    return map_batches(ordered, run, ", ".join(f"{c} bigint" for c in [*names, *added]))


def _possible(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Length and positional filter for two sets that meet at an n-gram."""
    return ((F.least(size, other_size) * 100 >= F.greatest(size, other_size) * PERCENT)
            & (F.least(size - place, other_size - other_place) >= needed_overlap(size, other_size)))


def _pack(grams: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, which keep the order and are enough to compare two sets."""
    return (grams >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    grams = np.zeros((len(packed) // 6, 8), np.uint8)
    grams[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return grams.view("<u8").ravel()


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, grams): the whole sets of the given nodes."""
    wanted = docs.sparkSession.sparkContext.broadcast(_members(nodes))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in blocks(batch.column(0).to_pylist()):
                found = {_node(s): s for s in gram_sets(texts)}
                new = [n for n in found if n not in seen and wanted.value[n % SLOTS]]
                seen.update(new)
                yield pa.RecordBatch.from_arrays([
                    pa.array(new, pa.int64()), pa.array([_pack(found[n]) for n in new], pa.binary())], ["node", "grams"])

    return (map_batches(docs.select("text"), sets, "node bigint, grams binary").join(nodes, "node", "left_semi")
            .groupBy("node").agg(F.first("grams").alias("grams")))


def _ends(pairs: DataFrame) -> DataFrame:
    """The nodes of the pairs."""
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def _sets_for(docs: DataFrame, nodes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The sets of the nodes, which may repeat, besides those known already."""
    nodes = nodes.distinct()
    if known is None:
        return stored(_sets_of(docs, nodes))
    nodes = stored(nodes.join(known, "node", "left_anti"))
    return known if nodes.isEmpty() else known.union(stored(_sets_of(docs, nodes)))


def _similar(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are alike enough. Few pairs are sent to the sets, so that only the sets
    they need are shuffled; many are shuffled with them."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [similar_sets(_unpack(x), _unpack(y))
                     for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    if pairs.count() <= FEW_PAIRS:
        right = right.join(F.broadcast(pairs.select("b").distinct()), "b", "left_semi")
        pairs = F.broadcast(pairs)
    both = left.join(pairs, "a").join(right, "b")
    return map_batches(both.select("a", "b", "x", "y"), verify, "a bigint, b bigint")


def similar_sets(x: np.ndarray, y: np.ndarray, depth: int = 3) -> bool:
    """Whether sorted sets reach the similarity. The suffix filter bounds their overlap by the smaller part
    on each side of a pivot before they are intersected."""
    need = -(-(len(x) + len(y)) * PERCENT // (100 + PERCENT))

    def most(x: np.ndarray, y: np.ndarray, depth: int) -> int:
        if not depth or min(len(x), len(y)) < 16:
            return min(len(x), len(y))
        i = len(x) // 2
        j = int(np.searchsorted(y, x[i]))
        return most(x[:i], y[:j], depth - 1) + most(x[i:], y[j:], depth - 1)

    if most(x, y, depth) < need:
        return False
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return int((y[at] == x).sum()) >= need


def similar_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, size, component_id) for every row of (doc_id, text): the number of distinct n-grams and the
    smallest doc_id among the documents that links reach, its own included.

    Texts without words (null, empty or blank) have size 0 and link with nothing. Repeated rows are one group."""
    frequencies = gram_frequencies(docs)
    # An n-gram of very many prefixes is dealt to several tasks, whose centres then meet.
    postings = (prefixes(docs, frequencies).where("prefix is not null").select("node", "size", F.posexplode("prefix").alias("place", "gram"))
                .join(F.broadcast(_crowded(docs, frequencies)), F.pmod("gram", F.lit(SLOTS)) == F.col("slot"), "left")
                .withColumn("salt", F.coalesce(F.pmod("node", "deals") + 1, F.lit(0))))
    met = stored(_with_centres(postings, "gram", "salt"))
    split = met.where("salt > 0").select("gram").distinct()
    centres = _with_centres(met.where("node = c_node").join(split, "gram").withColumn("salt", F.lit(0)), "gram")
    # Each node is first compared with the centre that it meets most often, if often enough. A centre comes before its nodes in
    # order of size, so these links join a group of near copies with at most one link a node.
    apart = F.col("node") != F.col("c_node")
    first = stored(met.union(centres).where(apart & _possible(*map(F.col, ("size", "place", "c_size", "c_place"))))
             .groupBy("node", "c_node", "size", "c_size").count()
             .where(enough_meetings(F.col("count"), F.col("size"), F.col("c_size"), PART_SEEN))
             .groupBy("node").agg(F.max_by("c_node", F.struct("count", "c_node")).alias("c_node"))
             .select(F.col("node").alias("a"), F.col("c_node").alias("b")))
    sets = _sets_for(docs, _ends(first))
    links = stored(_similar(sets, first))
    tried = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    groups, whole = _under_centres(links), False

    sized = stored(sketches(docs))
    sketched = sized.select("node", *SKETCH).dropDuplicates(["node"])
    # Near copies that no centre joined are like many of their group, so they are first compared with their neighbours only.
    # Otherwise the pairs would grow with the square of the group.
    near, complete = NEIGHBOURS, False
    while True:
        mixed = stored(_mixed(met, groups).join(sketched, "node"))
        many = _many_pairs(mixed)
        last = not near or near > NEIGHBOURS and not many
        pairs = _unconnected(mixed) if last else _neighbours(mixed, near)
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"))
        if not complete:  # with many pairs, the texts are read once for all goes
            sets, complete = _sets_for(docs, mixed.select("node") if many else _ends(pairs), sets), many
        new = stored(_similar(sets, pairs))
        found = not new.isEmpty()
        if found or not whole:
            # A group's links to its root say as much as the links that made it, and are quicker to follow.
            groups, whole = connected_components(groups.toDF("a", "b").union(new if whole else links.union(new))), True
        if last:
            break
        tried = tried.union(pairs)
        near = near * NEIGHBOURS if found else 0
    rooted = (sized.select("doc_id", "node", "size").join(groups, "node", "left")
              .withColumn("root", F.when(F.col("size") > 0, F.coalesce("root", "node"))))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("size"), F.coalesce("least", "doc_id").alias("component_id"))


def _under_centres(links: DataFrame) -> DataFrame:
    """(node, root) for nodes linked to a centre (a, b): the centre's own centre, up to four links away.

    Nodes with the same root are connected; connected ones can still have different roots, which costs comparisons but
    loses no link."""
    up = links.toDF("node", "root")
    for _ in range(2):
        above = up.toDF("root", "above")
        up = up.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
    return stored(up)


def _crowded(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """(slot, deals): slots of the frequency table that hold far more than others, and in how many parts their
    n-grams are dealt. At most a few thousand slots stand out so far, as the counts add up to the corpus."""
    limit = max(CROWDED, 64 * float(frequencies.mean()))
    slots = np.flatnonzero(frequencies > limit)
    return docs.sparkSession.createDataFrame(
        [(int(s), int(frequencies[s] // limit) + 1) for s in slots], "slot bigint, deals bigint")


def _mixed(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of n-grams that nodes of different groups share, with the node's group (root) and the
    n-gram's largest one."""
    rooted = (met.select("gram", "salt", "rank", "node", "size", "place").join(groups, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    largest = (rooted.groupBy("gram", "root").count().groupBy("gram")
               .agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("roots"))
               .where("roots > 1").drop("roots"))
    return rooted.join(largest, "gram")


def _many_pairs(mixed: DataFrame) -> bool:
    """Whether comparing all that isn't connected takes more pairs than two more goes among neighbours.

    Postings behind the place where sets of the same size must have met make no pairs, see ``_pairs``."""
    size = F.col("size")
    early = mixed.where(F.col("place") < size - needed_overlap(size, size) + LEAST_MEETINGS)
    counts = early.groupBy("gram").agg(F.count("*").alias("n"), F.count_if(F.col("root") != F.col("largest")).alias("others"))
    pairs, postings = counts.agg(F.sum(F.col("n").cast("double") * F.col("others")), F.sum("n")).first()
    return (pairs or 0) > 2 * NEIGHBOURS * (postings or 0)


def _pairs(x: DataFrame, y: DataFrame, *on: str, also: str, times: int) -> DataFrame:
    """Possible pairs (a, b) of x and y that meet at enough n-grams and lie in different groups.

    Only meetings within the first ``cut`` n-grams of both sets count: all else that the sets share lies behind one of the
    cuts. These are so long that similar sets have ``LEAST_MEETINGS`` there, or as long as the prefixes. ``times`` allows
    for meetings that x and y leave out."""
    x, y = x.alias("x"), y.alias("y")
    sizes = F.col("x.size"), F.col("y.size")
    need = needed_overlap(*sizes)
    cuts = [F.least(size - need + LEAST_MEETINGS, size - F.ceil(size * PERCENT / 100) + 1) for size in sizes]
    fits = ((F.least(*sizes) * 100 >= F.greatest(*sizes) * PERCENT) & (F.col("x.root") != F.col("y.root"))
            & (F.col("x.place") < cuts[0]) & (F.col("y.place") < cuts[1]))
    for name in on:
        fits &= F.col(f"x.{name}") == F.col(f"y.{name}")
    differing = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH), F.lit(0))
    fits &= differing <= sizes[0] + sizes[1] - 2 * need
    missing = need - F.greatest(sizes[0] - cuts[0], sizes[1] - cuts[1])
    return (x.join(y, fits & F.expr(also))
            .groupBy(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .agg(F.count("*").alias("n"), F.max(missing).alias("missing"))
            .where(F.col("n") * times >= F.col("missing")).select("a", "b"))


def _neighbours(mixed: DataFrame, near: int) -> DataFrame:
    """The possible pairs whose ranks at an n-gram are at most so far apart."""
    block = F.floor(F.col("rank") / near)
    return _pairs(mixed.withColumn("block", F.explode(F.array(block, block + 1))), mixed.withColumn("block", block),
                  "gram", "salt", "block", also=f"y.rank > x.rank and y.rank - x.rank <= {near}", times=PART_SEEN)


def _unconnected(mixed: DataFrame) -> DataFrame:
    """All possible pairs. At each n-gram, the members of its largest group needn't be compared with each
    other, so one side leaves that group out."""
    return _pairs(mixed.where("root != largest"), mixed, "gram", also="y.root = y.largest or x.node < y.node", times=1)
