"""Near-duplicate documents: a set similarity join by chosen paths.

A document is its set of word shingles.  Each tree starts from all documents; a node picks
positions of a min-hash signature by its own hash, and its documents branch to a child for
every picked position, named by the minwise shingle there.  Similar documents mostly go the
same way.  Small nodes are compared exhaustively, and independent trees bring the recall to
near 1.  Every link is confirmed on the full sets.

Only classes are wanted, not all pairs.  So equal sets are joined first.  Then each node's
documents are compared with one of their own (in large nodes with several), and those found
similar count as one class; after that only documents of different classes are compared.  A
group of copies thus costs work in proportion to its size.

Documents of a node meet inside one task.  First their signatures tell which of them may have
a partner.  Then only these bring their texts, and only links that join classes leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.components import connected_components
from pagetally.llm.storage import numbered, stored
from pagetally.llm.words import mixed, shingle_sets

POSITIONS = 128
PIVOTS = 8
BLOCK = 1024
WORDS = 1 << 19
NAMES = 1 << 20
_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 32, (POSITIONS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (POSITIONS, 1), dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minwise shingle, as 32 bits, at each position."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(POSITIONS, np.iinfo(np.uint32).max, np.uint32)
    for low in range(0, len(short), 4096):
        hashes = short[low : low + 4096] * _FACTORS + _SHIFTS
        np.minimum(lowest, hashes.min(axis=1), out=lowest)
    return lowest


def sketch_udf(width: int, trees: int):
    """A column function of a text: the size of its set, a 128-bit key equal for equal sets,
    its nodes below the roots of all trees and one byte for each position of its signature."""

    def sketches(texts: pa.Array) -> pa.Array:
        sizes, first, second, signatures = [], [], [], []
        for own in shingle_sets(texts, width):
            spread = mixed(own)
            lowest = signature(own)
            sizes.append(len(own))
            first.append(int(spread.sum(dtype=np.uint64).astype(np.int64)))
            second.append(int(np.bitwise_xor.reduce(mixed(spread + np.uint64(1))).astype(np.int64)))
            signatures.append(lowest)
        full = np.array(signatures, np.uint32).reshape(-1, POSITIONS)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(first, pa.int64()),
                pa.array(second, pa.int64()),
                first_nodes(full, trees),
                pa.array([x.tobytes() for x in full.astype(np.uint8)], pa.binary()),
            ],
            names=["n_shingles", "key_1", "key_2", "nodes", "brief"],
        )

    return F.arrow_udf(
        sketches, "n_shingles long, key_1 long, key_2 long, nodes array<long>, brief binary"
    )


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def branches(nodes: np.ndarray, signatures: np.ndarray, second: float) -> pa.Array:
    """The children of each row's node that the row goes to: one, or two in a share of nodes."""
    found = []
    for k in (1, 2):
        position = mixed(nodes + np.uint64(k)) % np.uint64(POSITIONS)
        token = signatures[np.arange(len(nodes)), position.astype(np.int64)].astype(np.uint64)
        found.append(mixed(mixed(nodes) ^ (token << np.uint64(8)) ^ position))
    taken = np.ones((len(nodes), 2), bool)
    taken[:, 1] = (mixed(nodes + np.uint64(3)) >> np.uint64(11)) < second * 2**53
    ends = np.concatenate([[0], np.cumsum(taken.sum(axis=1))])
    values = np.stack(found, axis=1)[taken].view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def first_nodes(signatures: np.ndarray, trees: int) -> pa.Array:
    """The nodes below the roots of all trees that each row goes to, two in each."""
    roots = [np.full(len(signatures), t * 1000, np.uint64) for t in range(1, trees + 1)]
    below = [np.asarray(branches(x, signatures, 1.0).values).reshape(-1, 2) for x in roots]
    ends = np.arange(len(signatures) + 1) * 2 * trees
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(below, axis=1).ravel()))


def child_nodes(least: float):
    """A column function of a node and a brief signature: the node's children that the row goes to.

    On average one for each unit of the least similarity, so that similar documents are
    expected to stay together in at least one child however deep the tree goes.
    """

    def nodes(own: pa.Array, column: pa.Array) -> pa.Array:
        return branches(own.to_numpy().view(np.uint64), _rows(column, np.uint8), 1 / least - 1)

    return F.arrow_udf(nodes, "array<long>")


def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    equal = _rows(left, np.uint8) == _rows(right, np.uint8) if len(left) else np.zeros((0, 1))
    return pa.array(equal.mean(axis=1) if len(left) else [], pa.float64())


def _likely(percent: int):
    """Whether the sets x and y can reach the similarity, by their sizes and signatures.

    The signatures' agreement may lie four standard deviations below the threshold.
    """
    least = percent / 100
    floor = least - 4 * (least * (1 - least) / POSITIONS) ** 0.5
    sizes = F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent
    return sizes & (F.arrow_udf(_agreement, "double")("x.brief", "y.brief") >= floor)


def named_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, text), stored, of the documents in ids (doc_id).

    Most other texts are left out before any shuffle, by a hash of their ids: it has
    at most NAMES values, so that the named ones fit into a broadcast whatever the input.
    """
    ids = ids.distinct()
    name = F.pmod(F.xxhash64("doc_id"), F.lit(NAMES)).alias("name")
    return stored(
        texts.select("doc_id", "text", name)
        .join(F.broadcast(ids.select(name).distinct()), "name", "left_semi")
        .join(ids, "doc_id", "left_semi")
        .select("doc_id", "text"),
        "named-texts",
    )


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    pairs = stored(pairs, "pairs")
    texts = named_texts(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")), texts)

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(shingle_sets(left, width), shingle_sets(right, width), strict=True):
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .where(F.arrow_udf(similar, "boolean")("text_a", "text_b"))
        .select("a", "b")
    )


def in_cells(nodes: DataFrame) -> DataFrame:
    """nodes (node, blocks, doc_id, ...) dealt into cells, in which any two documents of a node meet.

    A node is split into so many blocks, with a cell for every two of them: a document is copied
    once for each block of its node, and never paired by Spark.
    """
    own = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks")).cast("int")
    spread = nodes.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    cell = F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
    return spread.withColumn("cell", cell).drop("node", "blocks", "own", "other")


def each_cell(rows: DataFrame, compare, schema: str) -> DataFrame:
    """What `compare` makes of the rows of each cell, which it gets as one Arrow table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            cells = table["cell"].to_numpy()
            edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist()]
            yield from compared(table, edges)
            kept = table.slice(edges[-1])  # its cell may go on in the next batch
        if kept is not None and len(kept):
            yield from compared(kept, [0, len(kept)])

    def compared(table: pa.Table, edges: list[int]) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        found = [compare(table.slice(a, b - a)) for a, b in zip(edges, edges[1:]) if b - a > 1]
        found = [x for x in found if len(x)]
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def likely_members(percent: int):
    """The documents of a cell that may reach the similarity with one of another class.

    Judged by their sizes and signatures, whose agreement may lie four standard deviations
    below the threshold.  The cell is a node for the comparison of texts, in one block for
    about every WORDS shingles.
    """
    least = percent / 100
    floor = least - 4 * (least * (1 - least) / POSITIONS) ** 0.5

    def members(cell: pa.Table) -> pa.Table:
        classes, sizes = cell["class"].to_numpy(), cell["n_shingles"].to_numpy()
        briefs = _rows(cell["brief"].combine_chunks(), np.uint8)
        found = np.zeros(len(cell), bool)
        step = max(1, (1 << 22) // (len(cell) * POSITIONS))
        for low in range(0, len(cell), step):
            own = slice(low, low + step)
            near = (briefs[own, None, :] == briefs[None, :, :]).mean(axis=2) >= floor
            near &= classes[own, None] != classes
            near &= np.minimum(sizes[own, None], sizes) * 100 >= np.maximum(sizes[own, None], sizes) * percent
            found[own] = near.any(axis=1)
        blocks = np.full(len(cell), 1 + sizes[found].sum() // WORDS, np.int32)
        named = cell.select(["cell", "doc_id", "class"]).rename_columns(["node", "doc_id", "class"])
        return named.append_column("blocks", pa.array(blocks)).filter(pa.array(found))

    return members


def common_shingles(sets: list[np.ndarray], entries: int = 1 << 22) -> np.ndarray:
    """How many shingles each two of the sets share, found with matrices of so many entries."""
    columns = max(1, entries // len(sets))
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[place]
    owner, column = owner[shared[place]], column[shared[place]]
    common = np.zeros((len(sets), len(sets)), np.int32)
    for low in range(0, int(shared.sum()), columns):
        part = (column >= low) & (column < low + columns)
        held = np.zeros((len(sets), min(columns, int(shared.sum()) - low)), np.float32)
        held[owner[part], column[part] - low] = 1
        common += (held @ held.T).astype(np.int32)
    return common


def joining_links(width: int, percent: int):
    """Links (a, b) between classes with similar documents in a cell, confirmed on full sets.

    Classes that the cell's other links join already get no further link.
    """

    def links(cell: pa.Table) -> pa.Table:
        own = cell["class"].to_numpy()
        classes = own.copy()
        sets = list(shingle_sets(cell["text"].combine_chunks(), width))
        sizes, common = np.array([len(x) for x in sets]), common_shingles(sets)
        found = []
        for i in range(len(own)):
            shared = common[i].astype(np.int64)
            similar = 100 * shared >= percent * (sizes[i] + sizes - shared)
            others = np.flatnonzero(similar & (classes != classes[i]))
            for joined, first in zip(*np.unique(classes[others], return_index=True), strict=True):
                found.append((own[i], own[others[first]]))
                classes[classes == joined] = classes[i]
        return pa.table({k: pa.array([x[j] for x in found], pa.int64()) for j, k in enumerate("ab")})

    return links


def pivot_pairs(level: DataFrame, small: int) -> DataFrame:
    """(a, b) of each document and the pivots of its nodes: the smallest id, or in nodes of more
    than `small` documents PIVOTS random ones."""
    drawn = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(PIVOTS)]
    pivots = (
        level.groupBy("node")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.array(*drawn).alias("drawn"))
        .where("n > 1")
        .select("node", F.explode(F.when(F.col("n") > small, F.array_distinct("drawn")).otherwise(F.array("first"))).alias("b"))
    )
    return level.join(pivots, "node").select(F.col("doc_id").alias("a"), "b").where("a != b").distinct()


def similar_documents(
    docs: DataFrame,
    width: int = 3,
    percent: int = 85,
    trees: int = 4,
    small: int = 64,
    depth: int = 5,
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of docs.

    Documents whose sets of `width`-word shingles have a Jaccard similarity of `percent`
    hundredths or more are linked; component_id is the smallest id reachable by links.  Texts
    that are null or have no words link with nothing.  Rows without an id get the class of an
    equal text, if there is one, and start no class.  Nodes still large at the last depth are
    compared all the same, and so are those with a class of a quarter of their documents or
    more: near copies go the same ways, so deeper nodes would only repeat their comparison.
    """
    sketched = stored(
        docs.select("doc_id", sketch_udf(width, trees)("text").alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    keys = ["key_1", "key_2", "n_shingles"]
    sets = stored(
        sketched.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*keys)
        .agg(F.min("doc_id").alias("doc_id"), F.first("nodes").alias("nodes"), F.first("brief").alias("brief")),
        "distinct-sets",
    )
    brief = sets.select("doc_id", "n_shingles", "brief")
    level = sets.select("doc_id", F.explode("nodes").alias("node"))
    stars = (
        pivot_pairs(level, small)
        .join(brief.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(brief.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(_likely(percent))
        .select("a", "b")
    )
    links = stored(confirmed(stars, docs, width, percent), "confirmed-links")
    classes = stored(connected_components(links), "classes")

    level = level.join(classes, F.col("doc_id") == F.col("id"), "left").select(
        "node", "doc_id", F.coalesce("component_id", "doc_id").alias("class")
    )
    likely, whole = None, (F.col("n") <= small) | (F.col("largest") * 4 >= F.col("n"))
    for at in range(1, depth + 1):
        mixed_nodes = (
            level.groupBy("node", "class")
            .agg(F.count("*").alias("n"))
            .groupBy("node")
            .agg(F.sum("n").alias("n"), F.max("n").alias("largest"), F.count("*").alias("classes"))
            .where("classes > 1")
            .select("node", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), whole.alias("whole"))
        )
        level = stored(level.join(mixed_nodes, "node"), "open-nodes")
        ready = (level if at == depth else level.where("whole")).drop("whole")
        members = each_cell(
            in_cells(ready.join(brief, "doc_id")),
            likely_members(percent),
            "node long, doc_id long, class long, blocks int",
        )
        likely = members if likely is None else likely.unionAll(members)
        large = level.where("not whole")
        if at == depth or large.isEmpty():
            break
        level = stored(
            large.join(brief.select("doc_id", "brief"), "doc_id").select(
                "doc_id", "class", F.explode(child_nodes(percent / 100)("node", "brief")).alias("node")
            ),
            "nodes",
        )
    likely = stored(likely, "likely-members")
    texts = named_texts(likely.select("doc_id"), docs)
    more = each_cell(in_cells(likely.join(texts, "doc_id")), joining_links(width, percent), "a long, b long")
    joined = connected_components(more).select(F.col("id").alias("class"), F.col("component_id").alias("joined_id"))

    found = sketched.select("doc_id", *keys).join(
        sets.select(*keys, F.col("doc_id").alias("first_id")), keys, "left"
    )
    found = found.join(classes, F.col("first_id") == F.col("id"), "left")
    component = F.coalesce("joined_id", "class", "doc_id")
    return found.withColumn("class", F.coalesce("component_id", "first_id")).join(joined, "class", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs with one left of each group of near-duplicates, all columns kept.

    The row of the smallest id stays, one without an id only if no other has one.  Of rows
    that repeat an id and are near-duplicates of each other, one stays.
    """
    rows = numbered(docs, "numbered-documents")
    texts = rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text"))
    groups = similar_documents(texts, width, percent).select(F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), "number")
    kept = (
        rows.select("number", order.alias("order"))
        .join(groups, "number")
        .groupBy("component_id")
        .agg(F.min("order")["number"].alias("number"))
    )
    return rows.join(kept.select("number"), "number", "left_semi").select("row.*")
