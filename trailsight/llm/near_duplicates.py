"""Group near-duplicate documents with an LSH forest of MinHash signatures.

Each document's word shingles give a signature of minimum hashes. The forest sorts all signatures in several orders; where
two documents share a long prefix they are likely similar. A document is compared with its nearest neighbours that belong
to another group, on both sides and in every order, however deep the shared prefix is there: in thin regions a short prefix
is enough, in dense ones only the closest are met. Candidates are confirmed on their full shingle sets, groups that turn out
to be linked are joined, and the search goes on between the remaining groups until it finds no more links. This joins most of
every group without comparing all of its pairs. At last, all documents that begin alike in some order and are still in
different groups are compared on their full shingle sets, so that no look-alike between two documents can hide their link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsight.functions.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from trailsight.llm.columns import free_name
from trailsight.llm.textbytes import LOWER, NOT_SPACE, SpanHashes, mix, pieces, window_hashes, words
from trailsight.session import cut_lineage, run_dir

SHINGLE = 5
ORDERS = 24
#: Minimum hashes that two documents must share at the front of an order; no two orders begin with the same ones.
FRONT = 3
#: Minimum hashes that an order sorts by.
DEPTH = 8
VALUES = ORDERS * FRONT
#: Candidates share at least this part of their minimum hashes; true links at 0.75 fall below it once in a million.
LEAST_SHARED = 0.5
#: Rows with the same front are compared in chunks of this size.
CHUNK = 1024
#: Shingle sets of candidates are broadcast up to this size, and shuffled beyond it.
BROADCAST_BYTES = 16 << 20
_HASH_BITS = np.uint64((1 << 52) - 1)


def _shingle_sets(piece) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes (52 bits) of each document, and where each document's begin."""
    data = LOWER[piece.data]
    begin, end, first = words(piece, NOT_SPACE, data)
    hashes = SpanHashes(data).of(begin, end)
    n = np.diff(first)
    doc = np.repeat(np.arange(piece.rows, dtype=np.uint64), n)
    windows = window_hashes(hashes, SHINGLE)
    inside = doc[SHINGLE - 1:] == doc[:len(windows)]
    found, owner = [windows[inside]], [doc[:len(windows)][inside]]
    for size in range(1, SHINGLE):  # texts shorter than a shingle are one shingle
        short = np.flatnonzero(n == size)
        found.append(np.array([window_hashes(hashes[a:a + size], size)[0] for a in first[short]], np.uint64))
        owner.append(short.astype(np.uint64))
    both = np.unique((np.concatenate(owner) << np.uint64(52)) | (np.concatenate(found) & _HASH_BITS))
    return both & _HASH_BITS, np.searchsorted(both >> np.uint64(52), np.arange(piece.rows + 1, dtype=np.uint64))


def _signatures(batches):
    """Size, identity (two sums over the set) and minimum hashes of each document's shingle set."""
    random = np.random.default_rng(1)
    factors = random.integers(0, 1 << 31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, VALUES).astype(np.uint32)
    for batch in batches:
        for piece in pieces(batch["text"], rows=4096):
            shingles, bounds = _shingle_sets(piece)
            sizes, full = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            identity, values = np.zeros((piece.rows, 2), np.uint64), np.zeros((piece.rows, VALUES), ">u4")
            if len(full):
                at, mixed = bounds[full], mix(shingles)
                identity[full, 0] = np.add.reduceat(mixed, at)
                identity[full, 1] = np.add.reduceat(mix(mixed), at)
                short = (mixed >> np.uint64(32)).astype(np.uint32)
                for k in range(VALUES):
                    order = (short ^ shifts[k]) * factors[k]
                    order = (order ^ (order >> np.uint32(15))) * np.uint32(0x846CA68B)
                    values[full, k] = np.minimum.reduceat(order ^ (order >> np.uint32(16)), at)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(piece.first, piece.rows), pa.array(sizes), *(pa.array(x.astype(np.int64)) for x in identity.T),
                 pa.array([v.tobytes() for v in values], pa.binary())], names=["doc_id", "n_shingles", "set1", "set2", "signature"])


def _orders(signatures: pa.Array) -> pa.Array:
    """The sort keys of every order: its own first values, then those of the following orders."""
    values = np.frombuffer(b"".join(signatures.to_pylist()), ">u4").reshape(-1, VALUES)
    picks = [(np.arange(DEPTH) + FRONT * order) % VALUES for order in range(ORDERS)]
    return pa.array([[row[p].tobytes() for p in picks] for row in values], pa.list_(pa.binary()))


def _same_front(table: pa.Table) -> np.ndarray:
    """For each row but the first, whether it shares order and front with the row before."""
    keys = np.frombuffer(b"".join(table["key"].to_pylist()), ">u4").reshape(-1, DEPTH)[:, :FRONT]
    tree = table["tree"].to_numpy()
    return (tree[1:] == tree[:-1]) & (keys[1:] == keys[:-1]).all(1)


def _with_neighbours(batches):
    """Rows of a sorted partition that share their front with a neighbour, or may share it with one in the next partition."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    same = _same_front(table)
    yield from table.filter(pa.array(np.append(same, True) | np.append(True, same))).to_batches()


def _candidates(batches):
    """Pairs of each row with the nearest rows of another group on both sides, if their signatures are alike enough."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    same, group, doc = _same_front(table), table["label"].to_numpy(), table["doc"].to_numpy()
    rows = np.arange(len(doc))
    region = np.append(0, np.cumsum(~same))
    run = np.flatnonzero(np.append(True, ~same | (group[1:] != group[:-1])))
    ends = np.append(run[1:], len(doc))
    which = np.searchsorted(run, rows, "right") - 1
    left, right = np.concatenate([run[which] - 1, rows]), np.concatenate([rows, ends[which]])
    ok = (left >= 0) & (right < len(doc))
    left, right = left[ok], right[ok]
    ok = region[left] == region[right]
    left, right = left[ok], right[ok]
    marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, VALUES)
    alike = np.concatenate([np.zeros(0, np.int64), *((marks[left[i:i + 50_000]] == marks[right[i:i + 50_000]]).sum(1) for i in range(0, len(left), 50_000))])
    near = alike >= LEAST_SHARED * VALUES
    a, b = doc[left[near]], doc[right[near]]
    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(alike[near])], names=["a", "b", "alike"])


def _full_sets(batches):
    for batch in batches:
        for piece in pieces(batch["text"], rows=4096):
            shingles, bounds = _shingle_sets(piece)
            sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc"].slice(piece.first, piece.rows), pa.array(sets, pa.binary())], names=["doc", "shingles"])


def _whole_cells(batches):
    """The rows of a partition sorted by cell, in tables that end where a cell ends."""
    waiting = []
    for batch in batches:
        if not len(cell := batch["cell"].to_numpy()):
            continue
        last = int(np.searchsorted(cell, cell[-1]))
        if last or waiting and waiting[0]["cell"][0].as_py() != cell[-1]:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _partners(cell: np.ndarray, label: np.ndarray):
    """For each row the rows after it in its cell that are in other groups: row, begin and end. Rows are sorted by cell and group."""
    ends = np.searchsorted(cell, cell, "right")
    change = np.flatnonzero(np.append((cell[1:] != cell[:-1]) | (label[1:] != label[:-1]), True)) + 1
    begins = change[np.searchsorted(change, np.arange(len(cell)), "right")]
    return ((row, begins[row], ends[row]) for row in np.flatnonzero(begins < ends))


def _alike_in_cells(percent: int):
    """New, smaller cells: rows of a cell whose signatures resemble each other across groups, as those of linked documents do.

    The bound lies seven standard deviations below what ``percent`` percent lead to, so a link is missed once in billions. A new
    cell is named after the documents in it: those that meet in several orders are in one cell, and need comparing only once.
    """
    part = percent / 100
    least = VALUES * part - 7 * (VALUES * part * (1 - part)) ** 0.5

    def run(batches):
        for table in _whole_cells(batches):
            cell, label, doc = (table[c].to_numpy() for c in ("cell", "label", "doc"))
            marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, VALUES)
            first, part, near = np.searchsorted(cell, cell), np.arange(len(doc)), np.zeros(len(doc), bool)
            for row, begin, end in _partners(cell, label):
                alike = begin + np.flatnonzero(np.count_nonzero(marks[begin:end] == marks[row], axis=1) >= least)
                near[alike] = True
                near[row] |= len(alike) > 0
                if (part[alike] != part[row]).any():
                    whole = part[first[row]:end]
                    whole[np.isin(whole, part[alike])] = part[row]
            member = np.unique(part[near], return_inverse=True)[1]
            names = np.zeros(len(doc), np.uint64)
            np.add.at(names, member, mix(doc[near].astype(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[near]), pa.array(label[near]), pa.array(names[member].astype(np.int64))], names=["doc", "label", "cell"])
    return run


def _links_in_cells(percent: int):
    """Links that join the groups of each cell; a pair whose groups are joined already is left out."""
    def run(batches):
        for table in _whole_cells(batches):
            cell, label, doc = (table[c].to_numpy() for c in ("cell", "label", "doc"))
            sets = table["shingles"].to_pylist()
            sizes = np.array([len(x) // 8 for x in sets])
            bounds = np.append(0, np.cumsum(sizes))
            known, shingles = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
            marked, found = np.zeros(len(known), np.int64), []
            group = np.unique(label, return_inverse=True)[1]
            for row, begin, end in _partners(cell, label):
                own = shingles[bounds[row]:bounds[row + 1]]
                marked[own] = 1
                common = np.add.reduceat(marked[shingles[bounds[begin]:bounds[end]]], bounds[begin:end] - bounds[begin])
                marked[own] = 0
                linked = begin + np.flatnonzero(100 * common >= percent * (sizes[row] + sizes[begin:end] - common))
                for other in linked:
                    if group[other] != group[row]:
                        found.append((doc[row], doc[other]))
                        group[group == group[other]] = group[row]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
    return run


def _keep(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written to the shared folder, and its number of rows; small tables go on in a few partitions."""
    df = cut_lineage(df)
    n = df.count()
    return (df.coalesce(8) if n <= DEFAULT_BROADCAST_ROWS else df), n


def _linked(percent: int):
    def test(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pa.array(out, pa.bool_())
    return test


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns doc and root, for links (a, b) of integers.

    Every step points the neighbours of each node at the smallest among them, so chains shorten by half or more.
    """
    edges, n = _keep(links.select(F.greatest("a", "b").alias("doc"), F.least("a", "b").alias("root")).where("doc <> root"))
    hint, before = F.broadcast if n <= DEFAULT_BROADCAST_ROWS else lambda df: df, None
    while True:
        both = edges.union(edges.select(F.col("root").alias("doc"), F.col("doc").alias("root")))
        least = both.groupBy("doc").agg(F.least(F.min("root"), F.first("doc")).alias("least"))
        wide = both.join(hint(least), "doc").where("root > doc").select(F.col("root").alias("doc"), F.col("least").alias("root"))
        least = wide.groupBy("doc").agg(F.min("root").alias("least"))
        edges, _ = _keep(wide.join(hint(least), "doc").select(F.col("root").alias("doc"), F.col("least").alias("root")).where(
            "doc <> root").union(least).distinct())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("doc", "root").cast("decimal(38,0)"))).first())
        if now == before:
            return edges
        before = now


def _confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> tuple[DataFrame, int]:
    """The pairs whose full shingle sets share ``percent`` percent of their union, and their number."""
    wanted, _ = _keep(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct())
    sets = cut_lineage(docs.join(broadcast_if_small(wanted), "doc", "left_semi").mapInArrow(_full_sets, "doc long, shingles binary"))
    small = (sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) <= BROADCAST_BYTES
    one, other = (sets.select(F.col("doc").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    if small:
        one, other = F.broadcast(one), F.broadcast(other)
    test = F.arrow_udf(_linked(percent), "boolean")
    return _keep(pairs.join(one, "a").join(other, "b").where(test("set_a", "set_b")).select("a", "b"))


def _remaining_links(labelled: DataFrame, docs: DataFrame, percent: int, parts: int) -> tuple[DataFrame, int]:
    """Links between all documents that share a front in some order and are in different groups, and their number.

    The rows of a front are dealt out in chunks and every two chunks meet in a cell, so no task has to hold a large front. They
    meet with their short signatures first: only rows that resemble another group's go on to be compared on their shingle sets.
    """
    rows = labelled.select("doc", "label", "marks", F.xxhash64("tree", F.substring("key", 1, 4 * FRONT)).alias("front"))
    mixed = cut_lineage(rows.groupBy("front").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"), F.min("label").alias("least"), F.max("label").alias("most"))
                        .where("least < most").select("front", "chunks"))
    rows = cut_lineage(rows.join(broadcast_if_small(mixed), "front").withColumn("chunk", F.pmod(F.xxhash64("doc"), "chunks")).select(
        "doc", "label", "marks", "front", "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")))
    cells = rows.select("doc", "label", "marks", F.xxhash64("front", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("cell"))
    cells = cut_lineage(cells.repartition(parts, "cell").sortWithinPartitions("cell", "label").mapInArrow(
        _alike_in_cells(percent), "doc long, label long, cell long").distinct())
    wanted = cut_lineage(cells.select("doc").distinct())
    sets = cut_lineage(docs.join(broadcast_if_small(wanted), "doc", "left_semi").mapInArrow(_full_sets, "doc long, shingles binary").where(
        F.length("shingles") > 0).distinct())
    if (sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) <= BROADCAST_BYTES:  # then no set is shuffled, however many cells it is in
        cells = cells.repartition(parts, "cell").join(F.broadcast(sets), "doc")
    else:
        cells = cells.join(sets, "doc").repartition(parts, "cell")
    return _keep(cells.sortWithinPartitions("cell", "label").mapInArrow(_links_in_cells(percent), "a long, b long").distinct())


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles share ``percent`` percent of their union or more; a text of
    fewer words is one shingle, a text without words is linked with nothing. ``component_id`` is the smallest id reachable
    over links, and the document with that id is ``kept``. Ids are integers. A document without an id joins no group and is
    kept; rows that share an id share a group.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = cut_lineage(plain.mapInArrow(_signatures, "doc_id long, n_shingles long, set1 long, set2 long, signature binary"))
    # equal sets are one document from here on, however many copies there are
    sets = cut_lineage(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set1", "set2").agg(
        F.min("doc_id").alias("doc"), F.first("signature").alias("signature")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lambda df: df.repartitionByRange(parts, "tree", "key", "doc").sortWithinPartitions("tree", "key", "doc")
    keys = sets.select("doc", F.posexplode(F.arrow_udf(_orders, "array<binary>")("signature")).alias("tree", "key"))
    thin = ordered(keys).mapInArrow(_with_neighbours, "doc long, tree int, key binary")
    marks = F.arrow_udf(lambda s: pa.array([x.as_py()[3::4] for x in s], pa.binary()), "binary")("signature")
    forest = cut_lineage(thin.join(sets.select("doc", marks.alias("marks")), "doc"))
    texts = plain.where("doc_id is not null").select(F.col("doc_id").alias("doc"), "text")

    spark = docs.sparkSession
    groups = spark.createDataFrame([], "doc long, root long")
    tested = spark.createDataFrame([], "a long, b long")
    closest = True
    while True:
        labelled = forest.join(broadcast_if_small(groups), "doc", "left").select("doc", "tree", "key", "marks", F.coalesce("root", "doc").alias("label"))
        pairs = ordered(labelled).mapInArrow(_candidates, "a long, b long, alike long").distinct().join(broadcast_if_small(tested), ["a", "b"], "left_anti")
        if closest:  # most groups are held together by everyone's closest neighbour
            ends = pairs.select(F.explode(F.array("a", "b")).alias("doc"), "a", "b", "alike")
            pairs = ends.groupBy("doc").agg(F.max_by(F.struct("a", "b"), F.struct("alike", "a", "b")).alias("p")).select("p.*").distinct()
        pairs, n = _keep(pairs.select("a", "b"))
        links, found = _confirm(pairs, texts, percent)
        if found:
            groups = connected(links.union(groups.select(F.col("doc").alias("a"), F.col("root").alias("b"))))
        elif not closest:
            links, found = _remaining_links(labelled, texts, percent, parts)
            if found:
                groups = connected(links.union(groups.select(F.col("doc").alias("a"), F.col("root").alias("b"))))
            break
        tested, closest = tested.union(pairs), closest and 10 * found > n

    roots = sets.join(groups, "doc", "left").select("set1", "set2", F.coalesce("root", "doc").alias("root"))
    whole = signed.drop("signature").join(roots, ["set1", "set2"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return whole.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id; all columns stay.

    Every row is a document of its own, also if it repeats another row's id or has none. The rows are numbered and written to
    the shared folder first, so that each keeps its number.
    """
    spark, row, folder = docs.sparkSession, free_name(docs, "row"), run_dir(docs.sparkSession, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = cut_lineage(group_near_duplicates(numbered, row, text, percent).select(F.col("doc_id").alias("row"), "component_id"))
    members = numbered.select(F.col(row).alias("row"), F.col(doc_id).alias("id")).join(groups, "row")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = members.groupBy("component_id").agg(F.min(order)["row"].alias("first"))
    gone = groups.join(first, "component_id").where("row <> first").select(F.col("row").alias(name := free_name(numbered, "gone_row")))
    return numbered.join(broadcast_if_small(cut_lineage(gone)), F.col(row) == F.col(name), "left_anti").select(docs.columns)
