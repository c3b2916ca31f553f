"""Near duplicates: documents whose sets of word shingles have a Jaccard similarity of at least a threshold, exactly.

Two such sets share one of their rarest shingles (prefix filter), so documents
meet in tiles, one for each shingle that is among the rarest of several. Tiles
with the same documents are dropped but for one, and large tiles are cut into
bands of similar set size that meet in pairs. In a tile, documents are compared
by hashed bitmaps: two bitmaps can't differ in more bits than the sets differ
in shingles, which bounds the overlap from above. What is left is compared
exactly, as sorted arrays.

Only whether documents are connected matters. Of the links of one spanning
forest per tile, the closest of each document is therefore checked first. What
may still be linked to another part is then gathered in clusters, so that each
document's set is sent to one place, and every pair that the bitmaps allow is
compared there; parts are joined at once, which gives no more links than there
are documents. Sets are larger than their texts, so that they are worked out
again where they are needed, not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import mixed, ranges, read_columns, shingle_sets, text_slices
from ledgerline.llm.graph import connected_components
from ledgerline.llm.keyfilter import mark_keys, marked_rows
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

#: Bits of the bitmap of a set with up to as many shingles; larger sets have larger ones, by powers of two.
BITMAP = 256
#: Shingles in more than this share of the documents come last in the order of rarity, by their counts.
FREQUENT = 1 / 2000
#: Rarest shingles that a task sorts at once, and documents of a tile that it compares.
TASK_ENTRIES = 2_000_000
TILE_DOCUMENTS = 20_000
#: Shingles are stored as their hashes' upper six bytes.
STORED = 6


def stored(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - STORED:]).tobytes()


def restored(data: bytes | pa.Buffer) -> np.ndarray:
    flat = np.frombuffer(data, np.uint8).reshape(-1, STORED)
    whole = np.zeros((len(flat), 8), np.uint8)
    whole[:, 8 - STORED:] = flat
    return whole.view("<u8").ravel()


def bitmap(hashes: np.ndarray) -> bytes:
    """A bit for each value of the hashes' lower bits, set if an odd number of them has it."""
    bits = BITMAP
    while bits < len(hashes):
        bits *= 2
    odd = np.bincount((mixed(hashes) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def same_width(maps: list[bytes]) -> tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]:
    """For bitmaps in order of size: each one's width in words, where each width begins, and matrices by width.

    A matrix has the bitmaps of its width and those twice as wide, folded: the
    bitmap of half the width is what both halves have together.
    """
    widths = np.array([len(x) // 8 for x in maps])
    kinds, starts = np.unique(widths, return_index=True)
    own = {int(w): np.frombuffer(b"".join(maps[a:b]), np.uint64).reshape(-1, w) for w, a, b in zip(kinds, starts, np.append(starts[1:], len(maps)))}
    both = {w: np.concatenate((x, own[2 * w][:, :w] ^ own[2 * w][:, w:])) if 2 * w in own else x for w, x in own.items()}
    return widths, np.searchsorted(widths, widths), both


def document_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray], list[int | None]]]:
    """Slices of a column of texts: index of the first one, and for each its set of shingles and this set's name (None if empty)."""
    for first, data, offsets in text_slices(column):
        sets, names = [], []
        for hashes in shingle_sets(data, offsets):
            packed = stored(hashes)
            sets.append(restored(packed))
            names.append(xxhash.xxh3_64_intdigest(packed) - (1 << 63) if len(hashes) else None)
        yield first, sets, names


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document; the first of a slice also has the shingles that are frequent in it, with their counts.

    What is frequent in the whole is so in some slice.
    """
    for batch in batches:
        for first, sets, names in document_sets(batch.column("text")):
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(2, FREQUENT * len(sets))
            pairs = np.column_stack((values[often].view(np.int64), counts[often]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sets)), pa.array([len(x) for x in sets], pa.int64()), pa.array(names, pa.int64()),
                 pa.array([bitmap(x) for x in sets], pa.binary()), pa.array([pairs.tobytes()] + [None] * (len(sets) - 1), pa.binary())],
                ["doc_id", "n", "node", "bitmap", "often"])


def _unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pairs in batch.column("often"):
            shingles, counts = np.frombuffer(pairs.as_buffer(), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(counts)], ["shingle", "n"])


def prefix(hashes: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set, so many that every set similar enough has one of them among its own, and their counts if frequent."""
    often = np.zeros(len(hashes), np.int64)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        often = np.where(frequent[place] == hashes, counts[place], 0)
    rarest = np.argsort(often, kind="stable")[:len(hashes) - -(-percent * len(hashes) // 100) + 1]
    return hashes[rarest], often[rarest]


def tile_keys(shingles: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(tile, document) for every entry: a tile for each shingle, and many smaller ones for a shingle of very many documents.

    Those are split by set size, into bands that overlap as far as sets can be
    similar, and each band into groups of documents that meet two by two.
    """
    hot = counts > TILE_DOCUMENTS
    keys, members = [shingles[~hot]], [nodes[~hot]]
    groups = -(-2 * counts // TILE_DOCUMENTS)
    bands = np.floor(np.log(np.maximum(sizes, 1)) / -np.log(percent / 100) + 1e-9).astype(np.int64)
    for n in np.unique(groups[hot]):
        rows = hot & (groups == n)
        own = (mixed(nodes[rows].view(np.uint64)) % np.uint64(n)).astype(np.int64)
        for other in range(n):
            for band in (bands[rows], bands[rows] + 1):
                part = (band * n + np.minimum(own, other)) * n + np.maximum(own, other) + 1
                keys.append(mixed(shingles[rows] + mixed(part.view(np.uint64))))
                members.append(nodes[rows])
    return np.concatenate(keys), np.concatenate(members)


def bound_holds(apart: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes x and y can be similar enough if their bitmaps differ in so many bits."""
    return (apart * (100 + percent) <= (x + y) * (100 - percent)) & (100 * np.minimum(x, y) >= percent * np.maximum(x, y))


def allowed_pairs(sizes: np.ndarray, maps: list[bytes], parts: np.ndarray | None, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place in a tile, sorted by size: the places before it that sizes and bitmaps allow, and in how many bits they differ.

    With parts, only places of another part.
    """
    widths, begin, matrices = same_width(maps)
    for i in range(1, len(sizes)):
        others = np.arange(np.searchsorted(sizes[:i] * 100, percent * sizes[i]), i)
        if parts is not None:
            others = others[parts[others] != parts[i]]
        if not len(others):
            continue
        # sets that are similar enough differ in width by one step at most
        known, shift = matrices[int(widths[others[0]])], begin[others[0]]
        apart = np.bitwise_count(known[others - shift] ^ known[i - shift]).sum(1, dtype=np.int64)
        close = bound_holds(apart, sizes[others], sizes[i], percent)
        if close.any():
            yield i, others[close], apart[close]


def tile_links(sizes: np.ndarray, maps: list[bytes], parts: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A spanning forest of the allowed pairs of places, made of the closest ones, and in how many bits they differ."""
    own = np.arange(len(sizes))
    left, right, bits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, found, apart in allowed_pairs(sizes, maps, parts, percent):
        order = np.argsort(apart / (sizes[found] + sizes[i]), kind="stable")
        found, apart = found[order], apart[order]
        known, firsts = np.unique(own[found], return_index=True)
        found, apart = found[firsts], apart[firsts]
        own[:i][np.isin(own[:i], known)] = i
        left.append(found)
        right.append(np.full(len(found), i))
        bits.append(apart)
    return np.concatenate(left), np.concatenate(right), np.concatenate(bits)


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows, sorted by tile, in tables that hold whole tiles each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        tile = batch.column("tile").to_numpy()
        if held and held[-1].column("tile")[-1].as_py() != tile[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.flatnonzero(tile != tile[-1])[-1]) + 1 if tile[0] != tile[-1] else 0
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))  # the last tile may go on in the next batch
    if held:
        yield pa.Table.from_batches(held)


def tile_bounds(rows: pa.Table) -> np.ndarray:
    """Where each tile of a table begins, and the end of the last."""
    return np.concatenate(([0], np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1, [len(rows)]))


def link_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A forest of pairs (a, b) for each tile, a being first in order of size, and how far apart they are; from rows sorted by tile and size.

    If the rows have a part, only pairs between different ones count.
    """
    for rows in whole_tiles(batches):
        part = rows["part"].to_numpy() if "part" in rows.column_names else None
        node, sizes, maps = rows["node"].to_numpy(), rows["n"].to_numpy(), rows["bitmap"].to_pylist()
        bounds = tile_bounds(rows)
        starts, lengths = bounds[:-1], np.diff(bounds)
        widths = np.array([len(x) // 8 for x in maps])
        left, right, bits = [], [], []
        alike = (lengths == 2) & (widths[starts] == widths[starts + lengths - 1])
        for width in np.unique(widths[starts[alike]]):  # most tiles are pairs, which are compared all at once
            first = starts[alike & (widths[starts] == width)]
            flat = np.frombuffer(b"".join([maps[i] + maps[i + 1] for i in first]), np.uint64).reshape(-1, 2, width)
            apart = np.bitwise_count(flat[:, 0] ^ flat[:, 1]).sum(1, dtype=np.int64)
            close = bound_holds(apart, sizes[first], sizes[first + 1], percent)
            if part is not None:
                close &= part[first] != part[first + 1]
            left.append(first[close])
            right.append(first[close] + 1)
            bits.append(apart[close])
        for start, length in zip(starts[~alike], lengths[~alike]):
            end = start + length
            a, b, apart = tile_links(sizes[start:end], maps[start:end], None if part is None else part[start:end], percent)
            left.append(a + start)
            right.append(b + start)
            bits.append(apart)
        a, b = np.concatenate(left).astype(np.int64), np.concatenate(right).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b]), pa.array(np.concatenate(bits) / (sizes[a] + sizes[b]))], ["a", "b", "apart"])


def join_parts(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The links (a, b) that join two parts of a tile, by exact intersection of the sets; from rows sorted by tile and size."""
    for rows in whole_tiles(batches):
        node, part, shingles = rows["node"].to_numpy(), rows["part"].to_numpy(), rows["shingles"]
        bounds = tile_bounds(rows)
        pairs = [[a + start, b + start] for start, end in zip(bounds[:-1], bounds[1:])
                 for a, b in joining_links([restored(x.as_buffer()) for x in shingles.slice(start, end - start)], part[start:end], percent)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])


def joining_links(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets, in order of size, that join one part to another; parts joined before count as one."""
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    inside, parts = np.zeros(int(ids.max()) + 1, bool), np.unique(parts, return_inverse=True)[1]
    for i, others, _ in allowed_pairs(sizes, [bitmap(x) for x in sets], parts, percent):
        own = ids[starts[i]:starts[i + 1]]
        inside[own] = True
        common = np.add.reduceat(inside[ids[ranges(starts[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        inside[own] = False
        similar = others[100 * common >= percent * (sizes[others] + sizes[i] - common)]
        joined, at = np.unique(parts[similar], return_index=True)
        yield from ((int(a), i) for a in similar[at])
        parts[np.isin(parts, joined)] = parts[i]  # the pairs still to come are chosen by these


def in_blocks(rows: DataFrame, percent: int, most: int = TASK_ENTRIES) -> DataFrame:
    """(tile, node, n, part) from (cluster, node, n, part): a tile for each cluster, and several for one with more shingles than a task compares at once.

    Such a cluster is cut into blocks in order of size, and blocks whose sets can be similar enough meet two by two.
    """
    before = F.sum("n").over(Window.partitionBy("cluster").orderBy("n", "node")) - F.col("n")
    rows = rows.withColumn("block", F.floor(before / most))
    blocks = rows.groupBy("cluster", "block").agg(F.min("n").alias("least"), F.max("n").alias("greatest"))
    other = blocks.toDF("cluster", "later", "later_least", "later_greatest")
    meeting = blocks.join(other, "cluster").where((F.col("block") <= F.col("later")) & (100 * F.col("greatest") >= percent * F.col("later_least")))
    places = meeting.select("cluster", F.explode(F.array_distinct(F.array("block", "later"))).alias("own"), F.xxhash64("cluster", "block", "later").alias("tile"))
    return rows.join(places.withColumnRenamed("own", "block"), ["cluster", "block"]).select("tile", "node", "n", "part")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id that links lead to).

    Two documents link when their sets of five-word shingles have a similarity
    of at least percent / 100. A text with fewer words is one shingle. Null and
    empty texts link with nothing. Rows with a repeated id are documents each.
    """
    spark, path = docs.sparkSession, shared_path(docs.sparkSession, "near-duplicates")
    rows = read_columns(docs, doc_id=id_col, text=text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    (rows.mapInArrow(_describe, f"doc_id {id_type}, n long, node long, bitmap binary, often binary")
     .write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")
    full = sets.where("n > 0")
    total = full.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("shingles")).first()

    often = (sets.where("often is not null").select("often").mapInArrow(_unpack_counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") > FREQUENT * total.docs).toArrow())
    frequent, counts = often["shingle"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(frequent)
    shared = spark.sparkContext.broadcast((frequent[order], counts[order]))
    buckets = int(total.shingles * (100 - percent) / 100 / TASK_ENTRIES) + spark.sparkContext.defaultParallelism

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document in the tiles of its rarest shingles, packed by the bucket that the tile belongs to."""
        for batch in batches:
            for _, found, names in document_sets(batch.column("text")):
                found, names = [x for x in found if len(x)], np.array([x for x in names if x is not None], np.int64)
                if found:
                    yield packed(found, names)

    def packed(found: list[np.ndarray], names: np.ndarray) -> pa.RecordBatch:
        rare, often = zip(*(prefix(x, *shared.value, percent) for x in found))
        lengths = [len(x) for x in rare]
        tiles, members = tile_keys(np.concatenate(rare), np.repeat(names, lengths), np.repeat([len(x) for x in found], lengths), np.concatenate(often), percent)
        bucket = (mixed(tiles) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        entries = np.column_stack((tiles.view(np.int64), members))[order]
        kinds, starts = np.unique(bucket[order], return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(kinds.astype(np.int32)), pa.array([x.tobytes() for x in np.split(entries, starts[1:])], pa.binary())],
                                          ["bucket", "entries"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tiles that hold several documents, each named by a hash of these."""
        parts = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 2) for batch in batches for x in batch.column("entries")]
        if not parts:
            return
        tile, node = np.concatenate(parts).T
        order = np.lexsort((node, tile))
        tile, node = tile[order], node[order]
        new = np.concatenate(([True], (np.diff(tile) != 0) | (np.diff(node) != 0)))
        tile, node = tile[new], node[new]
        starts = np.flatnonzero(np.concatenate(([True], np.diff(tile) != 0)))
        ends = np.append(starts[1:], len(tile))
        several = ends - starts > 1
        found = {xxhash.xxh3_64_intdigest(node[a:b].tobytes()) - (1 << 63): node[a:b] for a, b in zip(starts[several], ends[several])}
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["tile", "nodes"])

    (rows.select("text").mapInArrow(spread, "bucket int, entries binary").repartition(buckets, "bucket")
     .mapInArrow(meet, "tile long, nodes array<long>").dropDuplicates(["tile"]).write.parquet(f"{path}/tiles"))
    members = spark.read.parquet(f"{path}/tiles").select("tile", F.explode("nodes").alias("node"))
    members.join(full.select("node", "n", "bitmap").dropDuplicates(["node"]), "node").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    def by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition("tile").sortWithinPartitions("tile", "n", "node")

    (by_tile(members).mapInArrow(lambda batches: link_tiles(batches, percent), "a long, b long, apart double").distinct()
     .write.parquet(f"{path}/forest"))
    forest = spark.read.parquet(f"{path}/forest")
    links = similar_pairs(forest.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")), rows, percent, f"{path}/closest")
    part = connected_components(links)
    members = members.join(part.select("node", F.col("component").alias("part")), "node", "left").withColumn("part", F.coalesce("part", "node"))
    divided = members.groupBy("tile").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("tile")
    (by_tile(members.join(divided, "tile")).mapInArrow(lambda batches: link_tiles(batches, percent), "a long, b long, apart double").select("a", "b").distinct()
     .write.parquet(f"{path}/open"))
    cluster = connected_components(spark.read.parquet(f"{path}/open")).withColumnRenamed("component", "cluster")
    still = cluster.join(members.select("node", "n", "part").distinct(), "node")
    in_blocks(still, percent).write.parquet(f"{path}/clusters")
    still = spark.read.parquet(f"{path}/clusters")
    (by_tile(still.join(sets_of(rows, still.select("node").distinct()), "node")).mapInArrow(lambda batches: join_parts(batches, percent), "a long, b long")
     .distinct().write.parquet(f"{path}/rest"))
    part = connected_components(links.unionByName(spark.read.parquet(f"{path}/rest")))

    placed = (sets.select("doc_id", "n", "node").join(part, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = placed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).where("size > 1")
    return (placed.join(names, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def sets_of(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given nodes, from the texts; most documents are in no pair, and their sets are kept out of the shuffle."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets, names in document_sets(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([stored(x) for x in sets], pa.binary())], ["node", "shingles"])

    found = rows.select("text").mapInArrow(named, "node long, shingles binary").where("node is not null")
    return marked_rows(found, "node", mark_keys(nodes)).dropDuplicates(["node"])


def similar_pairs(pairs: DataFrame, rows: DataFrame, percent: int, path: str) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough, by exact intersection; rows has the texts."""
    spark = pairs.sparkSession
    pairs.select("a", "b").write.parquet(f"{path}-pairs")
    pairs = spark.read.parquet(f"{path}-pairs")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = restored(x.as_buffer()), restored(y.as_buffer())
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    few = sets_of(rows, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    both = pairs.join(few.toDF("a", "x"), "a").join(few.toDF("b", "y"), "b")
    both.select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long").write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group that with the smallest id stays, of repeated rows one."""
    spark, path = docs.sparkSession, shared_path(docs.sparkSession, "groups")
    row = F.xxhash64(id_col, text_col)
    found = near_duplicates(docs.select(F.struct(F.col(id_col).alias("id"), row.alias("row")).alias("doc_id"), F.col(text_col).alias("text")))
    (found.where("n_shingles > 0").select(F.col("doc_id.row").alias("_row"), (F.col("doc_id") == F.col("component_id")).alias("stays"), "component_id")
     .withColumn("size", F.count("*").over(Window.partitionBy("component_id"))).where("size > 1").select("_row", "stays").distinct().write.parquet(path))
    grouped = spark.read.parquet(path)
    marks = mark_keys(grouped.select("_row"))
    keyed = docs.withColumn("_row", row)
    some = marked_rows(keyed, "_row", marks)
    first = some.join(grouped.where("stays"), "_row", "left_semi").dropDuplicates(["_row"])
    alone = some.join(grouped, "_row", "left_anti")
    return marked_rows(keyed, "_row", marks, marked=False).unionByName(alone).unionByName(first).drop("_row")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among the documents under root."""
    return near_duplicates(read_table(spark, root, "documents"))
