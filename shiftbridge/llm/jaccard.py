"""Documents whose sets of word shingles are alike, by Jaccard similarity.

The join is exact. Sets are dealt into bands of sizes, such that alike sets
lie in one band or in neighbouring ones. Within a band, the shingles are dealt
into so many parts by hash that two alike sets, which can differ in a bounded
number of shingles, must agree on a whole part that isn't empty. Sets that
agree on a part meet in its tile. There, hashed bitmaps bound the overlap from
above by their bit counts, and only pairs that pass get their sorted shingles
intersected.

A passage that many documents share fills some parts alone, and so brings
unlike sets together in large tiles. Alike sets agree on some more parts than
one. A set with few parts in large tiles therefore leaves these: whatever is
alike also meets it in a small one.

Equal sets are one node of the graph of links. In a few rounds, each set is
compared with one member of the tiles it is in; only members that then remain in
different components are all compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbridge.llm.components import connected_components
from shiftbridge.llm.work import hash_words, mix, result_only, slices, stored

BITMAP_WORDS = 16
LARGE_TILE = 16
STAR_ROUNDS = 3
TILE_TURNS = 3
FIRST_TILES = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's sorted hashes of its different runs of ``words`` words; a
    shorter text is one run as a whole, one without words an empty set."""
    hashed, counts = hash_words(column)
    runs = np.full(max(len(hashed) - words + 1, 0), np.uint64(words))
    for i in range(words):
        runs = (runs ^ hashed[i : i + len(runs)]) * _STEP
        runs ^= runs >> np.uint64(29)
    runs, out, at = mix(runs), [], 0
    for n in counts.tolist():
        if n >= words:
            out.append(np.unique(runs[at : at + n - words + 1]))
        else:
            whole = np.array([n], np.uint64)
            for h in hashed[at : at + n]:
                whole = mix((whole ^ h) * _STEP)
            out.append(whole[: min(n, 1)])
        at += n
    return out


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit number per set; 0 for the empty one."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


class Bands:
    """Bands of set sizes for sets that link from ``least`` percent on, and
    the number of parts in each."""

    def __init__(self, least: int) -> None:
        self.least = least
        self.edges = [1]

    def band(self, size: int) -> int:
        while self.edges[-1] <= size:
            self.edges.append(self.edges[-1] * 100 // self.least + 1)
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def parts(self, band: int) -> tuple[int, int]:
        """The number of parts for pairs whose larger set is in ``band``, and
        how many of them a set may leave out of the comparison; (0, 0) where
        only equal sets are alike.

        Two alike sets of n and m shingles differ in at most
        (100 - least) (n + m) / (100 + least) of them, and each spoils one
        part. With ``spare`` + 1 parts more than that, they agree on more than
        ``spare`` parts.
        """
        self.band(self.edges[-1] if band + 1 >= len(self.edges) else 1)
        differ = (100 - self.least) * 2 * (self.edges[band + 1] - 1) // (100 + self.least)
        spare = 2 + differ // 8
        return (differ + 1 + spare, spare) if differ else (0, 0)


def part_signatures(shingles: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of a set's parts, as the larger set of a pair in its own
    band and as the smaller one in the next; and with each, how many more
    parts of that band the set may leave out (plus 256 in odd bands). Empty
    parts are left out first, if there aren't too many."""
    own, out, more = bands.band(len(shingles)), [], []
    spread = mix(shingles + _STEP)
    for band in (own, own + 1):
        parts, spare = bands.parts(band)
        if not parts:
            continue
        place = ((spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, place, spread)
        empty = np.bincount(place, minlength=parts) == 0
        signatures = mix(sums + np.arange(1, parts + 1, dtype=np.uint64) * _STEP + np.uint64(band << 40))
        left = spare - int(empty.sum())
        out.append(signatures if left < 0 else signatures[~empty])
        more.append(np.full(len(out[-1]), min(max(left, -1), 250) + band % 2 * 256, np.int32))
    return (np.concatenate(out).view(np.int64), np.concatenate(more)) if out else (np.empty(0, np.int64), np.empty(0, np.int32))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Which bits an odd number of shingles falls on. Two sets' bitmaps differ
    in no more bits than there are shingles that only one set has. Large sets
    get wider bitmaps behind the first, each of eight times the width, as they
    would fill a narrow one at random."""
    out, width = [], BITMAP_WORDS
    while not out or len(shingles) >= 16 * width:
        bits = np.bincount((shingles % np.uint64(width * 64)).astype(np.int64), minlength=width * 64) % 2
        out.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
        width *= 8
    return np.concatenate(out)


def narrow_difference() -> Column:
    """In how many bits the first bitmaps of the sets a and b differ."""
    return sum((F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(BITMAP_WORDS)), F.lit(0))


def widest_difference() -> Column:
    """The same for the widest bitmaps that both sets have."""
    end = F.least(F.size("a_bits"), F.size("b_bits"))
    start = F.floor((end - BITMAP_WORDS) / 8).cast("int")
    a, b = (F.slice(bits, start + 1, end - start) for bits in ("a_bits", "b_bits"))
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def may_be_alike(least: int, differ: Column) -> Column:
    """Whether sets that differ in so many bits leave room for the similarity."""
    both = F.col("a_size") + F.col("b_size")
    return (100 + least) * (both - differ) >= 2 * least * both


def _sizes(docs: DataFrame, words: int) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, part in slices(batch.column(1)) for s in shingle_sets(part, words)]
            yield pa.record_batch(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "node"],
            )

    return docs.mapInArrow(of, "doc_id long, n_shingles long, node long")


def _tiles(docs: DataFrame, words: int, least: int) -> DataFrame:
    """signature and node for all tiles in which different sets meet. Most
    signatures belong to one set only, so they are looked through in several
    turns, of which each takes a fraction of the disk."""
    rows = None
    for turn in range(TILE_TURNS):
        met = stored(_met_tiles(docs, words, least, turn), "all_tiles")
        rows = rows.unionByName(met) if rows is not None else met
    # may_leave only differs between the two bands of a set.
    large = rows.where("large").groupBy("node", "may_leave").count()
    leaving = stored(large.where("count <= may_leave % 256 and may_leave <> 255").select("node", "may_leave", F.lit(True).alias("large")), "leaving_sets")
    return rows.join(leaving, ["node", "may_leave", "large"], "left_anti").select("signature", "node")


def _met_tiles(docs: DataFrame, words: int, least: int, turn: int) -> DataFrame:
    """The tiles of one turn in which different sets meet. A task gives each
    set once, however many copies of it there are."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(least), set()
        for batch in batches:
            for _, part in slices(batch.column(1)):
                signatures, may_leave, nodes = [np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
                for shingles in shingle_sets(part, words):
                    node = set_hash(shingles)
                    if len(shingles) and node not in seen:
                        seen.add(node)
                        own, more = part_signatures(shingles, bands)
                        now = own.view(np.uint64) % np.uint64(TILE_TURNS) == turn
                        own, more = own[now], more[now]
                        signatures.append(own)
                        may_leave.append(more)
                        nodes.append(np.full(len(own), node))
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (signatures, nodes, may_leave)], names=["signature", "node", "may_leave"])

    tile = Window.partitionBy("signature")
    rows = docs.mapInArrow(of, "signature long, node long, may_leave int")
    rows = rows.select("*", F.min("node").over(tile).alias("first"), F.max("node").over(tile).alias("last"), F.count("*").over(tile).alias("members"))
    return rows.where("first < last").select("signature", "node", "may_leave", (F.col("members") > LARGE_TILE).alias("large"))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """The shingles and the bitmap of each text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(1)):
                sets = shingle_sets(part, words)
                yield pa.record_batch(
                    [pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["node", "size", "bits", "shingles"],
                )

    return docs.mapInArrow(of, "node long, size long, bits array<long>, shingles binary")


def _side(rows: DataFrame, end: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{end}_{c}" if c != "node" else end) for c in rows.columns])


def _close(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) of nodes that their bitmaps don't rule out."""
    slim = sets.select("node", "size", "bits")
    return pairs.join(_side(slim, "a"), "a").join(_side(slim, "b"), "b").where(may_be_alike(least, widest_difference())).select("a", "b")


def _alike(close: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are alike. Of the shingles, only
    those of sets in such a pair go through the join."""

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = len(x) + len(y) - len(np.union1d(x, y))
            out.append(100 * common >= least * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    whole, close = sets.select("node", "shingles"), stored(close, "close_pairs")
    a, b = (_side(whole, end).join(close.select(end), end, "left_semi") for end in ("a", "b"))
    exact = close.join(a, "a").join(b, "b")
    return exact.where(linked("a_shingles", "b_shingles")).select("a", "b")


def _open_pairs(open_tiles: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """All pairs of nodes that share a tile, lie in different components and
    may be alike. Near copies share many tiles. Each node carries the first
    of its tiles, and a pair isn't given again where these show that it
    shares an earlier one."""
    first = open_tiles.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("signature")), 1, FIRST_TILES).alias("first"))
    members = open_tiles.join(sets.select("node", "size", F.slice("bits", 1, BITMAP_WORDS).alias("bits")).dropDuplicates(["node"]).join(first, "node"), "node")
    members = stored(members, "tile_members")
    a = members.select("signature", F.col("node").alias("a"), *[F.col(c).alias(f"a_{c}") for c in ("component", "size", "bits", "first")])
    b = members.select(F.col("signature").alias("b_signature"), F.col("node").alias("b"), *[F.col(c).alias(f"b_{c}") for c in ("component", "size", "bits", "first")])
    earlier = F.array_min(F.array_intersect("a_first", "b_first"))
    new = F.coalesce(earlier, F.col("signature")) >= F.col("signature")
    same = F.col("signature") == F.col("b_signature")
    apart = (F.col("a") < F.col("b")) & (F.col("a_component") != F.col("b_component"))
    return a.join(b, same & apart & may_be_alike(least, narrow_difference()) & new).select("a", "b").distinct()


def similar_documents(docs: DataFrame, words: int = 5, least: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs``.

    Documents link when the Jaccard similarity of their sets of different
    ``words``-word shingles is ``least`` percent or more; component_id is the
    smallest ID that links reach. A text of fewer words is one shingle; one
    without words (NULL, too) is empty and stands alone. Rows with one ID are
    judged each by its own text. A NULL ID counts only where its whole
    component has no other. IDs are integers; other columns are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return result_only(lambda: _grouped(docs, words, least), "similar_documents")


def _grouped(docs: DataFrame, words: int, least: int) -> DataFrame:
    sizes = stored(_sizes(docs, words), "set_sizes")
    tiles = stored(_tiles(docs, words, least), "tiles")
    nodes = tiles.select("node").distinct()
    holders = stored(sizes.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "set_holders")
    texts = docs.join(holders.select("doc_id"), "doc_id", "left_semi")
    sets = stored(_sets(texts, words), "sets")

    links = None
    tile = Window.partitionBy("signature")
    open_tiles = tiles.select("signature", "node", F.col("node").alias("component"))
    for seed in range(STAR_ROUNDS):
        # Of the members picked in a set's tiles, the one it meets most often.
        picked = F.min(F.struct(F.xxhash64(F.lit(seed), "node").alias("order"), "node", "component")).over(tile)
        met = open_tiles.withColumn("pivot", picked).where("component <> pivot.component").groupBy("node", "pivot.node").count().toDF("b", "a", "count")
        pairs = met.groupBy("b").agg(F.max(F.struct("count", "a")).alias("most")).select("most.a", "b")
        found = stored(_alike(_close(pairs, sets, least), sets, least), "star_links")
        links = links.unionByName(found) if links is not None else found
        parts = stored(connected_components(links), "components")
        links = parts.toDF("a", "b")
        # A tile whose members are in one component stays so.
        labelled = open_tiles.select("signature", "node").join(parts, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
        ends = labelled.select("*", F.min("component").over(tile).alias("low"), F.max("component").over(tile).alias("high"))
        open_tiles = stored(ends.where("low < high").drop("low", "high"), "open_tiles")
    links = links.unionByName(_alike(_close(_open_pairs(open_tiles, sets, least), sets, least), sets, least))
    parts = connected_components(links).withColumnRenamed("node", "linked")

    rows = sizes.join(parts, F.col("node") == F.col("linked"), "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    rows = stored(rows, "linked_documents")
    smallest = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_four_word_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word runs."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), words=4, least=85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document (the smallest ID) of each group of documents
    that share 80 percent of their five-word runs. Documents without an ID
    are kept."""
    groups = similar_documents(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(stored(groups, "copies"), F.col("doc_id") == F.col("copy_id"), "left_anti")
