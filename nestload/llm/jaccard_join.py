"""Find all documents whose sets of word n-grams overlap by a Jaccard threshold, exactly.

Sets are ordered by hash, which is one order for the whole corpus. So:

1. Each distinct set is cut into slices by hash. Two similar sets differ in a known number of
   members at most, so one more slice than that holds an equal one. A set without a slice that
   another set has too is finished: it links with nothing. Most documents end here. A slice holds
   several shingles, which unrelated texts seldom share, however large the corpus is.
2. The others have a known number of all their slices in common with each partner. They are
   connected over the rarest that they share into families that hold all possible links.
3. Within a family the sets are stored in a prefix tree and searched in it. Overlaps of a
   path are computed once for all sets below it, and a subtree is left when what remains of
   its sets cannot reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestload.llm.linking import classes, components, small_side, stored
from nestload.llm.textspans import mix, split_words
from nestload.session import cut_lineage, read_table

FAMILY_HASHES = 1 << 20     # hashes that one block of a family holds


class Threshold:
    """Jaccard similarity of at least `percent` / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent

    def differing(self, n: int) -> int:
        """How many members at most only one of two linked sets has, if the smaller one has n."""
        return (n + 100 * n // self.percent) * (100 - self.percent) // (100 + self.percent)

    @cache
    def slice_bits(self, length: int) -> int | None:
        """How many leading bits of a hash name its slice, for sets whose size has `length` binary digits.

        As few as leave a chance below 2 ** -64, that of two equal hashes, that a set fills no more
        slices than linked sets may differ in. None if slices would hold less than two members or so each.
        """
        low, high = 1 << (length - 1), (1 << length) - 1
        sizes = {*range(low, high, -(-low // 64)), high}

        def crowded(n: int, slices: int) -> bool:
            d = self.differing(n)
            if d == 0 or d >= slices:
                return d > 0
            ways = math.lgamma(slices + 1) - math.lgamma(d + 1) - math.lgamma(slices - d + 1)
            return ways + n * math.log(d / slices) > -64 * math.log(2)

        return next((bits for bits in range(length - 1) if not any(crowded(n, 1 << bits) for n in sizes)), None)

    def slices(self, members: np.ndarray, wide: bool) -> tuple[np.ndarray, int]:
        """Keys of a set's slices, and how many of them it has in common with each set it links with.

        The first slices in hash order suffice for one in common; a wide look takes all. Linked sets
        are cut alike: as sets of the smaller one's number of binary digits are. Where slices are
        too small for that, the smallest hashes are the keys.
        """
        n, keys, needs = len(members), [], []
        for length in range((-(-self.percent * n // 100)).bit_length(), n.bit_length() + 1):
            bits = self.slice_bits(length)
            if bits is None:
                keys.append(members[:self.prefix(n, wide)])
                needs.append(self.least_shared(n, wide))
                continue
            of = members >> np.uint64(64 - bits) if bits else np.zeros(n, np.uint64)
            sums = np.add.reduceat(members, np.concatenate([[0], np.flatnonzero(of[1:] != of[:-1]) + 1]))
            differing = self.differing(min(n, (1 << length) - 1))
            keys.append(mix((sums if wide else sums[:differing + 1]) + np.uint64(length)))
            needs.append(max(1, len(sums) - differing) if wide else 1)
        return np.unique(np.concatenate(keys)), min(needs)

    def reach(self, n):
        """How many of the smallest hashes of a set of n hold one in common with any partner."""
        return n - -(-self.percent * n // 100) + 1

    def shared(self, n, wide: bool):
        """Common hashes that two sets of n or more have among the smallest that are looked at.

        A wide look takes about four times as many as `reach`, and short sets as a whole.
        """
        reach = self.reach(n)
        return min(n - reach + 1, max(24, 3 * reach)) if wide else max(1, reach // 2)

    def prefix(self, n, wide: bool):
        return self.reach(n) + self.shared(n, wide) - 1

    def least_shared(self, n, wide: bool):
        """The same for a set of n and its smallest possible partner."""
        return self.shared(-(-self.percent * n // 100), wide)

    def met(self, common, total):
        """Whether `common` of two sets with `total` members together suffice."""
        return 100 * common >= self.percent * (total - common)


def _signature(members: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(members.tobytes()) - (1 << 63)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for words in split_words(texts):
        hashes, bounds = words.shingles(size)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[lo:hi])


def sliced_sets(docs: DataFrame, size: int, threshold: Threshold) -> DataFrame:
    """doc_id, text_key, n_shingles, sig (null without words), the keys of the set's slices and how many must be shared.

    A task gives the keys of equal sets once. Keys that several sets of one batch have are
    known to be shared: they are only counted (`near`), and one row of the batch tells the other
    tasks (`told`). So a slice that a large share of all documents has is not sent for each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            counts, sigs, lists, needs = [], [], [], []
            for members in _sets(batch.column(2), size):    # a set's members are distinct
                n = len(members)
                sig = _signature(members) if n else None
                counts.append(n)
                sigs.append(sig)
                keys, need = threshold.slices(members, wide=False) if n else (None, 0)
                needs.append(need)
                lists.append(None if sig in seen else keys)
                seen.add(sig)
            single, told, near = _split_shared(lists)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(sigs, pa.int64()),
                 _hash_lists(single), _hash_lists(told), pa.array(near, pa.int64()), pa.array(needs, pa.int64())],
                names=["doc_id", "text_key", "n_shingles", "sig", "slices", "told", "near", "need"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id bigint, text_key bigint, n_shingles bigint, sig bigint, slices array<bigint>, told array<bigint>, "
             "near bigint, need bigint")


def _split_shared(lists: list[np.ndarray | None]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per list: hashes no other list has, those it is the first to share, and how many it shares."""
    sizes = [0 if x is None else len(x) for x in lists]
    flat = np.concatenate([np.zeros(0, np.uint64), *(x for x in lists if x is not None)])
    _, first, which, counts = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
    shared = counts[which] > 1
    tells = shared & (first[which] == np.arange(len(flat)))
    cuts = np.cumsum(sizes)[:-1]
    near = np.bincount(np.repeat(np.arange(len(lists)), sizes)[shared], minlength=len(lists))
    return ([x[~s] for x, s in zip(np.split(flat, cuts), np.split(shared, cuts))],
            [x[t] for x, t in zip(np.split(flat, cuts), np.split(tells, cuts))], near)


def _hash_lists(lists: list[np.ndarray | None]) -> pa.ListArray:
    ends = np.cumsum([0, *(0 if x is None else len(x) for x in lists)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *(x for x in lists if x is not None)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def shared_hashes(sets: DataFrame) -> DataFrame:
    """(hash, sig, first, n): the hashes that other sets have too, the smallest signature that has them, and how many do."""
    rows = sets.select(F.explode("hashes").alias("hash"), "sig")
    shared = (rows.groupBy("hash").agg(F.min("sig").alias("first"), F.max("sig").alias("last"), F.count("*").alias("n"))
              .where("first != last").drop("last"))
    return rows.join(shared, "hash")


def candidates(sets: DataFrame) -> DataFrame:
    """sig, text_key, doc_id and copies of the sets that have enough slices in common with others.

    Each key is sent once, to where all sets that have it are compared. Copies of a set in several
    tasks may count a shared key twice, which makes candidates but loses none.
    """
    known = (sets.where("sig is not null").groupBy("sig")
             .agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "doc_id")).alias("row"), F.first("need").alias("need"),
                  F.max("near").alias("near")))
    sent = F.concat(F.transform("slices", lambda k: F.struct(k.alias("key"), F.col("sig").alias("sig"))),
                    F.transform("told", lambda k: F.struct(k.alias("key"), F.lit(None).cast("long").alias("sig"))))
    same = Window.partitionBy("key")
    shared = (F.min("sig").over(same) != F.max("sig").over(same)) | (F.count("sig").over(same) < F.count("*").over(same))
    counts = (sets.select(F.inline(sent)).withColumn("shared", shared).where("shared and sig is not null")
              .groupBy("sig").agg(F.count_distinct("key").alias("found")))
    return (known.join(counts, "sig", "left").where("near + coalesce(found, 0) >= need")
            .select("sig", "row.text_key", "row.doc_id", "copies"))


def families(sets: DataFrame) -> DataFrame:
    """(sig, family) of the sets (sig, hashes, need) that may link; links never cross families.

    Hashes are ordered by how many sets have them. Two linked sets have `need` or more in
    common, so both keep the rarest of those when they leave out their last `need` - 1.
    """
    kept = F.expr("slice(places, 1, cast(size(places) - need + 1 as int))")
    near = (shared_hashes(sets).groupBy("sig").agg(F.array_sort(F.collect_set(F.struct("n", "hash", "first"))).alias("places"))
            .join(sets.select("sig", "need").distinct(), "sig").where("size(places) >= need")
            .select("sig", F.explode(F.array_distinct(F.transform(kept, lambda p: p["first"]))).alias("first")))
    near = cut_lineage(near)
    roots = components(near.select(F.col("sig").alias("a"), F.col("first").alias("b")))
    return (near.select("sig").distinct().join(roots, F.col("sig") == F.col("node"), "left")
            .select("sig", F.coalesce("root", "sig").alias("family")))


class PrefixTree:
    """Sets of small integers, in order, as a tree of shared beginnings."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])

    def search(self, queries: np.ndarray, query_sizes: np.ndarray,
               threshold: Threshold) -> Iterator[tuple[int, np.ndarray]]:
        """(position of a stored set, queries that link with it); queries[v, q]: q has member v."""
        stack = [(0, len(self.sets), 0, np.arange(len(query_sizes)), np.zeros(len(query_sizes), np.int64))]
        while stack:
            lo, hi, depth, alive, common = stack.pop()
            first, last = self.sets[lo], self.sets[hi - 1]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:n] != last[depth:n])
            end = depth + int(differ[0]) if len(differ) else n
            if end > depth:
                common = common + queries[first[depth:end]][:, alive].sum(0)
            sizes = self.sizes[lo:hi]
            best = np.minimum(common + sizes.max() - end, query_sizes[alive])
            keep = threshold.met(best, query_sizes[alive] + sizes.min())
            if not keep.any():
                continue
            alive, common = alive[keep], common[keep]
            if hi - lo == 1:
                yield self.order[lo], alive
                continue
            heads = np.array([s[end] if len(s) > end else -1 for s in self.sets[lo:hi]], np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(heads)) + 1).tolist(), hi - lo]
            stack += [(lo + a, lo + b, end, alive, common) for a, b in zip(cuts, cuts[1:])]


def link_sets(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: Threshold,
              at_once: int = 256, cells: int = 1 << 25) -> Iterator[tuple[int, int]]:
    """Linked pairs between two lists of hash sets, or (right is None) within one, i < j.

    The left sets are stored in trees of `at_once` sets of similar size. Only right sets of a
    fitting size, with enough members known to the tree, are searched in it. Frequent members
    come first in a tree, so that similar sets share long beginnings.
    """
    probes = left if right is None else right
    sizes = np.array([len(p) for p in probes])
    by_size = sorted(range(len(left)), key=lambda i: len(left[i]))
    for lo in range(0, len(left), at_once):
        chunk = by_size[lo:lo + at_once]
        least, most = len(left[chunk[0]]), len(left[chunk[-1]])
        values, ids, counts = np.unique(np.concatenate([left[i] for i in chunk]), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        cuts = np.cumsum([len(left[i]) for i in chunk])[:-1]
        tree = PrefixTree([np.sort(part) for part in np.split(rank[ids], cuts)])
        fitting = np.flatnonzero((100 * sizes >= threshold.percent * least) & (threshold.percent * sizes <= 100 * most))
        known, numbers = [], []
        for q in fitting.tolist():
            at = np.minimum(np.searchsorted(values, probes[q]), len(values) - 1)
            members = rank[at[values[at] == probes[q]]]
            if threshold.met(len(members), sizes[q] + max(least, len(members))):
                known.append(members)
                numbers.append(q)
        width = max(1, cells // len(values))
        for first in range(0, len(known), width):
            part = known[first:first + width]
            queries = np.zeros((len(values), len(part)), bool)
            for column, members in enumerate(part):
                queries[members, column] = True
            for i, found in tree.search(queries, sizes[numbers[first:first + width]], threshold):
                i = chunk[i]
                yield from ((i, numbers[first + q]) for q in found.tolist() if right is not None or i < numbers[first + q])


def _join_family(size_threshold: Threshold):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        left, right = key[1].as_py(), key[2].as_py()
        _, first = np.unique(table.column("sig").to_numpy(), return_index=True)     # repeated rows
        table = table.take(pa.array(first))
        sigs, copies, blocks, homes = (table.column(n).to_numpy() for n in ("sig", "copies", "block", "home"))
        lists = table.column("members").combine_chunks()
        sets = np.split(lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        order = np.argsort(blocks != left, kind="stable")
        n_left = int((blocks == left).sum())
        parts = [sets[i] for i in order]
        links, root = np.zeros(len(sets), np.int64), list(range(len(sets)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        sides = [(0, n_left, right), (n_left, len(parts), left)]        # a block's sets, and the block it meets

        def pairs() -> Iterator[tuple[int, int]]:
            for lo, hi, other in sides:
                if lo < hi and homes[order[lo]] == other:
                    yield from ((lo + i, lo + j) for i, j in link_sets(parts[lo:hi], None, size_threshold))
            if 0 < n_left < len(parts):
                yield from ((i, n_left + j) for i, j in link_sets(parts[:n_left], parts[n_left:], size_threshold))

        for i, j in pairs():
            i, j = order[i], order[j]
            links[i] += copies[j]
            links[j] += copies[i]
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
        hit = np.flatnonzero(links)
        return pa.table({"sig": sigs[hit], "root": sigs[[top(i) for i in hit.tolist()]].astype(np.int64), "links": links[hit]})
    return run


def fitting_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Deal the sets (sig, family, members) to pairs of blocks, so that all sets that may link meet once.

    A family too large for a task is split by size, in steps of the greatest ratio that two linked
    sets can have, and steps that are still too large by signature. Only blocks of the same or
    neighbouring steps meet, so a set is sent a few times however large its family is, unless
    one size makes up most of it. Adds `block`, `left_block`, `right_block`, and `home`: in the pair
    with this block, a block's own sets are compared with each other too.
    """
    weight = F.size("members")
    large = stored(members.groupBy("family").agg(F.sum(weight).alias("hashes")).where(F.col("hashes") > FAMILY_HASHES)
                   .select("family", F.lit(True).alias("large")), "large-families")
    step = F.when(F.col("large"), F.floor(F.log(weight) / (math.log(100 / percent) + 1e-9))).otherwise(0).cast("int")
    placed = members.join(large, "family", "left").withColumn("step", step)
    counts = (placed.where("large").groupBy("family", "step").agg(F.ceil(F.sum(weight) / FAMILY_HASHES).cast("int").alias("parts")))
    counts = stored(counts, "family-steps")
    blocks = counts.select("family", "step", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    number = (F.col("step").cast("long") * (1 << 32) + F.col("part")).alias("number")
    meets = (blocks.select("family", number, F.explode(F.array(*[F.col("step") + i for i in (-1, 0, 1)])).alias("step"))
             .groupBy("family", "step").agg(F.collect_list("number").alias("others")).join(counts, ["family", "step"]))
    part = F.pmod(F.xxhash64("sig"), F.coalesce("parts", F.lit(1)))
    elsewhere = F.array_remove("others", F.col("block"))
    return (placed.join(stored(meets, "family-meetings"), ["family", "step"], "left")
            .withColumn("block", F.col("step").cast("long") * (1 << 32) + part)
            .withColumn("others", F.when(F.size(elsewhere) > 0, elsewhere).otherwise(F.array("block")))
            .withColumn("home", F.array_max("others")).withColumn("other", F.explode("others"))
            .withColumn("left_block", F.least("block", "other")).withColumn("right_block", F.greatest("block", "other"))
            .select("family", "left_block", "right_block", "block", "home", "sig", "copies", "members")
            .repartition("family", "left_block", "right_block"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, n_links and text_key of every row of `docs` (doc_id, text).

    Two rows link if the Jaccard similarity of their sets of `size`-word shingles is at least
    `percent` / 100. A text of fewer words is one shingle as a whole; a null or empty text has
    none and links with nothing. Repeated rows and copies link with each other and appear
    each. `component_id` is the smallest doc_id that links reach. Other columns are ignored.
    """
    threshold = Threshold(percent)
    sets = stored(sliced_sets(docs, size, threshold), "shingle-sets")
    wanted = cut_lineage(candidates(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = list(_sets(batch.column("text"), size))
            looks = [threshold.slices(m, wide=True) for m in members]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sig"), batch.column("copies"), _hash_lists(members),
                 _hash_lists([keys for keys, _ in looks]), pa.array([need for _, need in looks], pa.int64())],
                names=["sig", "copies", "members", "hashes", "need"])

    right = small_side(wanted.withColumnRenamed("doc_id", "of"), 40)
    texts = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(right, "text_key")
             .where(F.col("doc_id").eqNullSafe(F.col("of"))).select("text", "sig", "copies"))
    members = stored(texts.mapInArrow(
        run, "sig bigint, copies bigint, members array<bigint>, hashes array<bigint>, need bigint"), "family-sets")
    family = cut_lineage(families(members.select("sig", "hashes", "need")))
    members = members.select("sig", "copies", "members").join(small_side(family, 16), "sig")
    found = fitting_blocks(members, percent).groupBy("family", "left_block", "right_block").applyInArrow(
        _join_family(threshold), "sig bigint, root bigint, links bigint")
    return classes(sets.select("doc_id", "text_key", "n_shingles", "sig"), found, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "n_links", "text_key")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near-duplicates, with all their columns.

    Of each group of linked documents the one with the smallest doc_id stays, of repeated rows
    one. Different texts under one doc_id count as versions of one document and share its fate.
    """
    names = [F.col(f"`{n}`") for n in docs.columns]
    special = (similar_documents(docs, size, percent).groupBy("doc_id", "text_key")
               .agg(F.min("component_id").alias("lowest"), F.count("*").alias("rows"))
               .withColumn("dropped", ~F.col("lowest").eqNullSafe(F.col("doc_id"))).where("dropped or rows > 1")
               .select(F.col("doc_id").alias("_near_id"), F.col("text_key").alias("_near_key"), F.col("dropped").alias("_near_dropped")))
    same = (F.xxhash64(docs["text"]) == F.col("_near_key")) & docs["doc_id"].eqNullSafe(F.col("_near_id"))
    marked = docs.join(small_side(cut_lineage(special), 24), same, "left")
    repeated = marked.where("not _near_dropped").select(*names)
    return marked.where("_near_dropped is null").select(*names).union(repeated.dropDuplicates(["doc_id", "text"]))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), 3, 90).drop("text_key")
