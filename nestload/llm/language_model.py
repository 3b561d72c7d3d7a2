"""A maximum-entropy language model with class-factored output, trained across the cluster.

The chance of a word is the chance of its class given the words before it, times the chance of
the word within its class. Classes are hashed word endings. The class softmax has weights for
hashed features: the last word, the word before it (a skip) and both together. Weights are
learned by stochastic gradient descent in all tasks at once: each round, every task starts
from the same weights, goes through its documents, and the results are averaged by tokens.
Each document is used in one round. Within a class, the words form a tree by their hashes. At
each node the corpus counts below the branches are the bias, and weights for the same kinds of
feature let the context favour single words. Words that share a leaf, and words unknown in
training, are told apart by their counts alone.

Word counts cover all training texts. Frequent words, of a fixed number, go to every task; the
rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestload.llm.linking import stored
from nestload.llm.textspans import mix, split_words
from nestload.session import read_table

CLASSES = 32
BUCKETS = 2048              # per kind of feature
KINDS = 3
ROUNDS = 3
FREQUENT_WORDS = 1 << 18
END = np.uint64(0x5EED)     # hash of the token that ends a text
AT_ONCE = 2048              # tokens per gradient step
FAN_BITS = 4                # a node of a class's word tree has 2 ** FAN_BITS branches
FAN = 1 << FAN_BITS
MOST_LEVELS = 4             # of a tree, so that it has 2M leaves or fewer and fits every task
WORD_BUCKETS = 1 << 14      # per kind of feature, for the branches
COUNTS = "token bigint, class int, n bigint"


class Tokens:
    """All tokens of a block of texts in order, each text closed by an end token."""

    def __init__(self, words):
        n = len(words)
        self.bounds = words.of_text + np.arange(n + 1)
        total = int(self.bounds[-1])
        word = np.ones(total, bool)
        word[self.bounds[1:] - 1] = False
        self.hashes = np.full(total, END, np.uint64)
        self.hashes[word] = words.hashes()
        self.classes = np.zeros(total, np.int64)
        last, before = words.data[words.ends - 1].astype(np.uint64), words.data[np.maximum(words.ends - 2, words.starts)]
        self.classes[word] = 1 + (mix(last << np.uint64(8) | before) % np.uint64(CLASSES - 1)).astype(np.int64)

    def contexts(self) -> np.ndarray:
        """Hashes of the last word, the one before it and both, for each token, (tokens, KINDS)."""
        start = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        at = np.arange(len(self.hashes))
        last = np.where(at - 1 >= start, np.roll(self.hashes, 1), np.uint64(1))
        skip = np.where(at - 2 >= start, np.roll(self.hashes, 2), np.uint64(2))
        kinds = (last, skip, last * np.uint64(31) + skip)
        return np.stack([mix(k + np.uint64(i)) for i, k in enumerate(kinds)], 1)

    def features(self) -> np.ndarray:
        """Rows of the class table that are active for each token, (tokens, KINDS)."""
        return _rows(self.contexts(), BUCKETS)


def _rows(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes % np.uint64(buckets)).astype(np.int32) + np.arange(KINDS, dtype=np.int32) * buckets


class WordTree:
    """The words of each class as a tree over the leading bits of their hashes.

    `sizes` holds, for every leaf of every class, the counts of its words plus one for each.
    The chance of a word within its class is that of the branches that lead to it: a softmax at
    every node, with the sizes below the branches as bias and weights for hashed features.
    """

    def __init__(self, sizes: np.ndarray):
        levels = [sizes.reshape(-1, FAN)]
        while len(levels[0]) > CLASSES:
            levels.insert(0, levels[0].sum(1).reshape(-1, FAN))
        self.depth = len(levels)
        self.first = np.cumsum([0, *map(len, levels[:-1])])
        self.branches = np.concatenate(levels).astype(np.float32)

    @property
    def leaves(self) -> np.ndarray:
        return self.branches[self.first[-1]:].ravel()

    def leaf(self, tokens: Tokens) -> np.ndarray:
        bits = FAN_BITS * self.depth
        return (tokens.classes << bits) | (tokens.hashes >> np.uint64(64 - bits)).astype(np.int64)

    def path(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes from the class to each leaf and the branches taken, (leaves, depth)."""
        down = leaves[:, None] >> (FAN_BITS * np.arange(self.depth - 1, -1, -1))
        return (down >> FAN_BITS) + self.first, down & (FAN - 1)

    def chances(self, weights: np.ndarray, contexts: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of all branches of the nodes, (leaves * depth, FAN), and the active rows of `weights`."""
        at = nodes.astype(np.uint64)[:, :, None] * np.uint64(0x9E3779B97F4A7C15)
        active = _rows(((contexts[:, None] ^ at) * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(40), WORD_BUCKETS).reshape(-1, KINDS)
        raw = summed_rows(weights, active)
        np.clip(raw, -20, 20, out=raw)
        np.exp(raw, out=raw)
        raw *= self.branches.take(nodes.ravel(), 0)
        raw /= np.maximum(np.einsum("ij->i", raw), np.float32(1e-30))[:, None]
        return raw, active

    def descend(self, weights: np.ndarray, tokens: Tokens, rate: float) -> None:
        """Gradient steps over all tokens of a block."""
        contexts, leaves = tokens.contexts(), self.leaf(tokens)
        for lo in range(0, len(leaves), AT_ONCE):
            nodes, taken = self.path(leaves[lo:lo + AT_ONCE])
            error, active = self.chances(weights, contexts[lo:lo + AT_ONCE], nodes)
            error[np.arange(len(error)), taken.ravel()] -= 1
            move(weights, active, error, rate / KINDS)

    def score(self, weights: np.ndarray, tokens: Tokens) -> np.ndarray:
        """log10 chance of each token's leaf within its class, less the log10 size of the leaf."""
        contexts, leaves = tokens.contexts(), self.leaf(tokens)
        found = np.empty(len(leaves))
        for lo in range(0, len(leaves), AT_ONCE):
            nodes, taken = self.path(leaves[lo:lo + AT_ONCE])
            chances, _ = self.chances(weights, contexts[lo:lo + AT_ONCE], nodes)
            own = np.maximum(chances[np.arange(len(chances)), taken.ravel()], 1e-30).reshape(nodes.shape)
            found[lo:lo + AT_ONCE] = np.log10(own).sum(1)
        return found - np.log10(np.maximum(self.leaves[leaves], 1))


def word_tree(counts: DataFrame) -> WordTree:
    """The tree of all counted words, with about as many leaves as words.

    Beyond `MOST_LEVELS` leaves hold several words each. Those keep their own counts, which
    `score` looks up by a join, so that the chances of all words still add up to one.
    """
    depth = min(max(2, round(np.log2(max(1, counts.count()) / CLASSES) / FAN_BITS)), MOST_LEVELS)
    bits = FAN_BITS * depth
    leaf = F.shiftleft(F.col("class").cast("long"), bits).bitwiseOR(F.shiftrightunsigned("token", 64 - bits))
    found = counts.groupBy(leaf.alias("leaf")).agg(F.sum(F.col("n") + 1).alias("size")).toArrow()
    sizes = np.zeros(CLASSES << bits)
    sizes[found["leaf"].to_numpy()] = found["size"].to_numpy()
    return WordTree(sizes)


@dataclass
class Model:
    """The word tree, and the weights for classes and branches in one vector."""

    tree: WordTree
    weights: np.ndarray

    @property
    def classes(self) -> np.ndarray:
        return self.weights[:(KINDS * BUCKETS + 1) * CLASSES].reshape(-1, CLASSES)

    @property
    def branches(self) -> np.ndarray:
        return self.weights[(KINDS * BUCKETS + 1) * CLASSES:].reshape(-1, FAN)


def summed_rows(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """The sum of the active rows of all kinds of feature, one for each row of `active`."""
    raw = weights.take(active[:, 0], 0)
    for kind in range(1, KINDS):
        raw += weights.take(active[:, kind], 0)
    return raw


def class_weights(weights: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unnormalised chances of the classes for each token, and their sums; the last row of `weights` is the bias."""
    raw = summed_rows(weights, active)
    raw += weights[-1]
    np.clip(raw, -40, 40, out=raw)
    np.exp(raw, out=raw)
    return raw, np.einsum("ij->i", raw)


def move(weights: np.ndarray, active: np.ndarray, error: np.ndarray, rate: float) -> None:
    """Move every active row of each kind of feature by its mean gradient."""
    flat, across = weights.reshape(-1), np.arange(weights.shape[1])
    for rows in active.T:
        share = (rate / np.bincount(rows)[rows]).astype(np.float32)
        np.subtract.at(flat, (rows[:, None] * len(across) + across).ravel(), (error * share[:, None]).ravel())


def descend(weights: np.ndarray, tokens: Tokens, rate: float) -> None:
    """Gradient steps over all tokens of a block; each step moves all kinds of feature, which share its length."""
    features = tokens.features()
    for lo in range(0, len(features), AT_ONCE):
        active, classes = features[lo:lo + AT_ONCE], tokens.classes[lo:lo + AT_ONCE]
        error, total = class_weights(weights, active)
        error /= total[:, None]
        error[np.arange(len(active)), classes] -= 1
        move(weights, active, error, rate / KINDS)
        weights[-1] -= rate * error.mean(0)


def in_training(doc_id: Column) -> Column:
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(7)) != 2, F.lit(True))


def count_words(docs: DataFrame, flush: int = 1 << 20) -> DataFrame:
    """Occurrences of every token of (text); tasks add up before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for words in split_words(batch.column(0)):
                tokens = Tokens(words)
                held.append(_summed(tokens.hashes, tokens.classes, np.ones(len(tokens.hashes), np.int64)))
                size += len(held[-1][0])
                if size > flush:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    size = 0
                    if len(held[0][0]) > flush:
                        yield _counts(held.pop())
        if held:
            yield _counts(_summed(*map(np.concatenate, zip(*held))))

    return docs.select("text").mapInArrow(run, COUNTS).groupBy("token", "class").agg(F.sum("n").alias("n"))


def _summed(hashes: np.ndarray, classes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    return hashes[first], classes[order][first], np.add.reduceat(n[order], first) if len(first) else n


def _counts(parts: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts[0].view(np.int64)), pa.array(parts[1].astype(np.int32)),
                                       pa.array(parts[2])], names=["token", "class", "n"])


def train(docs: DataFrame, counts: DataFrame | None = None, rounds: int = ROUNDS, rate: float = 2.0,
          word_rate: float = 0.3) -> Model:
    """A model learned from the texts of `docs`, every one of them once; `counts` are their words."""
    spark = docs.sparkSession
    tree = word_tree(stored(count_words(docs), "word-counts") if counts is None else counts)
    weights = np.zeros((KINDS * BUCKETS + 1) * CLASSES + KINDS * WORD_BUCKETS * FAN, np.float32)
    parts = 16
    for number in range(rounds):
        shared = spark.sparkContext.broadcast(Model(tree, weights))

        def learn(batches: Iterator[pa.RecordBatch], slower: int = 1 + number) -> Iterator[pa.RecordBatch]:
            own, seen = Model(shared.value.tree, shared.value.weights.copy()), 0
            for batch in batches:
                for words in split_words(batch.column(0)):
                    tokens = Tokens(words)
                    descend(own.classes, tokens, rate / slower)
                    own.tree.descend(own.branches, tokens, word_rate / slower)
                    seen += len(tokens.hashes)
            if seen:
                pieces = [(p * seen).astype(np.float32).tobytes() for p in np.array_split(own.weights, parts)]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(pieces, pa.binary()),
                                                  pa.array([seen] * parts, pa.int64())], names=["part", "weights", "seen"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for part, piece, seen in zip(*(c.to_pylist() for c in batch.columns)):
                    total = sums.setdefault(part, [0.0, 0])
                    total[0] = total[0] + np.frombuffer(piece, np.float32).astype(np.float64)
                    total[1] += seen
            for part, (total, seen) in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary()),
                                                  pa.array([seen], pa.int64())], names=["part", "weights", "seen"])

        kind = "part int, weights binary, seen bigint"
        turn = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text")
        found = turn.mapInArrow(learn, kind).repartition(parts, "part").mapInArrow(add, kind).collect()
        if found:
            found.sort(key=lambda r: r["part"])
            weights = np.concatenate([np.frombuffer(r["weights"]) / r["seen"] for r in found]).astype(np.float32)
        shared.unpersist()
    return Model(tree, weights)


class FrequentWords:
    """Counts of the most frequent tokens, found by hash."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens, self.counts = tokens[order], counts[order]
        self.slots = np.zeros(1 << 20, np.int32)
        self.slots[self.tokens >> np.uint64(44)] = np.arange(len(tokens))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each token, 0 where it is not frequent."""
        if not len(self.tokens):
            return np.zeros(len(hashes), np.int64)
        at = self.slots[hashes >> np.uint64(44)]        # right unless tokens share a slot
        other = np.flatnonzero(self.tokens[at] != hashes)
        at[other] = np.minimum(np.searchsorted(self.tokens, hashes[other]), len(self.tokens) - 1)
        return np.where(self.tokens[at] == hashes, self.counts[at], 0)


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> tuple[FrequentWords, int]:
    """All tokens that occur at least so often that `most` of them or fewer do, and that limit."""
    steps = counts.groupBy("n").agg(F.count("*").alias("tokens")).orderBy(F.desc("n")).limit(most).toLocalIterator()
    limit, total = None, 0
    for step in steps:
        total += step["tokens"]
        if total > most:
            break
        limit = step["n"]
    if limit is None:
        return FrequentWords(np.zeros(0, np.uint64), np.zeros(0, np.int64)), np.iinfo(np.int64).max
    found = counts.where(F.col("n") >= limit).select("token", "n").toArrow()
    return FrequentWords(found["token"].to_numpy().view(np.uint64), found["n"].to_numpy()), limit


def score(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of `docs`.

    Scores are log10 probabilities of the whole text and its end: `score` by the model,
    `base_score` by add-one counts alone. A null or empty text is its end token. Repeated rows
    are scored each; other columns are ignored; without training texts all words are unknown.
    """
    totals = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("tokens")).collect()
    room = np.ones(CLASSES)
    for row in totals:
        room[row["class"]] += row["n"] + row["tokens"]
    n, distinct = (sum(row[k] for row in totals) for k in ("n", "tokens"))
    frequent, limit = frequent_words(counts)
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(room), np.log10(np.maximum(room - 1, 1) / room), frequent))
    names = ["row", "doc_id", "n_tokens", "known", "log_counts", "log_classes", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, log_room, log_known, common = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for words in split_words(batch.column(1)):
                tokens, size = Tokens(words), len(words)
                text = np.repeat(np.arange(size), np.diff(tokens.bounds))
                features, own = tokens.features(), np.empty(len(text))
                for lo in range(0, len(text), AT_ONCE):
                    part = slice(lo, lo + AT_ONCE)
                    chances, total = class_weights(model.classes, features[part])
                    own[part] = np.log10(chances[np.arange(len(chances)), tokens.classes[part]] / total)
                found = common.find(tokens.hashes)
                rare = found == 0
                unknown = -log_room[tokens.classes]
                known = log_known[tokens.classes] + model.tree.score(model.branches, tokens)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=size))]).astype(np.int32)
                sums = [np.bincount(text, v, size) for v in (~rare, np.log10(found + 1), own + np.where(rare, unknown, known))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + size)), batch.column(0).slice(words.first_text, size),
                     pa.array(np.diff(tokens.bounds)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                         [pa.array(tokens.hashes[rare].view(np.int64)), pa.array((known - unknown)[rare].astype(np.float32))],
                         names=["token", "if_known"]))], names=names)
                row += size

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, "row bigint, doc_id bigint, n_tokens bigint, known bigint, log_counts double, log_classes double, "
             "rare array<struct<token: bigint, if_known: float>>"), "text-scores")
    rare = scored.select("row", F.inline("rare")).groupBy("row", "token").agg(
        F.count("*").alias("times"), F.sum("if_known").alias("if_known"))
    looked_up = (rare.join(counts.where(F.col("n") < limit).select("token", "n"), "token").groupBy("row")
                 .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log"),
                      F.sum("if_known").alias("if_known")))
    log_counts = F.col("log_counts") + F.coalesce("more_log", F.lit(0.0))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n + distinct + 1))).alias("base_score"),
        (log_counts + F.col("log_classes") + F.coalesce("if_known", F.lit(0.0))).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    known = docs.where(in_training(F.col("doc_id")))
    counts = stored(count_words(known), "word-counts")
    scored = score(docs, counts, train(known, counts))
    return scored.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
