"""Exact near-duplicate join of texts by the Jaccard similarity of their word shingles.

Texts with the same set of shingles are one node. Shingles are put in one global order,
rare ones first, frequent ones by rising frequency. Two sets that are similar enough must share a shingle among
the first few of each, the prefix. A rare shingle of a prefix is indexed alone. Where a prefix
reaches into the frequent shingles it is extended by g more: then similar sets without a common rare
shingle share at least g + 1 frequent ones, two of which fall in the same of g classes. So pairs of
frequent shingles of one class are indexed, which far fewer texts share. g grows with the size of the sets, which keeps the
pairs few. Which shingles count as frequent changes the work, never the result.

Texts under one index entry are candidates. They are not all paired with each other. First each meets a
centre of its entries, which joins most groups of copies, and again as long as there are many pairs of texts that are apart
and each round at least halves them. Only texts that are apart after that are paired. This is done
twice: with what the index tells, which leaves few texts that can have a partner at all, and
then with the sets of these. In large groups, what two texts have in common with a third tells that most can't be similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.components import components
from cartwright.llm.stored import checkpointed, documents
from cartwright.llm.words import blocks, mix, runs, word_hashes, words

SHINGLE = 5
#: Similarity from which texts are linked, in hundredths.
PERCENT = 75
#: Shingles that are ordered by frequency, at most: the most frequent ones.
FREQUENT = 1 << 19
#: Texts that must share a shingle before it counts as frequent.
SHARED = 4
#: Pairs an index entry from which texts meet another centre first. It changes the work, never the result.
CROWDED = 4
#: Texts of a group from which pairs are ruled out by the heaviest one. It changes the work, never the result.
CROWD = 32


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted in each; their offsets; and a hash of each set.

    Words are compared with A-Z as a-z. A text with fewer words than a shingle has one, of all its words.
    """
    found = words(texts)
    hashes = word_hashes(found, lower=True)
    counts = np.diff(found.first)
    whole = runs(hashes, length)
    ends = found.text[length - 1 :] if len(whole) else found.text[:0]
    inside = found.text[: len(whole)] == ends
    shingles, text = whole[inside], found.text[: len(whole)][inside]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        rest = [runs(hashes[found.first[i] : found.first[i + 1]], int(counts[i]))[0] for i in short]
        shingles, text = np.r_[shingles, np.array(rest, np.uint64)], np.r_[text, short]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])][: len(text)]
    shingles, text = shingles[new], text[new]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64)]
    nodes = mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))
    return shingles, offsets, nodes.view(np.int64)


def _slices(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all members of the chosen sets, and the number of the set of each."""
    size = (offsets[1:] - offsets[:-1])[chosen]
    start = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(offsets[:-1][chosen] - start, size), np.repeat(np.arange(len(chosen)), size)


def read_sets(docs: DataFrame, text: str, length: int) -> tuple[DataFrame, DataFrame]:
    """Sizes and hashes of the texts' sets (id, tie, n, node), and how many sets share a shingle (shingle, n).

    Shingles are counted where they recur within a block of texts; those that never do are rare.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text, 16 << 20):
            shingles, offsets, nodes = shingle_sets(batch.column(text), length)
            _, once = np.unique(nodes, return_index=True)
            value, n = np.unique(shingles[_slices(offsets, once)[0]], return_counts=True)
            value, n = value[n > 1].view(np.int64), n[n > 1]
            none = pa.nulls(len(value), pa.int64())
            ids, ties = (pa.concat_arrays([batch.column(c), none]) for c in ("id", "tie"))
            yield pa.RecordBatch.from_arrays(
                [ids, ties, pa.array(np.r_[nodes, value]), pa.array(np.r_[np.diff(offsets), n]), pa.array(np.arange(len(ids)) >= len(nodes))],
                ["id", "tie", "value", "n", "shared"],
            )

    read_once = checkpointed(docs.select("id", "tie", text).mapInArrow(read, "id long, tie long, value long, n long, shared boolean"))
    sizes = read_once.where("NOT shared").select("id", "tie", "n", F.col("value").alias("node"))
    shared = read_once.where("shared").groupBy(F.col("value").alias("shingle")).agg(F.sum("n").alias("n"))
    return sizes, shared.where(F.col("n") >= SHARED)


class Order:
    """Global order of shingles: rare ones, then the listed ones by rising frequency."""

    def __init__(self, listed: np.ndarray):
        """``listed``: frequent shingles, the most frequent first."""
        at = np.argsort(listed)
        self.sorted, self.place = listed[at], (len(listed) - at).astype(np.int32)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(listed >> np.uint64(42)).astype(np.int64)] = True

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """0 for rare shingles, else the place among the frequent ones."""
        out = np.zeros(len(shingles), np.int32)
        at = np.flatnonzero(self.maybe[(shingles >> np.uint64(42)).astype(np.int64)])
        if len(at):
            near = np.minimum(np.searchsorted(self.sorted, shingles[at]), len(self.sorted) - 1)
            out[at] = np.where(self.sorted[near] == shingles[at], self.place[near], 0)
        return out


def prefix_size(n: np.ndarray | int) -> np.ndarray | int:
    """Shingles of which similar sets share at least one."""
    return n - (PERCENT * n + 99) // 100 + 1


def classes(n: int) -> int:
    """Classes of frequent shingles for pairs of which the smaller set has ``n``; 0: no combinations."""
    return 0 if n < 16 else 1 << (n // 8).bit_length() - 1


def combinations(frequent: np.ndarray, kinds: int) -> np.ndarray:
    """A hash of each pair of shingles of the same class."""
    kind = mix(frequent + np.uint64(kinds)) % np.uint64(kinds)
    order = np.lexsort((frequent, kind))
    frequent, kind, out = frequent[order], kind[order], []
    for step in range(1, len(frequent)):
        same = kind[step:] == kind[:-step]
        if not same.any():
            break
        out.append(mix(frequent[:-step][same] * np.uint64(3) + mix(frequent[step:][same] + np.uint64(kinds))))
    return np.concatenate(out) if out else frequent[:0]


def entries(shingles: np.ndarray, offsets: np.ndarray, order: Order) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries of sets: key, number of the set, and kind: 1 for a single shingle, plus 2 if the prefix has frequent ones."""
    size = np.diff(offsets)
    owner = np.repeat(np.arange(len(size)), size)
    place = order(shingles)
    # Sets are sorted by shingle; a stable sort by place keeps that among rare ones.
    mixed = np.zeros(len(size), bool)
    rare = np.bincount(owner[place == 0], minlength=len(size))
    prefix = np.where(size > 0, prefix_size(size), 0)
    mixed = rare < prefix
    first = np.flatnonzero(place == 0)
    rank = np.arange(len(first)) - np.searchsorted(owner[first], owner[first])
    taken = first[rank < prefix[owner[first]]]
    keys, owners, single = [shingles[taken]], [owner[taken]], [np.ones(len(taken), bool)]
    for i in np.flatnonzero(mixed).tolist():
        low, high = offsets[i], offsets[i + 1]
        frequent = shingles[low:high][place[low:high] > 0]
        frequent = frequent[np.argsort(place[low:high][place[low:high] > 0])]
        left = int(prefix[i] - rare[i])
        for kinds in {classes(int(size[i])), classes(int((PERCENT * size[i] + 99) // 100))}:
            new = combinations(frequent[: left + kinds], kinds) if kinds else frequent[:left]
            keys.append(new)
            owners.append(np.full(len(new), i))
            single.append(np.full(len(new), not kinds))
    owner = np.concatenate(owners)
    return np.concatenate(keys), owner, (np.concatenate(single) + 2 * mixed[owner]).astype(np.int8)


def similar(common: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes a and b with so many common members are similar enough."""
    return (100 + PERCENT) * common >= PERCENT * (a + b)


def index_texts(docs: DataFrame, shared: DataFrame, text: str, length: int) -> DataFrame:
    """Index entries that several sets have: key, node, kind, and weight.

    The weight of a node is the number of texts it shares its entries with, highest for the text
    that the others of a group were made from.
    """
    listed = shared.orderBy(F.col("n").desc(), "shingle").limit(FREQUENT).toArrow()["shingle"].to_numpy()
    order = docs.sparkSession.sparkContext.broadcast(Order(listed.view(np.uint64)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            shingles, offsets, nodes = shingle_sets(batch.column(text), length)
            _, once = np.unique(nodes, return_index=True)
            at, owner = _slices(offsets, once)
            key, owner, kind = entries(shingles[at], np.searchsorted(owner, np.arange(len(once) + 1)), order.value)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(nodes[once][owner]), pa.array(kind)], ["key", "node", "kind"])

    entry = Window.partitionBy("key")
    indexed = docs.select(text).mapInArrow(index, "key long, node long, kind byte")
    indexed = indexed.withColumns({"_min": F.min("node").over(entry), "_max": F.max("node").over(entry), "_texts": F.count("*").over(entry)})
    indexed = indexed.where("_min < _max").select("key", "node", "kind", "_texts").distinct()
    return checkpointed(indexed.withColumn("weight", F.sum("_texts").over(Window.partitionBy("node"))).drop("_texts"))


def read_members(docs: DataFrame, nodes: DataFrame, text: str, length: int) -> DataFrame:
    """Shingles of the given nodes: node, members.

    Texts are read again, and a bit map of fixed size tells which to send; a few more may come along.
    """
    bits = np.zeros(1 << 24, bool)
    bits[nodes.select(F.shiftrightunsigned("node", 40).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            shingles, offsets, nodes = shingle_sets(batch.column(text), length)
            _, once = np.unique(nodes, return_index=True)
            bit = (nodes[once].view(np.uint64) >> np.uint64(40)).astype(np.int64)
            once = once[(wanted.value[bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)]
            at, owner = _slices(offsets, once)
            ends = np.searchsorted(owner, np.arange(len(once) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shingles[at].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[once]), lists], ["node", "members"])

    return checkpointed(docs.select(text).mapInArrow(read, "node long, members array<long>").dropDuplicates(["node"]))


def still_open(indexed: DataFrame, joined: DataFrame) -> DataFrame:
    """Entries whose texts are in different components, with these.

    ``others`` is the number of texts under the key that are in other components than the entry's.
    """
    entry, group = Window.partitionBy("key"), Window.partitionBy("key", "component")
    placed = indexed.select("key", "node", "kind", "weight").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return checkpointed(placed.withColumn("others", F.count("*").over(entry) - F.count("*").over(group)).where("others > 0"))


def with_centres(indexed: DataFrame, turn: int) -> DataFrame:
    """Each node with the centre of another component that it meets in most entries: a, b, common, mixed.

    The centre of an entry is its heaviest text; in later turns, the heaviest of a share chosen by hash.
    """
    share = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(5 if turn else 1)).alias("share")
    centre = F.max(F.struct(share, "weight", "node", "component", "kind")).over(Window.partitionBy("key"))
    met = indexed.withColumn("c", centre).where("component != c.component")
    met = met.groupBy(F.col("node").alias("a"), F.col("c.node").alias("b")).agg(F.count("*").alias("met"), *_common("kind", F.col("c.kind")))
    return met.groupBy("a").agg(F.max(F.struct("met", "common", "mixed", "b")).alias("best")).select("a", "best.b", "best.common", "best.mixed")


def apart(indexed: DataFrame, fit: Column | None = None) -> DataFrame:
    """All pairs of nodes of different components under one entry: a, b, common, mixed.

    ``fit`` is a condition on their columns, which have the endings _a and _b. Pairs that don't meet it are never made.
    """
    left, right = (indexed.select("key", *[F.col(c).alias(f"{c}_{x}") for c in indexed.columns if c != "key"]) for x in "ab")
    pairs = left.join(right, "key").where("node_a < node_b AND component_a != component_b")
    pairs = pairs if fit is None else pairs.where(fit)
    return pairs.groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")).agg(*_common("kind_a", F.col("kind_b")))


def _common(kind: str, other: Column) -> list[Column]:
    """Number of common single shingles, and whether both prefixes have frequent ones."""
    return [F.count_if(F.col(kind) % 2 == 1).alias("common"), F.max((F.col(kind) > 1) & (other > 1)).alias("mixed")]


def possible(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """The pairs (a, b, common, mixed) that can be similar, as far as the index tells.

    A common shingle lies in both prefixes or behind the one that ends first. In the prefixes it was
    counted, unless it is frequent and so was indexed in combinations only.
    """
    prefix = F.col("n") - F.floor((PERCENT * F.col("n") + 99) / 100) + 1
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), prefix.alias(f"prefix_{x}")), x)
    hidden = F.when(F.col("mixed"), F.least("prefix_a", "prefix_b")).otherwise(0)
    behind = F.greatest(F.col("n_a") - F.col("prefix_a"), F.col("n_b") - F.col("prefix_b"))
    return pairs.where(similar(F.least(F.col("common") + hidden + behind, "n_a", "n_b"), F.col("n_a"), F.col("n_b"))).select("a", "b")


def _bit_map(shingles: Column, quarter: int) -> Column:
    """A long with one bit for each shingle of a quarter of all, or for several."""
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(x, 58).cast("int"))
    shingles = F.filter(shingles, lambda x: F.pmod(x, F.lit(4)) == quarter)
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(bit(x)))


def outlined(indexed: DataFrame, groups: DataFrame, sizes: DataFrame, members: DataFrame) -> tuple[DataFrame, Column]:
    """The entries with what bounds the common shingles of two texts of a crowded group, and the condition for :func:`apart`.

    Each text of such a group is compared with the heaviest one. ``core`` is the number of shingles it shares with that, and ``other``
    the number of its further ones that any text of the group has too. Two texts can't have more in common than the smaller core and
    the smaller number of others, nor any shingle of the heaviest text that one of them lacks; those are marked in a map of 256
    bits. This rules out most pairs of texts that were made from the same one by many changes.
    """
    texts = indexed.select("node", "weight").distinct().join(groups.select("node", F.col("component").alias("group")), "node")
    crowds = texts.groupBy("group").agg(F.max(F.struct("weight", "node"))["node"].alias("node"), F.count("*").alias("texts")).where(F.col("texts") >= CROWD)
    heaviest = crowds.select("group", "node").join(members, "node").select("group", F.col("members").alias("heaviest"))
    compared = texts.join(heaviest, "group").join(members, "node")
    core = F.size(F.array_intersect("members", "heaviest")).alias("core")
    compared = compared.withColumn("lacks", F.array_except("heaviest", "members"))
    kept = ["core", "whole", *[f"lacks{i}" for i in range(4)]]
    maps = [_bit_map(F.col("lacks"), i).alias(f"lacks{i}") for i in range(4)]
    compared = compared.select("group", "node", core, F.size("heaviest").alias("whole"), *maps, F.array_except("members", "heaviest").alias("further"))
    compared = checkpointed(compared)
    further = compared.select("group", "node", F.explode("further").alias("shingle"))
    shared = further.groupBy("group", "shingle").agg(F.count("*").alias("texts")).where("texts > 1").drop("texts")
    other = further.join(shared, ["group", "shingle"]).groupBy("node").agg(F.count("*").alias("other"))
    bounds = compared.select("node", *kept).join(other, "node", "left").select("node", *kept, F.coalesce("other", F.lit(0)).alias("other"))
    lacking = sum((F.bit_count(F.col(f"lacks{i}_a").bitwiseOR(F.col(f"lacks{i}_b"))) for i in range(4)), F.lit(0))
    common = F.least("core_a", "core_b", F.col("whole_a") - lacking) + F.least("other_a", "other_b")
    fit = F.col("core_a").isNull() | similar(common, F.col("n_a"), F.col("n_b"))
    return indexed.select("key", "node", "component", "kind").join(sizes, "node").join(checkpointed(bounds), "node", "left"), fit


def meet_centres(indexed: DataFrame, links: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """More links, found by ``compare`` between texts and centres; the components; and the entries still open."""
    before, turn = float("inf"), 0
    while True:
        groups = components(links)
        indexed, turn = still_open(indexed, groups), turn + 1
        entries, pairs = indexed.agg(F.count("*"), F.coalesce(F.sum("others") / 2, F.lit(0.0))).first()
        if pairs <= CROWDED * entries or pairs > before / 2:
            return links, groups, indexed
        links, before = links.unionAll(compare(with_centres(indexed, turn))), pairs


def similar_groups(docs: DataFrame, sizes: DataFrame, shared: DataFrame, text: str, length: int) -> DataFrame:
    """Component of each node that has a similar one: node, component."""
    indexed = index_texts(docs, shared, text, length)
    sizes = checkpointed(sizes.select("node", "n").join(indexed.select("node").distinct(), "node", "left_semi").distinct())

    def hopeful(pairs: DataFrame) -> DataFrame:
        return checkpointed(possible(pairs, sizes))

    # With what the index tells. A centre may have been met in fewer entries than it shares; then the pair comes again below.
    near = hopeful(with_centres(indexed.withColumn("component", F.col("node")), 0))
    near, groups, parted = meet_centres(indexed, near, hopeful)
    near = checkpointed(near.unionAll(hopeful(apart(parted))))

    nodes = checkpointed(near.select(F.col("a").alias("node")).unionAll(near.select(F.col("b").alias("node"))).distinct())
    members = read_members(docs, nodes, text, length)

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = (members.select(F.col("node").alias(x), F.col("members").alias(f"_{x}")) for x in "ab")
        common = F.size(F.array_intersect("_a", "_b"))
        return checkpointed(pairs.join(a, "a").join(b, "b").where(similar(common, F.size("_a"), F.size("_b"))).select("a", "b"))

    # With the sets. Pairs from different groups are all among those compared first.
    indexed = indexed.join(groups.withColumnRenamed("component", "_group"), "node")
    indexed = indexed.withColumn("key", F.xxhash64("key", "_group")).drop("_group")
    found, _, parted = meet_centres(indexed, verified(near), lambda pairs: verified(possible(pairs, sizes)))
    return components(found.unionAll(verified(possible(apart(*outlined(parted, groups, sizes, members)), sizes))))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = SHINGLE) -> DataFrame:
    """Groups of similar texts: one row a document, with doc_id, n_shingles and component_id.

    The component is the smallest id (a long) that can be reached over links between texts whose sets
    of shingles have a similarity of 0.75 or more. NULL texts and texts without words have no shingles and stay
    alone. A repeated id gives a row each time; NULL counts as the greatest id. ``text_hash`` tells the texts of
    one id apart, and ``first`` marks the document that stands for its group: the one with that id, and of
    its texts the one with the smallest hash.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), last).alias("id"), F.xxhash64(text).alias("tie"), F.col(text).alias("text"))
    sizes, shared = read_sets(docs, "text", length)
    joined = similar_groups(docs, sizes, shared, "text", length)
    own = F.struct("id", "tie")
    placed = sizes.join(joined, "node", "left").select("id", "tie", "n", F.coalesce("component", "node").alias("component"))
    # Texts without shingles all have the same node, but aren't linked.
    least = placed.where("n > 0").groupBy(F.col("component").alias("_component")).agg(F.min(own).alias("least"))
    placed = placed.join(least, (F.col("component") == F.col("_component")) & (F.col("n") > 0), "left")
    head = F.coalesce("least", own)
    return placed.select(
        F.nullif("id", last).alias("doc_id"), F.col("n").alias("n_shingles"), F.nullif(head["id"], last).alias("component_id"),
        F.col("tie").alias("text_hash"), (head == own).alias("first"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")
