"""Near duplicates: an exact Jaccard join on word shingles with combination prefixes.

Shingles have one global order, rare ones first, and a document's prefix is
its start in that order.  Two documents that are similar enough cannot differ
in a whole prefix, so only documents that meet in a prefix are compared.  A rare
shingle is an index key by itself.  Shingles that many documents share fall
into classes, and there only pairs of one class are keys; such a prefix is longer
by one shingle for every class, because one shared shingle of a class no longer shows.

Documents with equal shingle sets are one node.  What is wanted are the groups that links
connect, so of each key the nodes are first compared with a few of them.  Nodes of a key that
are still in different groups afterwards are compared with each other only where the shingles
that other groups have too leave a link possible.  A group of thousands of copies costs
thousands of comparisons, not millions, and no link between groups is missed.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workstar.llm.storage import small_batches, stored
from workstar.llm.text_hashing import mixed_bits, shingle_sets
from workstar.operators.components import components

WORDS = 5
# Least similarity as a fraction, so that no decision depends on rounding.
PART, WHOLE = 75, 100
MIN_FREQUENT = 16
MAX_FREQUENT = 400_000
_COUNT_AT_ONCE = 2_000_000
_SALT = 64
# Rounds in which open groups meet one more member of the largest group; they change the cost only.
OTHER_CENTRES = 1
# Up to so many nodes of a key are all compared with each other; this changes the cost only.
MANY = 50
# Up to so many nodes, their documents are picked without moving the texts.
FEW_NODES = 200_000


def _node(shingles: np.ndarray) -> int | None:
    """The number of a shingle set: 64 bits of its digest."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _outline(shingles: np.ndarray) -> bytes:
    """A bit for every shingle, by its hash; between two and four bits for each of them."""
    bits = np.zeros(max(64, 2 << len(shingles).bit_length()), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _missing(x: bytes, y: bytes) -> tuple[int, int]:
    """Least number of shingles of each set that the other one lacks."""
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    while len(a) > len(b):
        a = a[:len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] | b[len(b) // 2:]
    return int(np.bitwise_count(a & ~b).sum()), int(np.bitwise_count(b & ~a).sum())


def _short(shingles: np.ndarray) -> np.ndarray:
    """The upper half of each hash: enough to count by, and half the traffic."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def _squeezed(hashes: np.ndarray) -> bytes:
    """Sorted short hashes as gaps, all lowest bytes first and all highest last: the latter are nearly all zero."""
    gaps = np.diff(hashes, prepend=np.uint32(0))
    return zlib.compress(gaps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unsqueezed(squeezed: bytes) -> np.ndarray:
    gaps = np.frombuffer(zlib.decompress(squeezed), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view("<u4").ravel(), dtype=np.uint32)


_SURVEY = "doc_id long, n_shingles long, node long, outline binary, part long, hashes binary"


def _survey(n_parts: int):
    """A row for every document, and rows (part, hashes) for counting.

    The former have the size, node and outline of the shingle set.  The latter hold the shingles of many
    documents, packed by range of their hash.
    """
    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[np.ndarray] = []
        size = 0

        def rows(**columns) -> pd.DataFrame:
            numbers = {c: pd.array(columns.get(c, [None]), "Int64") for c in ("doc_id", "n_shingles", "node", "part")}
            n = max(map(len, numbers.values()))
            return pd.DataFrame({c: v if len(v) == n else pd.array([None] * n, "Int64") for c, v in numbers.items()}
                                | {c: columns.get(c, [None] * n) for c in ("outline", "hashes")})

        def packed() -> pd.DataFrame:
            found = np.sort(np.concatenate(pending))
            part = (found.astype(np.uint64) * np.uint64(n_parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            return rows(part=part[starts].astype(np.int64), hashes=[_squeezed(h) for h in np.split(found, starts[1:])])

        for pdf in batches:
            sizes, nodes, outlines = [], [], []
            for s in shingle_sets(pdf["text"].tolist(), WORDS):
                sizes.append(len(s))
                nodes.append(_node(s))
                outlines.append(_outline(s))
                if len(s):
                    pending.append(_short(s))
                    size += len(s)
                if size >= _COUNT_AT_ONCE:
                    yield packed()
                    pending, size = [], 0
            if sizes:
                yield rows(doc_id=pdf["doc_id"], n_shingles=sizes, node=nodes, outline=outlines)
        if size:
            yield packed()
    return survey


def _frequent(pdf: pd.DataFrame) -> pd.DataFrame:
    found, counts = np.unique(np.concatenate([_unsqueezed(h) for h in pdf["hashes"]]), return_counts=True)
    often = counts >= MIN_FREQUENT
    return pd.DataFrame({"shingle": found[often].astype(np.int64), "n_docs": counts[often]})


def frequent_shingles(packs: DataFrame) -> np.ndarray:
    """Short hashes of the shingles that most documents share, sorted; at most MAX_FREQUENT."""
    counted = packs.groupBy("part").applyInPandas(_frequent, "shingle long, n_docs long")
    with small_batches(packs.sparkSession):
        found = counted.orderBy(F.desc("n_docs"), "shingle").limit(MAX_FREQUENT).toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).astype(np.uint32))


def keys(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of one shingle set: those of single rare shingles, and those of pairs of frequent ones.

    ``shingles`` and ``frequent`` (short hashes) are sorted.  With n shingles, a similar set
    leaves at most n * (WHOLE - PART) / WHOLE of them unshared; the prefix must show one more.
    """
    n = len(shingles)
    needed = n * (WHOLE - PART) // WHOLE + 1
    short = _short(shingles)
    place = np.searchsorted(frequent, short)
    place[place == len(frequent)] = 0
    common = frequent[place] == short if len(frequent) else np.zeros(n, bool)
    rare = shingles[~common][:needed]
    needed -= len(rare)
    if not needed:
        return rare, np.zeros(0, np.uint64)
    often = shingles[common]
    # The number of classes follows the size; a set also takes the one of the smallest set it can be similar to.
    smallest = -(-n * PART // WHOLE)
    pairs = []
    for level in {n.bit_length(), smallest.bit_length()}:
        classes = max(1, (1 << level) // 16)
        of = (often >> np.uint64(7)) % np.uint64(classes)
        order = np.argsort(of, kind="stable")
        new = np.r_[True, of[order][1:] != of[order][:-1]] if len(of) else np.zeros(0, bool)
        first = np.zeros(len(often), bool)
        first[order[new]] = True
        shown = np.cumsum(~first)  # every shingle but the first of its class adds one
        end = int(np.searchsorted(shown, needed)) + 1
        prefix, of = often[:end], of[:end]
        for c in np.unique(of):
            members = prefix[of == c]
            a, b = np.triu_indices(len(members), 1)
            pairs.append(mixed_bits(mixed_bits(members[a] + np.uint64(level)) + members[b]))
    return rare, np.concatenate(pairs)


def _indexer(frequent):
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out, size = [], 0
            for s in shingle_sets(pdf["text"].tolist(), WORDS):
                if not len(s):
                    continue
                rare, pairs = keys(s, frequent.value)
                out.append((np.concatenate([rare, pairs]), _node(s), len(s), len(rare)))
                size += len(rare) + len(pairs)
                if size > 500_000:
                    yield _rows(out)
                    out, size = [], 0
            if out:
                yield _rows(out)
    return index


def _rows(out) -> pd.DataFrame:
    lengths = [len(k) for k, _, _, _ in out]
    return pd.DataFrame({
        "key": np.concatenate([k for k, _, _, _ in out]).view(np.int64),
        "node": np.repeat(np.array([x for _, x, _, _ in out], np.int64), lengths),
        "n": np.repeat(np.array([n for _, _, n, _ in out], np.int32), lengths),
        "often": np.concatenate([np.arange(len(k)) >= r for k, _, _, r in out])})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"node": pdf["node"], "shingles": [
            s.tobytes() if _node(s) == node else None
            for node, s in zip(pdf["node"], shingle_sets(pdf["text"].tolist(), WORDS))]})


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        keep = []
        for x, y in zip(pdf["a_shingles"], pdf["b_shingles"]):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(WHOLE * shared >= PART * (len(both) - shared))
        yield pdf.loc[keep, ["a", "b"]]


def _possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop pairs whose outlines alone show too many shingles that the other set lacks."""
    for pdf in batches:
        lacks = np.array([_missing(x, y) for x, y in zip(pdf["a_outline"], pdf["b_outline"])]).reshape(-1, 2)
        shared = np.minimum(pdf["a_n"] - lacks[:, 0], pdf["b_n"] - lacks[:, 1])
        yield pdf.loc[WHOLE * shared >= PART * (pdf["a_n"] + pdf["b_n"] - shared), ["a", "b"]]


def _texts_of(chosen: DataFrame, texts: DataFrame) -> DataFrame:
    """node and text of the ``chosen`` nodes (node, doc_id); the texts move only if these are many."""
    if chosen.count() <= FEW_NODES:
        chosen = F.broadcast(chosen)
    return texts.join(chosen, "doc_id").select("node", "text")


def _linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    def side(of: DataFrame, name: str, *columns: str) -> DataFrame:
        return of.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    possible = stored(pairs.join(side(nodes, "a", "n", "outline"), "a").join(side(nodes, "b", "n", "outline"), "b")
                      .filter(_close_sizes("a_n", "b_n")).mapInPandas(_possible, "a long, b long"), "near-possible")
    meeting = possible.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = stored(nodes.join(meeting, "node").select("node", "doc_id"), "near-chosen")
    sets = _texts_of(chosen, texts).mapInPandas(_sets, "node long, shingles binary")
    # an id may stand on several texts: only the set that the node was named after counts
    sets = stored(sets.filter("shingles is not null"), "near-sets")
    return stored(possible.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
                  .mapInPandas(_similar, "a long, b long"), "near-links")


def _close_sizes(a: str, b: str):
    return (F.col(a) * WHOLE >= F.col(b) * PART) & (F.col(b) * WHOLE >= F.col(a) * PART)


def _members(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Every node with its size and the rank (size, component) of the group it is in so far."""
    members = (nodes.select("node", "n").join(found, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return stored(members.join(sizes, "component").select("node", "n", F.struct("size", "component").alias("rank")),
                  "near-members")


def _open(placed: DataFrame, members: DataFrame) -> DataFrame:
    """The entries of keys whose nodes are in more than one group."""
    placed = placed.select("key", "node").join(members, "node")
    keys_left = (placed.groupBy("key").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
                 .filter("low <> high").select("key"))
    return stored(placed.join(keys_left, "key"), "near-open")


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for node, s in zip(pdf["node"], shingle_sets(pdf["text"].tolist(), WORDS)):
            if _node(s) == node:
                yield pd.DataFrame({"node": np.full(len(s), node), "shingle": _short(s).view(np.int32)})


def _shareable(involved: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The shingles of every node on which a link to another group can rest, with ``left``.

    These are the shingles that at least two groups have.  A node lists them from the rarest on, and
    ``left`` counts those from there to the end of the list.  It stops where too few are left for any
    link: most nodes share so little with any other that they list nothing.
    """
    chosen = stored(nodes.join(involved.select("node"), "node").select("node", "doc_id"), "near-chosen")
    held = stored(_texts_of(chosen, texts).mapInPandas(_shingles, "node long, shingle int"), "near-held")
    common = (held.join(involved.select("node", "rank"), "node").groupBy("shingle")
              .agg(F.min("rank").alias("low"), F.max("rank").alias("high"), F.count(F.lit(1)).alias("holders"))
              .filter("low <> high").select("shingle", "holders"))
    from_end = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))
    listed = held.join(common, "shingle").withColumn("left", F.row_number().over(from_end)).join(involved, "node")
    return stored(listed.filter(F.col("left") * WHOLE >= F.col("n") * PART), "near-shareable")


def _possible_pairs(listed: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) of listed nodes that can be similar.

    The first shingle that two nodes have in common limits how many can follow, so nodes are a
    pair only if they meet early in their lists.  Those that ``found`` puts into one group are none.
    """
    listed = listed.join(found, "node", "left").withColumn("now", F.coalesce("component", "node"))

    def side(name: str) -> DataFrame:
        return listed.select("shingle", F.col("node").alias(name),
                             *(F.col(c).alias(f"{name}_{c}") for c in ("n", "rank", "left", "now")))

    enough = F.least("a_left", "b_left") * (WHOLE + PART) >= (F.col("a_n") + F.col("b_n")) * PART
    apart = (F.col("a_now") != F.col("b_now")) & (F.col("a_rank") < F.col("b_rank"))
    return (side("a").join(side("b"), "shingle").filter(apart & _close_sizes("a_n", "b_n") & enough)
            .select("a", "b").distinct())


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links reach) of every row.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer than five words is one shingle; a missing
    text or one without words has none and is linked with nothing.  Rows that
    repeat an id each get a row.  Rows without an id join the group of an equal text, if any, and never name a
    component.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    survey = stored(texts.mapInPandas(_survey(max(16, texts.count() // 4000)), _SURVEY), "near-survey")
    rows = survey.filter("part is null").drop("part", "hashes")
    # which shingles count as frequent decides what is compared first, never what is found
    shipped = spark.sparkContext.broadcast(frequent_shingles(survey.filter("part is not null").select("part", "hashes")))

    # keys that at least two nodes share; those of frequent pairs are spread, and all of them stay
    spread = F.when(F.col("often"), F.pmod("node", F.lit(_SALT))).otherwise(F.lit(0))
    group = Window.partitionBy("key", "spread")
    index = (texts.mapInPandas(_indexer(shipped), "key long, node long, n int, often boolean")
             .withColumn("spread", spread)
             .withColumn("low", F.min("node").over(group)).withColumn("high", F.max("node").over(group))
             .filter("often or low <> high")
             # rows of equal texts; with ``spread`` they are together already
             .select("key", "spread", "node", "n").distinct().select("key", "node", "n"))
    index = stored(index, "near-index")

    nodes = stored(rows.filter("node is not null and doc_id is not null")
                   .groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "outline")).alias("of"))
                   .select("node", "of.doc_id", F.col("of.n_shingles").alias("n"), "of.outline"), "near-nodes")

    # first every node with the one that is the centre of most of its keys
    centre = index.groupBy("key").agg(F.min("node").alias("a"))
    pairs = (index.join(centre, "key").filter(F.col("a") != F.col("node")).groupBy("node", "a").count()
             .groupBy("node").agg(F.max(F.struct("count", "a")).alias("most"))
             .select("most.a", F.col("node").alias("b")))
    pairs = stored(pairs, "near-pairs")
    links = _linked(pairs, nodes, texts)
    found = components(links)

    # then with other members of the largest group that meets in a key: copies of one text that
    # differ too much from the first centre are mostly close to one of these
    placed = index
    for turn in range(OTHER_CENTRES):
        members = _members(nodes, found)
        placed = _open(placed, members)
        centre = placed.groupBy("key").agg(
            F.max_by(F.struct(F.col("node").alias("a"), F.col("rank").alias("other")),
                     F.struct("rank", F.xxhash64("node", F.lit(turn)))).alias("of")).select("key", "of.*")
        pairs = (placed.join(centre, "key").filter(F.col("rank") != F.col("other")).groupBy("node", "a").count()
                 .groupBy("node").agg(F.max(F.struct("count", "a")).alias("most"))
                 .select("most.a", F.col("node").alias("b")))
        links = links.unionByName(_linked(stored(pairs, "near-pairs"), nodes, texts))
        found = components(links)

    # nodes of one key that are still in different groups: in keys of few nodes all of them are compared,
    # in others only those between which a link is possible
    placed = _open(placed, _members(nodes, found))
    many = placed.groupBy("key").count().filter(F.col("count") > MANY).select("key")
    few = placed.join(many, "key", "left_anti")
    rest = (few.select("key", F.col("node").alias("a"), F.col("n").alias("a_n"), F.col("rank").alias("a_rank"))
            .join(few.select("key", F.col("node").alias("b"), F.col("n").alias("b_n"), F.col("rank").alias("b_rank")), "key")
            .filter((F.col("a_rank") < F.col("b_rank")) & _close_sizes("a_n", "b_n")).select("a", "b"))
    crowded = placed.join(many, "key", "left_semi")
    involved = stored(crowded.select("node", "n", "rank").distinct(), "near-involved")
    listed = _shareable(involved, nodes, texts)
    # the member that shares most of its shingles is closest to all others, so most links show here
    shares = listed.groupBy("node").agg(F.max(F.col("left") / F.col("n")).alias("share"))
    crowded = crowded.join(shares, "node")
    centre = crowded.groupBy("key").agg(F.max_by(F.struct(F.col("node").alias("a"), F.col("rank").alias("other")),
                                                 F.struct("rank", "share", "node")).alias("of")).select("key", "of.*")
    pairs = (crowded.join(centre, "key").filter(F.col("rank") != F.col("other"))
             .select("a", F.col("node").alias("b")).distinct())
    links = links.unionByName(_linked(stored(pairs, "near-pairs"), nodes, texts))
    found = components(links)
    rest = stored(rest.unionByName(_possible_pairs(listed, found)).distinct(), "near-rest")
    more = _linked(rest, nodes, texts)
    if not more.isEmpty():
        found = components(links.unionByName(more))

    grouped = (rows.drop("outline").join(found, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    names = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(names, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of each group of near copies the one with the smallest id."""
    stay = (near_copies(docs, id_col, text_col).filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_stays")).distinct())
    return docs.join(stay, docs[id_col].eqNullSafe(stay["_stays"]), "left_semi")
