"""Groups of near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders the shingles of every text; a text's sketch is its lowest hashes.
Texts with the same set of shingles are one node. Inverted lists of short runs of retained
hashes bring similar nodes together: at a similarity of 0.8, two sketches of 48 hashes share no
run of three with a chance below one in ten million, and unrelated texts share a run only if
three common shingles fall side by side. Each list first compares its nodes with two of them only,
which joins the members of a group of copies without comparing them all. Where a list then still
holds several groups, the nodes outside its largest group meet all others of the list, so every two
nodes of a list are in one group or were compared. Pairs whose union sketch makes the wanted similarity
possible join nodes into loose groups. Within these, exact similarities of the whole sets decide.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.components import connected_components
from tradelake.llm.words import run_hashes, span_hashes, word_spans
from tradelake.plans.common import checkpointed

SIMILARITY = 0.8
SHINGLE_WORDS = 5
SKETCH = 48
RUN = 3
#: Standard errors that an estimate may fall short of the wanted similarity.
DOUBT = 5
#: Mean nodes of a list, and mean bytes of shingles of a loose group, that a task holds of each side of a comparison.
BLOCK_NODES = 4000
BLOCK_BYTES = 8 << 20


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of all words, if there are fewer."""
    data = (text or "").encode().lower()  # lower-cases A to Z only
    hashes = span_hashes(data, *word_spans(data))
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Link documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns for every row: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach, itself included) and kept (whether that is its own). A text without words, or null,
    is linked with nothing. Repeated rows are linked with each other; other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, words))
    nodes = prints.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.first("n_bytes").alias("n_bytes"),
    )
    groups = loose_groups(nodes, similarity)
    members = checkpointed(
        groups.select("node", "component").unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
        .join(nodes.select("node", "first_id", "n_bytes"), "node")
    )
    exact = connected_components(exact_links(docs, members, words, similarity))
    linked = exact.unionByName(exact.select(F.col("component").alias("node"), "component").distinct()).join(
        members.select("node", "first_id"), "node"
    )
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = nodes.select("node", "first_id").join(linked.join(least, "component").select("node", "component_id"), "node", "left")
    return (
        prints.select("doc_id", "n_shingles", "node")
        .join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """Size, hash (node) and lowest hashes (sketch) of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words) for text in batch["text"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "n_bytes": pa.array([8 * len(found) for found in sets], pa.int64()),
                "node": pa.array([set_hash(found) if len(found) else None for found in sets], pa.int64()),
                "sketch": pa.array([found[:SKETCH].view(np.int64) for found in sets], pa.list_(pa.int64())),
            })

    schema = "doc_id long, n_shingles long, n_bytes long, node long, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def set_hash(found: np.ndarray) -> int:
    return int(run_hashes(found[:1] + np.bitwise_xor.reduce(found * (found >> np.uint64(7) | np.uint64(1))), 1).view(np.int64)[0])


def loose_groups(nodes: DataFrame, similarity: float) -> DataFrame:
    """Groups (node, component) that hold together all nodes whose sketches allow the wanted similarity."""
    lists = checkpointed(shared_lists(nodes))
    heads = lists.select("node", F.explode(F.array("low", "high")).alias("head"))
    groups = connected_components(possible_links(nodes, heads, similarity))
    placed = lists.select(F.col("run").alias("place"), "node").join(groups, "node", "left")
    met = meetings(placed.select("place", "node", F.coalesce("component", "node").alias("label"), F.lit(1).alias("weight")), BLOCK_NODES)
    apart = met.join(nodes.select("node", "n_shingles", "sketch"), "node").groupBy(*TASK).applyInArrow(sketch_links(similarity), "a long, b long")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(apart))


def shared_lists(nodes: DataFrame) -> DataFrame:
    """Inverted lists of two nodes or more: run, node, n_shingles, and two nodes of the list (low, high)."""
    runs = F.expr(
        f"transform(sequence(0, greatest(size(sketch) - {RUN}, 0)), i -> xxhash64(slice(sketch, i + 1, {RUN})))"
    )
    # Sets of few shingles may differ in the middle of every run of three: they also stand in lists of two.
    pairs = F.expr("if(size(sketch) between 4 and 6, transform(sequence(1, size(sketch) - 1), i -> xxhash64(slice(sketch, i, 2))), array())")
    lists = nodes.where("n_shingles > 1").select("node", "n_shingles", F.explode(F.array_distinct(F.concat(runs, pairs))).alias("run"))
    # One order for all lists: those of a large group of copies then have few different heads.
    order = F.struct(F.xxhash64("node"), "node")
    heads = lists.groupBy("run").agg(F.min(order).alias("low"), F.max(order).alias("high")).where("low <> high")
    return lists.join(heads, "run").select("run", "node", "n_shingles", F.col("low.node").alias("low"), F.col("high.node").alias("high"))


#: Columns that tell the tasks of ``meetings`` apart.
TASK = ("large", "block", "other")


def meetings(placed: DataFrame, block: int) -> DataFrame:
    """Tasks in which the nodes of a place meet unless both stand in the place's largest group.

    ``placed``: place, node, label (its group so far), weight. Every node outside the largest group
    of its place asks (asks is true) all nodes of the place, block by block; what is sent grows
    with the nodes, not with their pairs, as long as those outside fill one block. Places of one
    block share tasks; places of one group are left out.
    """
    labels = placed.groupBy("place", "label").agg(F.sum("weight").alias("held"))
    places = checkpointed(
        labels.groupBy("place").agg(F.sum("held").alias("held"), F.max(F.struct("held", "label")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("place", F.col("largest.label").alias("largest"), F.ceil(F.col("held") / block).alias("blocks"),
                F.ceil((F.col("held") - F.col("largest.held")) / block).alias("others"), "held")
    )
    tasks = max(1, (places.agg(F.sum("held")).first()[0] or 0) // block)
    asked = "transform(sequence(0L, others - 1), k -> struct(pmod(xxhash64(node), blocks) as block, k as other, false as asks))"
    asking = "transform(sequence(0L, blocks - 1), k -> struct(k as block, pmod(xxhash64(node, 1), others) as other, true as asks))"
    small = F.expr("blocks = 1 and others = 1")
    return placed.join(places, "place").withColumn(
        "at", F.explode(F.expr(f"if(label = largest, {asked}, concat({asked}, {asking}))"))
    ).select(
        "place", "node", "label", "at.asks", F.when(~small, F.col("place")).alias("large"),
        F.when(small, F.pmod(F.xxhash64("place"), F.lit(tasks))).otherwise(F.col("at.block")).alias("block"),
        F.when(~small, F.col("at.other")).alias("other"),
    )


def sketch_links(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Links between asking nodes and all others of their place whose sketches allow the wanted similarity."""
    least = least_estimate(similarity)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place, node, label, asks, size = (table[name].to_numpy() for name in ("place", "node", "label", "asks", "n_shingles"))
        sketches = table["sketch"].combine_chunks()
        lengths = sketches.value_lengths().to_numpy()
        values, ids = np.unique(sketches.flatten().to_numpy().view(np.uint64), return_inverse=True)
        padded = np.full((len(node), SKETCH), len(values))
        padded[np.arange(SKETCH) < lengths[:, None]] = ids
        position, links = np.full(len(values) + 1, -1), []
        for first, last in spans(place):
            held = first + np.flatnonzero(~asks[first:last])
            _, group = np.unique(label[first:last], return_inverse=True)
            for asking in first + np.flatnonzero(asks[first:last]):
                position[ids_of := padded[asking, : lengths[asking]]] = np.arange(lengths[asking])
                near = held[possible(position[padded[held]], lengths[asking], lengths[held], least)]
                position[ids_of] = -1
                near = near[np.minimum(size[near], size[asking]) >= similarity * np.maximum(size[near], size[asking])]
                for other in near:
                    if group[other - first] != group[asking - first]:
                        group[group == group[other - first]] = group[asking - first]
                        links.append((node[asking], node[other]))
        return link_table(links)

    return run


def spans(sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and past-the-last row of each run of equal keys."""
    edges = np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1
    return zip([0, *edges], [*edges, len(sorted_keys)], strict=True)


def possible(at: np.ndarray, length: int, lengths: np.ndarray, least: float) -> np.ndarray:
    """Which sketches share enough of their union's lowest hashes with one other sketch of ``length`` hashes.

    ``at`` has, for every hash of each sketch, its place in the other sketch, or -1.
    """
    shared = at >= 0
    below = shared.cumsum(axis=1)
    in_union = np.arange(SKETCH) + at - below + 1  # place among the hashes of both
    return (shared & (in_union < SKETCH)).sum(axis=1) >= least * np.minimum(SKETCH, length + lengths - below[:, -1])


def link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def least_estimate(similarity: float) -> float:
    """The lowest estimate at which the wanted similarity is still possible."""
    return similarity - DOUBT * (similarity * (1 - similarity) / SKETCH) ** 0.5


def possible_links(nodes: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (node, head), as a and b, whose sketches allow the wanted similarity."""
    pairs = pairs.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).where("a <> b").distinct()
    # Hashes are unsigned: flipping the top bit makes signed order the same.
    flipped = F.transform("sketch", lambda v: v.bitwiseXOR(F.lit(-(2**63))))
    a, b = (nodes.select(F.col("node").alias(x), flipped.alias(f"hex_{x}")) for x in "ab")
    lowest = F.expr(f"slice(array_sort(array_union(hex_a, hex_b)), 1, {SKETCH})")
    return (
        pairs.join(a, "a").join(b, "b")
        .withColumn("lowest", lowest)
        .where(F.size(F.array_intersect(F.array_intersect("lowest", "hex_a"), "hex_b")) >= least_estimate(similarity) * F.size("lowest"))
        .select("a", "b")
    )


def exact_links(docs: DataFrame, members: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) of exact similarity that join all nodes so linked within each loose group.

    ``members``: node, component, first_id (a document of that node), n_bytes. A group of much text
    is dealt into blocks. Its first node stands in all of them, which joins most copies; nodes that are
    left outside the largest group then meet all others.
    """
    groups = checkpointed(members.groupBy("component").agg(F.sum("n_bytes").alias("held")).withColumn("blocks", F.ceil(F.col("held") / BLOCK_BYTES)))
    tasks, most = groups.agg(F.sum("held"), F.max("blocks")).first()
    block = F.expr("pmod(xxhash64(node), blocks)")
    dealt = members.join(groups, "component").withColumn(
        "block", F.explode(F.when(F.expr("node = component and blocks > 1"), F.expr("sequence(0L, blocks - 1)")).otherwise(F.array(block)))
    )
    small = F.col("blocks") == 1
    dealt = dealt.select(
        "first_id", "node", F.col("component").alias("place"), F.lit(True).alias("asks"), F.when(~small, F.col("component")).alias("large"),
        F.when(small, F.pmod(F.xxhash64("component"), F.lit(max(1, (tasks or 0) // BLOCK_BYTES)))).otherwise(F.col("block")).alias("block"),
        F.lit(None).cast("long").alias("other"),
    )
    links = compared(docs, dealt, words, similarity)
    if (most or 0) < 2:
        return links
    links = checkpointed(links)
    large = members.join(groups.where("blocks > 1"), "component", "left_semi").join(
        connected_components(links).withColumnRenamed("component", "label"), "node", "left"
    )
    met = meetings(
        large.select(F.col("component").alias("place"), "node", F.coalesce("label", "node").alias("label"), F.col("n_bytes").alias("weight")), BLOCK_BYTES
    )
    return links.unionByName(compared(docs, met.join(members.select("node", "first_id"), "node"), words, similarity))


def compared(docs: DataFrame, dealt: DataFrame, words: int, similarity: float) -> DataFrame:
    """True links of the asking nodes of each place in each task; ``dealt`` names a document (first_id) of each node."""

    def run(table: pa.Table) -> pa.Table:
        places: dict[int, dict[int, np.ndarray]] = {}
        asking: set[tuple[int, int]] = set()
        rows = (table[name].to_pylist() for name in ("node", "place", "asks"))
        for node, place, asks, text in zip(*rows, table["text"], strict=True):
            sets = places.setdefault(place, {})
            if asks:
                asking.add((place, node))
            if node not in sets:
                found = shingle_set(text.as_py(), words)
                if len(found) and set_hash(found) == node:  # else a repeated doc_id with another text
                    sets[node] = found
        return link_table([
            link for place, sets in places.items()
            for link in joining_links(list(sets), list(sets.values()), similarity, [(place, node) in asking for node in sets])
        ])

    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(dealt, "first_id")
    return texts.select("node", "text", "place", "asks", *TASK).groupBy(*TASK).applyInArrow(run, "a long, b long")


def joining_links(nodes: list[int], sets: list[np.ndarray], similarity: float, asking: list[bool]) -> list[tuple[int, int]]:
    """True links that join the same nodes as all true links of the ``asking`` nodes would.

    These take turns, each compared with all others. After the first turns one large group is
    chosen: its nodes, and those that join it, need no turn if every node outside has one.
    """
    if len(nodes) < 2:
        return []
    sizes = np.array([len(found) for found in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, links, marked, chosen = np.arange(len(nodes)), [], np.zeros(len(values), np.int32), None
    for turn in np.flatnonzero(asking):
        if turn == 16 and all(asking):
            chosen = np.flatnonzero(group == np.bincount(group).argmax())[0]
        if chosen is not None and group[turn] == group[chosen]:
            continue
        own = ids[starts[turn] : starts[turn + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[ids], starts[:-1])
        marked[own] = 0
        near = 100 * shared >= round(100 * similarity) * (sizes + sizes[turn] - shared)
        for other in np.flatnonzero(near):
            if group[other] != group[turn]:
                group[group == group[other]] = group[turn]
                links.append((nodes[turn], nodes[other]))
    return links
