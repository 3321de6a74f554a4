"""A Merkle manifest of a dataset: one digest for everything, and a proof for every row.

Rows are the leaves of a tree per group. Every FANOUT neighbours become a node, whose
digest is that of theirs joined, until one node is left; the groups' last nodes are the
leaves of a tree over the groups. A row's proof lists the digests beside it and beside its
ancestors, so a reader can check one row against the root without the other rows.

Digests move by time-forward processing. Nodes are labelled in an order that puts parents
after their children; each node sends its digest to its parent through a priority queue
ordered by label. Then the same nodes are taken in reverse, and every one sends its own
proof on to its children. Within a block of FANOUT ** LEVELS neighbours the queue lies in
memory. Between blocks Spark's sort is the queue, so no task ever holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.operators.ordered import range_labelled
from cardwatch.session import materialize

FANOUT = 8
LEVELS = 5
# Rows with their proofs that a task hands over at once.
ROWS = 1024

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<at:int,siblings:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: every value with its length in bytes before it, `-` for null."""
    texts = [v.cast("string") for v in values]
    marked = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(m, F.lit("-")) for m in marked]), 256)


class Block:
    """Neighbouring nodes and the `levels` of tree above them.

    A node's label is (leaves of the block that end with it, its level), so every node
    comes after its children and before the leaves to its right.
    """

    def __init__(self, digests: list[str], levels: int):
        self.levels, self.size, self.queue = levels, len(digests), []
        self.nodes: list[tuple[int, int, list[str]]] = []  # level, number, children's digests
        self.top = digests[0]
        for number, digest in enumerate(digests):
            self._settle((number, levels))
            self._send(0, number, digest)
        self._settle((FANOUT**levels, levels))

    def _send(self, level: int, number: int, digest: str) -> None:
        if level == self.levels:
            self.top = digest
            return
        parent = number // FANOUT
        heappush(self.queue, ((parent + 1) * FANOUT ** (level + 1), level + 1, parent, number, digest))

    def _settle(self, label: tuple[int, int]) -> None:
        """Give every node up to a label its digest."""
        while self.queue and self.queue[0][:2] <= label:
            last, level, parent = self.queue[0][:3]
            children = []
            while self.queue and self.queue[0][:3] == (last, level, parent):
                children.append(heappop(self.queue)[4])
            self.nodes.append((level, parent, children))
            self._send(level, parent, sha256("".join(children).encode()).hexdigest())

    def proofs(self, top: list[dict]) -> list[list[dict]]:
        """The leaves' proofs, given that of the block's top node."""
        waiting = {(self.levels, 0): top}
        for level, number, children in reversed(self.nodes):
            rest = waiting.pop((level, number))
            for at in range(len(children)):
                step = {"at": at, "siblings": "".join(children[:at] + children[at + 1 :])}
                waiting[level - 1, number * FANOUT + at] = [step, *rest]
        return [waiting[0, number] for number in range(self.size)]


def _levels(size: int, most: int) -> int:
    """Levels that a block adds to a tree of `size` nodes."""
    return next(level for level in range(most + 1) if FANOUT**level >= size or level == most)


def _blocks(batches: Iterator[pa.RecordBatch], is_first: Callable) -> Iterator[pa.Table]:
    """Cut sorted rows before every row that is the first of its block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        at = 0
        for cut in [i for i, n in enumerate(batch["number"].to_pylist()) if is_first(n)]:
            held.append(batch.slice(at, cut - at))
            if any(part.num_rows for part in held):
                yield pa.Table.from_batches(held)
            held, at = [], cut
        held.append(batch.slice(at))
    if any(part.num_rows for part in held):
        yield pa.Table.from_batches(held)


def _fold(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of every block: tree, number, size and digest."""
    width = FANOUT**levels

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, lambda number: number % width == 0):
            first = block.slice(0, 1).to_pylist()[0]
            top = Block(block["digest"].to_pylist(), _levels(first["size"], levels)).top
            row = first | {"number": first["number"] // width, "size": -(-first["size"] // width), "digest": top}
            yield pa.RecordBatch.from_pylist([row], schema=block.schema)

    nodes = nodes.select("tree", "number", "size", "digest")
    return _in_blocks(nodes, _block(levels)).mapInArrow(run, nodes.schema)


def _block(levels: int) -> Column:
    return F.floor(F.col("number") / FANOUT**levels)


def _in_blocks(nodes: DataFrame, block: Column) -> DataFrame:
    """Whole blocks in order, each in one partition."""
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.repartition(partitions, "tree", block).sortWithinPartitions("tree", block, "number")


def _unfold(nodes: DataFrame, tops: DataFrame, levels: int) -> DataFrame:
    """`nodes` with subroot and proof, from those of their blocks' top nodes.

    `tops` has tree, number, subroot and proof.
    """
    out = nodes.withColumns({"subroot": F.lit("").cast("string"), "proof": F.lit(None).cast(PROOF)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The message from above has no number and comes first.
        for block in _blocks(batches, lambda number: number is None):
            message, rows = block.slice(0, 1).to_pylist()[0], block.slice(1)
            nodes = Block(rows["digest"].to_pylist(), _levels(rows["size"][0].as_py(), levels))
            proofs = nodes.proofs(message["proof"])
            rows = rows.drop_columns(["block", "subroot", "proof"])
            for at in range(0, len(proofs), ROWS):
                some = proofs[at : at + ROWS]
                part = rows.slice(at, ROWS)
                part = part.append_column("subroot", pa.array([message["subroot"]] * len(some), pa.string()))
                part = part.append_column("proof", pa.array(some, block.schema.field("proof").type))
                yield from part.combine_chunks().to_batches()

    messages = tops.select("tree", F.col("number").alias("block"), "subroot", "proof")
    both = out.withColumn("block", _block(levels)).unionByName(messages, allowMissingColumns=True)
    return _in_blocks(both, F.col("block")).mapInArrow(run, out.schema)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add number, from 0 in each tree, and size, the tree's number of rows.

    Rows are numbered within ranges, so a tree with most of the rows spreads over many tasks.
    """
    ranged = range_labelled(rows, "tree", *order)
    runs = ranged.groupBy("_pid", "tree").agg(F.count("*").alias("n"))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_pid").alias("run"), F.col("tree").alias("run_tree"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(of_tree).alias("size"),
    )
    place = F.row_number().over(Window.partitionBy("_pid", "tree").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(
        runs, (F.col("_pid") == F.col("run")) & F.col("tree").eqNullSafe(F.col("run_tree"))
    ).withColumn("number", F.col("before") + F.col("place")).drop("_pid", "run", "run_tree", "before", "place")


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """`nodes` and the top nodes above them, block by block, until every tree has one."""
    stages = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        stages.append(materialize(_fold(stages[-1], levels), "manifest_nodes"))
        largest = -(-largest // FANOUT**levels)
    return stages


def prove_rows(
    leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf", levels: int = LEVELS
) -> DataFrame:
    """Every row of `leaves` with subroot (of its group), root and proof.

    `leaf` holds the rows' digests. In each group rows ascend by `order`, nulls first, and
    rows that tie by digest, so repeated rows have a place each. Groups ascend bytewise,
    null first, as a group of its own. `proof` goes from the leaf to the root: on every
    level the place among up to FANOUT neighbours, and the others' digests joined. All
    other columns pass through. A task holds FANOUT ** levels neighbours at a time.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in leaves.columns])
    rows = leaves.select(
        F.col(group).cast("string").alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
        row.alias("row"),
    )
    numbered = materialize(_numbered(rows, "order", "digest").drop("order"), "manifest_leaves")
    stages = _grown(numbered, levels)
    subroots = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops = _grown(materialize(_numbered(subroots, "group"), "manifest_groups"), levels)
    last = tops[-1].first()
    message = F.lit("").alias("subroot"), F.array().cast(PROOF).alias("proof")
    proved = _unfolded(tops, tops[-1].select("tree", "number", *message), levels)
    roots = materialize(
        proved.select(
            F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("number"), F.col("digest").alias("subroot"), "proof"
        ),
        "manifest_proofs",
    )
    root = F.lit(last["digest"] if last else None).cast("string")
    return _unfolded(stages, roots, levels).select("row.*", "subroot", root.alias("root"), "proof")


def _unfolded(stages: list[DataFrame], proved: DataFrame, levels: int) -> DataFrame:
    """The lowest of `stages` with proofs, from those of the highest."""
    for stage in stages[-2:0:-1]:
        proved = _unfold(stage, proved, levels)
    return _unfold(stages[0], proved, levels)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    digits = 64
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(
        F.substring(step["siblings"], F.lit(1), step["at"] * digits), digest,
        F.substring(step["siblings"], step["at"] * digits + 1, F.length(step["siblings"])),
    ), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["siblings"]), ""), 256)
