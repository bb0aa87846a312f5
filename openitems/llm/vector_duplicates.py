"""Near-duplicate embeddings by NN-descent.

A neighbour graph is refined by comparing the neighbours of each node with one another: what is near to
one vector is likely near to each other too. Whoever finds all neighbours on a list to be duplicates gets a
longer list, a sample of vectors laid against all tells how many links were found, and the lists are made
longer until that is enough. Only links at the threshold or above are kept.

Large groups of copies would fill such a graph with links among themselves. Vectors are therefore first
gathered into *balls*, so narrow that any two members are duplicates, and balls are the nodes of the graph.
The angle between two centres settles most pairs of balls at once; the members of the others are compared.
So links are counted, but never listed, for each pair of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from openitems.llm import tables
from openitems.operators.graph import connected_components

#: Balls of similar direction that are compared with one another at a time.
CELL = 2_000
#: Neighbours on a list at first, and members of a neighbourhood that are compared at a time.
NEIGHBOURS, NEIGHBOURHOOD = 12, 64
#: Orders by direction that the first lists are drawn from.
ORDERS = 3
#: Refining stops when less than this share of all list entries is new.
SETTLED = 0.01
#: Vectors whose links are counted among all to measure recall, and the recall that is enough.
AUDITED, ENOUGH = 1_000, 0.98
#: Angle that covers the rounding of centres, which are kept in single precision.
MARGIN = 2e-3

_BALL = "ball long, centre array<float>, radius float, size long"
_LIST = "ball long, other long, gap float, across float"


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _by_direction(balls: DataFrame, seed: int, work: Callable, schema: str) -> DataFrame:
    """Order balls by the signs of random projections and hand ``work`` cells of consecutive ones.

    The order has no ties, so however many vectors point the same way, they spread over many cells.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, code = batch.column(1), np.zeros(batch.num_rows, np.int64)
            lengths = centres.value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                planes = np.random.default_rng([seed, length]).normal(size=(length, 40))
                signs = _matrix(centres.take(pa.array(own)), np.float32) @ planes > 0
                code[own] = signs @ (1 << np.arange(40)[::-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array(code)],
                                             [*batch.schema.names, "length", "code"])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch.column(4).to_numpy())) + 1
            cuts = np.union1d(cuts, np.arange(0, batch.num_rows, CELL)).astype(int)
            for start, stop in zip(cuts, np.append(cuts[1:], batch.num_rows)):
                part = batch.slice(start, stop - start)
                yield work(part.column(0).to_numpy(), _matrix(part.column(1), np.float32),
                           part.column(2).to_numpy(), part.column(3).to_numpy())

    order = ["length", "code", "ball"]
    return tables.stored(balls.mapInArrow(signed, _BALL + ", length int, code long").repartitionByRange(
        *order).sortWithinPartitions(*order).mapInArrow(cells, schema))


def _gathered(balls: DataFrame, reach: float, seed: int) -> DataFrame:
    """Put balls of a cell together where the result is narrow enough: a row for each, and its new ball."""
    near, half = np.cos(reach), reach / 2 - MARGIN

    def gather(ball, centre, radius, size) -> pa.RecordBatch:
        into, centre, radius, size = ball.copy(), centre.copy(), radius.copy(), size.copy()
        cosine = centre @ centre.T
        free = (cosine >= near).sum(axis=1) > 1
        for i in np.argsort(-size, kind="stable"):
            if not free[i]:
                continue
            free[i] = False
            around = np.append(i, np.flatnonzero(free & (cosine[i] >= near)))
            middle = size[around] @ centre[around].astype(float)
            middle /= np.linalg.norm(middle)
            width = _angles(centre[around] @ middle) + radius[around]
            fits = width <= half
            around = around[fits]
            if len(around) > 1:
                free[around] = False
                root = around[np.argmin(ball[around])]
                into[around] = ball[root]
                centre[root], radius[root], size[root] = middle, width[fits].max(), size[around].sum()
        flat = pa.ListArray.from_arrays(pa.array(np.arange(len(ball) + 1, dtype=np.int32) * centre.shape[1]),
                                        pa.array(centre.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(ball), flat, pa.array(radius), pa.array(size), pa.array(into)],
                                          ["ball", "centre", "radius", "size", "into"])

    return _by_direction(balls, seed, gather, _BALL + ", into long")


def _balls(vectors: DataFrame, reach: float) -> tuple[DataFrame, list[DataFrame]]:
    """Balls that hold all vectors, and for each step of gathering which ball went into which."""
    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            x = lists.flatten().to_numpy()
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            top = np.maximum.reduceat(np.abs(x), starts[:-1])  # so that no square is too large or small
            x = x / np.repeat(top, np.diff(starts))
            x /= np.repeat(np.sqrt(np.add.reduceat(x * x, starts[:-1])), np.diff(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(x.astype(np.float32))),
                 pa.array(np.zeros(len(lists), np.float32)), pa.array(np.ones(len(lists), np.int64))],
                ["ball", "centre", "radius", "size"])

    balls, steps = vectors.select("row", "vector").mapInArrow(unit, _BALL), []
    count, before = vectors.count(), None
    # Go on while copies still meet others of their kind.
    while len(steps) < 2 or count < 0.99 * before:
        placed = _gathered(balls, reach, seed=len(steps))
        steps.append(placed.filter("ball != into").select("ball", "into"))
        balls = placed.filter("ball = into").drop("into")
        before, count = count, balls.count()
    return balls, steps


def _handed_down(known: DataFrame, steps: list[DataFrame]) -> DataFrame:
    """What is ``known`` of each final ball, for every vector in it (``ball`` is then the vector's row).

    Each step hands it to the few thousand balls that went into one, so no join has a crowded key.
    """
    for step in reversed(steps):
        known = known.unionByName(step.join(known.withColumnRenamed("ball", "into"), "into").drop("into"))
    return known


def _first_lists(balls: DataFrame, reach: float, k: int) -> DataFrame:
    """The nearest balls of each one's cell, for several orders by direction."""
    def nearest(ball, centre, radius, size) -> pa.RecordBatch:
        across = radius[:, None] + radius
        gap = _angles(centre @ centre.T) - across
        np.fill_diagonal(gap, np.inf)
        # What is in reach is a link, no matter how many there are.
        wanted = (gap <= reach + MARGIN) | (gap <= np.partition(gap, min(k, len(ball)) - 1, axis=1)[:, [min(k, len(ball)) - 1]])
        i, j = np.nonzero(wanted & np.isfinite(gap))
        return pa.record_batch({"ball": ball[i], "other": ball[j], "gap": gap[i, j].astype(np.float32),
                                "across": across[i, j].astype(np.float32)})

    found = [_by_direction(balls, 100 + seed, nearest, _LIST) for seed in range(ORDERS)]
    lists = found[0]
    for more in found[1:]:
        lists = lists.unionByName(more)
    return _shortened(lists.withColumn("fresh", F.lit(True)), reach, k)


def _shortened(entries: DataFrame, reach: float, k: int) -> DataFrame:
    """Keep the nearest ``k`` of each list, or twice as many as are duplicates, if these fill it."""
    entries = entries.groupBy("ball", "other").agg(
        F.min("gap").alias("gap"), F.min("across").alias("across"), F.min("fresh").alias("fresh"))
    own = Window.partitionBy("ball")
    links = F.sum((F.col("gap") <= reach + MARGIN).cast("long")).over(own)
    ranked = entries.withColumn("__links", links).withColumn(
        "__rank", F.row_number().over(own.orderBy("gap", "other")))
    return tables.stored(ranked.filter(F.col("__rank") <= F.greatest(F.lit(k), 2 * F.col("__links"))).drop(
        "__links", "__rank"))


def _refined(lists: DataFrame, balls: DataFrame, reach: float, k: int) -> DataFrame:
    """One round: whoever is near to the same ball, by its list or their own, is compared."""
    meets = lists.select(F.col("ball").alias("at"), F.col("other").alias("ball"), "fresh")
    meets = meets.unionByName(lists.select(F.col("other").alias("at"), "ball", "fresh")).groupBy("at", "ball").agg(
        F.max("fresh").alias("fresh"))
    meets = meets.join(meets.filter("fresh").select("at").distinct(), "at", "left_semi")
    farthest = lists.groupBy("ball").agg(
        F.when(F.count("*") < k, float("inf")).otherwise(F.max("gap")).cast("float").alias("farthest"))
    members = meets.join(balls.join(farthest, "ball", "left").drop("size"), "ball").select(
        "at", "ball", "centre", "radius", F.coalesce("farthest", F.lit(float("inf")).cast("float")).alias("farthest"),
        "fresh")

    def compare(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ball, centre = part.column(1).to_numpy(), _matrix(part.column(2), np.float32)
        radius, farthest = part.column(3).to_numpy(), part.column(4).to_numpy()
        fresh = part.column(5).to_numpy(zero_copy_only=False)
        across = radius[:, None] + radius
        gap = _angles(centre @ centre.T) - across
        i, j = np.nonzero((gap < np.maximum(farthest, reach + MARGIN)[:, None]) & (fresh[:, None] | fresh)
                          & ~np.eye(len(ball), dtype=bool))
        return ball[i], ball[j], gap[i, j], across[i, j]

    def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            at = batch.column(0).to_numpy()
            cuts = np.append(0, np.flatnonzero(np.diff(at)) + 1)
            out = []
            for start, stop in zip(cuts, np.append(cuts[1:], len(at))):
                for first in range(start, stop, NEIGHBOURHOOD):
                    out.append(compare(batch.slice(first, min(NEIGHBOURHOOD, stop - first))))
            ball, other, gap, across = map(np.concatenate, zip(*out))
            yield pa.record_batch({"ball": ball, "other": other, "gap": gap.astype(np.float32),
                                   "across": across.astype(np.float32)})

    found = members.repartition("at").sortWithinPartitions("at", F.xxhash64("ball", F.lit(k))).mapInArrow(
        neighbourhoods, _LIST)
    return _shortened(lists.withColumn("fresh", F.lit(False)).unionByName(
        found.withColumn("fresh", F.lit(True))), reach, k)


def _whole_groups(batches: Iterator[pa.RecordBatch], most: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that rows with one first value stay together unless they are very many."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        changes = np.flatnonzero(np.diff(batch.column(0).to_numpy())) + 1
        cut = int(changes[-1]) if len(changes) else batch.num_rows if batch.num_rows > most else 0
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Scaled first, so that no square is too large or small.
    a, b = (x / np.abs(x).max(axis=1, initial=0)[:, None] for x in (a, b))
    return (a @ b.T) / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1))


def _compared(pairs: DataFrame, balls: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Links between the members of balls ``a`` and ``b`` that the centres leave open.

    ``members``: ``ball``, ``row``, ``vector``. Returns ``a``, ``b``, ``row`` and ``links``, how many of the
    other ball's members are the row's duplicates, if any. Members meet in blocks of bounded size.
    """
    blocks = F.ceil(F.col("size") / CELL).cast("int")
    pairs = pairs.join(balls.select(F.col("ball").alias("a"), blocks.alias("m")), "a").join(
        balls.select(F.col("ball").alias("b"), blocks.alias("n")), "b")
    one = lambda parts: F.pmod(F.xxhash64("row"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = pairs.join(members.withColumnRenamed("ball", "a"), "a").withColumn("i", one("m")).select(
        "a", "b", "i", every("n").alias("j"), F.lit(0).alias("side"), "row", "vector")
    right = pairs.join(members.withColumnRenamed("ball", "b"), "b").withColumn("j", one("n")).select(
        "a", "b", every("m").alias("i"), "j", F.lit(1).alias("side"), "row", "vector")

    def count(block: pa.Table) -> pa.Table:
        block = block.sort_by("side").combine_chunks()
        split = int((block.column("side").to_numpy() == 0).sum())
        row, x = block.column("row").to_numpy(), _matrix(block.column("vector").combine_chunks(), float)
        same = _cosines(x[:split], x[split:]) >= least
        links = np.append(same.sum(axis=1), same.sum(axis=0))
        some = pa.array(links > 0)
        return block.select(["a", "b", "row"]).append_column("links", pa.array(links.astype(np.int64))).filter(some)

    return tables.stored(left.unionByName(right).groupBy("a", "b", "i", "j").applyInArrow(
        count, "a long, b long, row long, links long"))


def _audit(vectors: DataFrame, found: DataFrame, least: float) -> float:
    """Share of their links that a sample of vectors has in ``found`` (``row``, ``n_links``)."""
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(AUDITED).select("row", "vector").collect()
    by_length: dict[int, list] = {}
    for r in sample:
        by_length.setdefault(len(r.vector), []).append(r)
    asked = {n: (np.array([r.row for r in rows]), np.array([r.vector for r in rows])) for n, rows in by_length.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for length, (rows, x) in asked.items():
                own = batch.column(0).take(pa.array(np.flatnonzero(lengths == length)))
                if len(own):
                    links = (_cosines(x, _matrix(own, float)) >= least).sum(axis=1)
                    yield pa.record_batch({"row": rows, "links": links.astype(np.int64)})

    # Each vector is its own duplicate here.
    true = vectors.select("vector").mapInArrow(count, "row long, links long").groupBy("row").agg(
        (F.sum("links") - 1).alias("links")).filter("links > 0")
    total = true.join(found, "row").agg(F.sum("links"), F.sum(F.least("links", "n_links"))).first()
    return total[1] / total[0] if total[0] else 1.0


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, vec_id: str = "vec_id",
                           vector: str = "embedding", neighbours: int = NEIGHBOURS) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and name what is connected.

    Returns for each row ``vec_id``, ``n_links`` (how many other rows it is linked with), ``component_id``
    (the smallest id that links lead to, its own included) and ``kept`` (whether it has that id). Vectors
    that are null, empty, zero or hold a null or non-finite entry have no links, nor have vectors of
    different length with one another. Rows with the same id count as different vectors; a row without
    id takes the name of its component, if that has one, and is never kept.
    """
    value = F.col("vector")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        value, lambda x: x != 0)
    everyone = tables.stored(vectors.select(
        F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.monotonically_increasing_id().alias("row")).withColumn(
        "vector", F.when(usable, value)))
    some = everyone.filter("vector is not null")
    reach = float(np.arccos(least))
    balls, steps = _balls(some, reach)
    final = _handed_down(balls.select("ball", F.col("ball").alias("final")), steps)
    members = tables.stored(some.join(final.withColumnRenamed("ball", "row"), "row").select(
        "row", F.col("final").alias("ball"), "vec_id"))
    lists = _first_lists(balls, reach, neighbours)
    while True:
        while lists.filter("fresh").count() > SETTLED * lists.count():
            lists = _refined(lists, balls, reach, neighbours)
        linked, counts = _links(lists, balls, members, some, reach, least, steps)
        if _audit(some, counts, least) >= ENOUGH:
            break
        neighbours *= 2
        lists = lists.withColumn("fresh", F.lit(True))
    component = connected_components(linked, "a", "b").withColumnRenamed("node", "ball")
    names = members.groupBy("ball").agg(F.min("vec_id").alias("first")).join(component, "ball", "left").withColumn(
        "component", F.coalesce("component", "ball"))
    of_all = names.groupBy("component").agg(F.min("first").alias("component_id"))
    named = _handed_down(names.join(of_all, "component").select("ball", "component_id"), steps)
    return everyone.drop("vector").join(counts, "row", "left").join(
        named.withColumnRenamed("ball", "row"), "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))


def _links(lists: DataFrame, balls: DataFrame, members: DataFrame, vectors: DataFrame, reach: float,
           least: float, steps: list[DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Linked pairs of balls (``a``, ``b``), and for each vector's ``row`` its number of links."""
    pairs = tables.stored(lists.filter(F.col("gap") <= reach + MARGIN).groupBy(
        F.least("ball", "other").alias("a"), F.greatest("ball", "other").alias("b")).agg(
        (F.min("gap") + 2 * F.min("across") <= reach - MARGIN).alias("sure")))
    sure, open_pairs = pairs.filter("sure").select("a", "b"), pairs.filter("not sure").select("a", "b")
    touched = open_pairs.select(F.col("a").alias("ball")).unionByName(
        open_pairs.select(F.col("b").alias("ball"))).distinct()
    compared = _compared(open_pairs, balls, members.join(touched, "ball", "left_semi").join(
        vectors.select("row", "vector"), "row").select("ball", "row", "vector"), least)
    both = sure.unionByName(sure.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.join(balls.select(F.col("ball").alias("b"), "size"), "b").groupBy(F.col("a").alias("ball")).agg(
        F.sum("size").alias("around"))
    within = balls.join(around, "ball", "left").select(
        "ball", (F.col("size") - 1 + F.coalesce("around", F.lit(0))).alias("links"))
    counts = _handed_down(within, steps).withColumnRenamed("ball", "row").unionByName(
        compared.select("row", "links")).groupBy("row").agg(F.sum("links").alias("n_links"))
    return sure.unionByName(compared.select("a", "b").distinct()), tables.stored(counts)


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Which embeddings are near-duplicates of others, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{location}/embeddings.parquet"))
