"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is a weighted set: its shingles of five words with their counts. Each shingle sends out
arrivals of a Poisson process whose rate is its weight, each to a random slot of the signature; a slot
keeps the earliest. A shingle stops as soon as its next arrival is later than every slot's, so long
documents cost little more than one arrival for each shingle. Two signatures agree in a slot with the
probability Jaccard similarity of the documents. Texts with repeated shingles have a second signature, in
which every shingle weighs the same: there, slots agree with the plain Jaccard similarity, which stays high
where copies repeat a passage a different number of times.

Equal texts are merged first. Documents that agree in a whole band of slots may be alike. In each band's
group everyone is first compared with a leader, the member that meets most others (of edited copies,
usually the original), which settles most groups at one comparison for each member. Where classes remain
apart, the members outside the largest class are compared with all others, so no link between different
texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import hashing, tables

#: Words are separated by white space.
WORD_BYTES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
SHINGLE = 5
#: At a similarity of 0.8, all bands differ in 9 of 10,000 pairs; at 0.3, one agrees in 66.
BANDS, ROWS = 30, 7
#: Shingles on either side of one task's comparisons within a group.
CELL_BYTES = 8 << 20
#: Bytes of text that are signed at a time, so that the arrays stay in a core's cache.
SIGNED_BYTES = 256 << 10
_GOLDEN = np.uint64(0x9E37_79B9_7F4A_7C15)


def weighted_shingles(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Distinct shingles of a batch of texts: text, hash and count, ordered so; and a key of each text.

    A text of fewer than five words, but not none, is one shingle. The key (two hashes) is that of its
    words; texts without words have zeros.
    """
    data, offsets = tables.text_buffer(column)
    starts, ends, firsts = hashing.words(data, offsets, WORD_BYTES)
    words = hashing.word_hashes(data, starts, ends)
    sums = hashing.prefix_sums(words)
    windows = hashing.window_starts(firsts, SHINGLE)
    hashes = hashing.stretch_hashes(sums, windows, windows + SHINGLE)
    text = np.searchsorted(firsts, windows, "right") - 1
    count = np.diff(firsts)
    whole = hashing.stretch_hashes(sums, firsts[:-1], firsts[1:])
    other = hashing.stretch_hashes(hashing.prefix_sums(hashing.mixed(words ^ _GOLDEN)),
                                   firsts[:-1], firsts[1:])
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    hashes, text = np.append(hashes, whole[short]), np.append(text, short)
    # One sort by text and leading bits of the hash, which at least 32 bits of shortened hashes need.
    bits = len(count).bit_length()
    order = np.argsort((text.astype(np.uint64) << np.uint64(64 - bits)) | (hashes >> np.uint64(bits)))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    at = np.flatnonzero(new)
    weight = np.diff(np.append(at, len(text)))
    return text[at], hashes[at], weight, np.where(count > 0, [whole, other], np.uint64(0))


def prob_min_hash(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int,
                  slots: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of ``texts`` weighted sets: in each slot the hash of the shingle that came first."""
    earliest = np.full(texts * slots, np.inf)
    signature = np.zeros(texts * slots, np.uint64)
    time, latest, drawn = np.zeros(len(text)), np.full(texts, np.inf), 0
    while len(text):
        # Few texts need many arrivals, so ever more are drawn at once; any too many change nothing.
        turns = max(1, drawn // 3)
        draws = hashing.mixed(hashes[:, None] + np.arange(
            drawn + 1, drawn + turns + 1, dtype=np.uint64) * _GOLDEN)
        drawn += turns
        chance = ((draws >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)
        times = time[:, None] + np.cumsum(-np.log(chance), axis=1) / weight[:, None]
        time = times[:, -1]
        arrival = np.flatnonzero(times < latest[text][:, None])
        shingle = arrival // turns
        slot = text[shingle] * slots + (hashing.mixed(draws.ravel()[arrival]) % np.uint64(slots)).astype(np.int64)
        times = times.ravel()[arrival]
        sooner = np.flatnonzero(times < earliest[slot])
        sooner = sooner[np.argsort(-times[sooner], kind="stable")]  # of several the earliest is set last
        earliest[slot[sooner]] = times[sooner]
        signature[slot[sooner]] = hashes[shingle[sooner]]
        latest = earliest.reshape(texts, slots).max(axis=1)
        on = time < latest[text]
        text, hashes, weight, time = text[on], hashes[on], weight[on], time[on]
    return signature.reshape(texts, slots)


def band_keys(text: np.ndarray, hashes: np.ndarray, weight: np.ndarray,
              texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of each band of ``texts`` weighted sets, ordered by text, no key twice for one text.

    Both signatures share their keys. They are the same for a text that repeats no shingle, so that text
    meets others by either.
    """
    def keys(signature: np.ndarray) -> np.ndarray:
        n = len(signature)
        at = np.arange(0, n * BANDS * ROWS, ROWS)
        return hashing.mixed(hashing.stretch_hashes(hashing.prefix_sums(signature.ravel()), at, at + ROWS)
                             + np.tile(np.arange(BANDS, dtype=np.uint64), n) * _GOLDEN).reshape(n, BANDS)

    weighted = keys(prob_min_hash(text, hashes, weight, texts))
    some = np.flatnonzero(np.bincount(text, minlength=texts))
    repeats = np.bincount(text, weight > 1, texts) > 0
    again, own = np.flatnonzero(repeats), repeats[text]
    plain = keys(prob_min_hash(np.searchsorted(again, text[own]), hashes[own],
                               np.ones(np.count_nonzero(own), np.int64), len(again)))
    new = plain != weighted[again]
    owner = np.append(np.repeat(some, BANDS), np.repeat(again, new.sum(axis=1)))
    order = np.argsort(owner, kind="stable")
    return owner[order], np.append(weighted[some].ravel(), plain[new])[order]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The larger of the Jaccard and the probability Jaccard similarity of two sorted multisets."""
    a, x = np.unique(a, return_counts=True)
    b, y = np.unique(b, return_counts=True)
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    plain = len(common) / (len(a) + len(b) - len(common))
    x_all = np.append(x[i], np.delete(x, i)).astype(float)
    y_all = np.append(y[j], np.zeros(len(a) - len(common))).astype(float)
    ratios, inverse = np.unique(x[i] / y[j], return_inverse=True)
    rest = float(y.sum() - y[j].sum())
    total = 0.0
    for k, ratio in enumerate(ratios):
        # Of all shingles, the larger share once the two sets are scaled to agree in this one.
        own = x[i][inverse == k]
        total += (own / (np.maximum(x_all, ratio * y_all).sum() + ratio * rest)).sum()
    return max(plain, float(total))


def _signed(docs: DataFrame, text: str, keep_text: bool) -> DataFrame:
    """``docs`` with a row id, a key of the words, band keys and the shingles' short hashes."""
    kept = [c for c in docs.columns if keep_text or c != text]
    schema = T.StructType([*docs.select(*[F.col(f"`{c}`") for c in kept]).schema.fields, T.StructField("__row", T.LongType()),
                           T.StructField("__key", T.BinaryType()),
                           T.StructField("__bands", T.ArrayType(T.LongType())),
                           T.StructField("__shingles", T.BinaryType())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in tables.slices(batch, text, SIGNED_BYTES):
                n = rows.num_rows
                owner, hashes, weight, keys = weighted_shingles(
                    rows.column(rows.schema.get_field_index(text)))
                banded, bands = band_keys(owner, hashes, weight, n)
                some = np.bincount(owner, minlength=n) > 0
                short = np.repeat((hashes >> np.uint64(32)).astype(np.uint32), weight)
                cuts = np.searchsorted(np.repeat(owner, weight), np.arange(n + 1))
                rows = rows.select(kept)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.arange(row, row + n)),
                     pa.array([k.tobytes() if s else None for k, s in zip(keys.T.copy(), some)],
                              pa.binary()),
                     pa.ListArray.from_arrays(
                         pa.array(np.searchsorted(banded, np.arange(n + 1)).astype(np.int32)),
                         pa.array(bands.view(np.int64))),
                     pa.array([short[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    schema=pa.schema([*rows.schema, ("__row", pa.int64()), ("__key", pa.binary()),
                                      ("__bands", pa.list_(pa.int64())), ("__shingles", pa.binary())]))
                row += n

    return tables.stored(docs.mapInArrow(sign, schema))


def _links(pairs: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """Those of the distinct ``pairs`` (src, dst) whose texts are at least so similar."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [similarity(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32))
                    >= least for a, b in zip(batch.column(2), batch.column(3))]
            yield batch.select(["src", "dst"]).filter(pa.array(same, pa.bool_()))

    both = (pairs.join(shingles.toDF("src", "a"), "src").join(shingles.toDF("dst", "b"), "dst")
            .select("src", "dst", "a", "b"))
    return tables.stored(both.mapInArrow(verify, "src long, dst long"))


def _components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the ``links`` (src, dst); the smallest node names a component.

    Each round, a node takes the smallest label around it, then that label's own label.
    """
    links = tables.stored(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = tables.stored(links.groupBy(F.col("src").alias("node")).agg(
        F.least("node", F.min("dst")).alias("label")))
    before, now = None, _fingerprint(labels)
    while now != before:
        near = links.join(labels.toDF("dst", "label"), "dst").select(F.col("src").alias("node"), "label")
        near = near.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        # A label is a node of its component and has a label itself.
        labels = tables.stored(near.join(labels.toDF("label", "next"), "label").select(
            "node", F.least("label", "next").alias("label")))
        before, now = now, _fingerprint(labels)
    return labels.toDF("node", "component")


def _fingerprint(labels: DataFrame) -> tuple:
    """One number that changes with any label."""
    return tuple(labels.agg(F.sum(F.xxhash64("node", "label").cast("decimal(20,0)"))).first())


def _links_between_classes(members: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """Links between members (band, node, class) of one band's group that are in different classes.

    Of two such members, one at least is outside the group's largest class. Those outsiders are laid
    against all members in cells of bounded size, so a group of any size spreads over many tasks.
    """
    sizes = members.join(shingles.select("node", F.length("__shingles").alias("size")), "node").groupBy(
        "band", "class").agg(F.sum("size").alias("size"))
    cut = lambda size: F.ceil(size / CELL_BYTES).cast("long")
    groups = sizes.groupBy("band").agg(
        F.sum("size").alias("size"), F.max(F.struct("size", "class")).alias("main")).select(
        "band", F.col("main.class").alias("main"), cut(F.col("size")).alias("columns"),
        cut(F.col("size") - F.col("main.size")).alias("rows"))
    placed = members.join(groups, "band")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("node", F.lit(n)), F.col(n))
    everyone = placed.select("band", "node", "class", F.lit(False).alias("outside"),
                             every("rows").alias("row"), one("columns").alias("column"))
    outsiders = placed.filter(F.col("class") != F.col("main")).select(
        "band", "node", "class", F.lit(True).alias("outside"), one("rows").alias("row"),
        every("columns").alias("column"))
    return everyone.unionByName(outsiders).join(shingles, "node").groupBy("band", "row", "column").applyInArrow(
        lambda cell: _links_in_cell(cell, least), "src long, dst long")


def _links_in_cell(cell: pa.Table, least: float) -> pa.Table:
    """Compare each outsider of a cell with all its members at once."""
    cell = cell.sort_by("outside")
    nodes, classes, outside = (cell.column(c).to_numpy() for c in ("node", "class", "outside"))
    texts = [np.frombuffer(x.as_buffer(), np.uint32) for x in cell.column("__shingles")]
    n = int(np.count_nonzero(~outside))
    owner, value = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    at = np.flatnonzero(np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))
    weight, owner = np.diff(np.append(at, len(value))), owner[at]
    kinds, shingle = np.unique(value[at], return_inverse=True)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    size = np.diff(cuts)
    share = weight / np.repeat(np.add.reduceat(weight, cuts[:-1]), size) if n else weight
    repeats = np.bincount(owner, weight > 1, len(texts)) > 0
    of_members, starts, source, target = shingle[:cuts[n]], cuts[:n], [], []
    theirs = np.zeros(len(kinds))
    for i in range(n, len(texts) if n else n):
        own = slice(cuts[i], cuts[i + 1])
        theirs[shingle[own]] = 1
        common = np.add.reduceat(theirs[of_members], starts)
        alike = common / (size[:n] + size[i] - common) >= least
        other = classes[:n] != classes[i]
        # Counts matter where shingles repeat; the shares in common limit the probability Jaccard similarity.
        unsure = other & ~alike & (repeats[:n] | repeats[i])
        if unsure.any():
            theirs[shingle[own]] = share[own]
            limit = np.add.reduceat(np.minimum(theirs[of_members], share[:cuts[n]]), starts)
            for j in np.flatnonzero(unsure & (limit > least - 1e-9)):
                alike[j] = similarity(texts[i], texts[j]) >= least
        theirs[shingle[own]] = 0
        linked = nodes[:n][alike & other]
        source.append(np.full(len(linked), nodes[i]))
        target.append(linked)
    joined = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
    return pa.table({"src": joined(source), "dst": joined(target)})


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                           least: float = 0.8, keep_text: bool = True) -> DataFrame:
    """Give near-duplicate documents a common class.

    Documents belong to one class if a chain of texts leads from one to the other, neighbours of which
    are equal or have a similarity of at least ``least`` over shingles of five words: Jaccard, or
    probability Jaccard, which weighs shingles by their counts. Returns the rows of ``docs`` with
    ``class_id`` (the smallest document id of the class), ``class_size`` and ``is_first`` (true for one
    row of each class, that with the smallest id). Columns of these names are replaced. A null or
    wordless text is a class of its own. Rows without id have a null class id unless others of their class have one.
    Without ``keep_text`` the texts are left out of the result and of what is written on the way.
    """
    signed = _signed(tables.without(docs, "class_id", "class_size", "is_first"), text, keep_text)
    texts = signed.filter(F.col("__key").isNotNull()).groupBy("__key").agg(
        F.min("__row").alias("node"), F.count("*").alias("copies"))
    texts = tables.stored(texts)
    banded = signed.select(F.explode("__bands").alias("band"), F.col("__row").alias("node")).join(
        texts.select("node"), "node", "left_semi")
    crowd = banded.groupBy("band").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    # Each member of each group with more than one.
    members = tables.stored(banded.join(crowd, "band"))
    meets = tables.stored(members.groupBy("node").agg(F.sum("crowd").alias("meets")))
    # Texts that meet no other need no comparison, so their shingles stay where they are.
    shingles = tables.stored(signed.select(F.col("__row").alias("node"), "__shingles").join(
        meets.select("node"), "node", "left_semi"))
    leaders = members.join(meets, "node").groupBy("band").agg(
        F.max_by("node", F.struct("meets", -F.col("node"))).alias("leader"))
    pairs = members.join(leaders, "band").filter(F.col("node") != F.col("leader")).select(
        F.least("node", "leader").alias("src"), F.greatest("node", "leader").alias("dst")).distinct()
    links = _links(pairs, shingles, least)
    classes = tables.stored(_components(links))
    # In a group of two the leader has met everybody.
    classed = members.select("band", "node").join(classes, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("class"))
    unsettled = classed.groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("crowd")).filter(
        "low < high and crowd > 2").select("band")
    found = tables.stored(_links_between_classes(
        tables.stored(classed.join(unsettled, "band", "left_semi")), shingles, least))
    if found.limit(1).count():
        classes = tables.stored(_components(links.unionByName(found)))
    class_of = texts.join(classes, "node", "left")
    # A text's class is named by a row for now; every copy of the text has it.
    own = signed.drop("__bands", "__shingles").join(
        class_of.select("__key", F.coalesce("component", "node").alias("__class")), "__key", "left"
    ).withColumn("__class", F.coalesce("__class", "__row"))
    keys = signed.select("__key", "__row", F.col(f"`{doc_id}`").alias("id")).join(
        class_of.select("__key", F.coalesce("component", "node").alias("__class")), "__key", "left")
    named = keys.groupBy(F.coalesce("__class", "__row").alias("__class")).agg(
        F.min("id").alias("class_id"), F.count("*").alias("class_size"),
        F.min_by("__row", F.struct(F.col("id").isNull(), "id", "__row")).alias("__first"))
    return own.join(named, "__class").withColumn("is_first", F.col("__row") == F.col("__first")).drop(
        "__class", "__first", "__row", "__key")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(docs, keep_text=False).select("doc_id", "class_id", "class_size", "is_first")
