"""Near-duplicate documents by MinHash, odd sketches and a check of the full shingle sets.

1. Each document gets SAMPLES MinHash values of its shingles. The first ones form bands; documents
   that agree in a band are candidates. All values are folded into an odd sketch, a bitmap that
   holds for each bit the parity of the values that fall on it. The bits in which two sketches
   differ tell how many values differ, most precisely where similarity is high.
2. Documents with equal shingle sets are one class with one representative.
3. Within a band's bucket, each representative is compared with the bucket's hub, the one with
   the most candidates overall. Sketches rule pairs out, full sets confirm the others, and
   connected components follow.
4. What could still link two components are pairs of the same bucket in different components.
   The members outside a bucket's largest component are compared with all others, so nothing is
   lost, while a group of thousands of copies, mostly joined by its hub, isn't expanded into all
   its pairs.
5. Where more than STRAY members lie outside, as with a form that many filled in differently, their
   rarest shingles find the pairs instead. Of two sets that are similar enough, the few rarest of
   the smaller one and the somewhat more of the larger one must have a shingle in common; texts
   that share only the form's common ones never meet.

The least similarity of linked documents is given in percent. The number of bands follows from it,
so that they miss a pair at the threshold with a probability of 3 in 10 million at most, and so
does the sketches' limit, which lies over 5 standard deviations beyond what is expected there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import connected_components
from storelens.llm.text import with_row_keys
from storelens.llm.word_codes import WordCodes
from storelens.session import Scratch

WORDS = 5  # in a shingle
SAMPLES, ROWS = 1024, 6  # values of a document, and of a band
MISSED = 3e-7  # probability that no band holds a pair at the threshold
SKETCH_BITS = 2048
CACHED_WORDS = 500_000  # whose digests a worker keeps
DEVIATIONS = 5.25  # from the expected number of different bits to the limit
STRAY = 500  # members outside a bucket's largest component that are compared with all of it
TALLIES = 1 << 20  # counters of how frequent shingles are; several share one

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1 << 31, size=SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = _random.integers(1 << 63, size=SAMPLES, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)

_digests = WordCodes(lambda words: [xxhash.xxh3_64_digest(w) for w in words], CACHED_WORDS)


def bands_for(percent: int) -> int:
    """Bands that are needed to find pairs with a similarity of `percent`."""
    agree = (percent / 100) ** ROWS
    bands = math.ceil(math.log(MISSED) / math.log1p(-agree)) if 0 < agree < 1 else 1
    if not 0 < percent <= 100 or bands * ROWS > SAMPLES:
        raise ValueError(f"{SAMPLES} values are too few to find pairs with a similarity of {percent} %")
    return bands


def most_different_bits(percent: int) -> int:
    """Bits in which the sketches of two documents with a similarity of `percent` may differ.

    Each value that differs flips a bit for either document. How many do is binomial, and the
    bits on which an odd number of flips falls vary besides."""
    apart = 1 - percent / 100
    flips = 2 * SAMPLES * apart
    even = math.exp(-2 * flips / SKETCH_BITS)
    expected = SKETCH_BITS / 2 * (1 - even)
    variance = 4 * SAMPLES * apart * (1 - apart) * even**2 + SKETCH_BITS / 4 * (1 - even**2) - flips * even**2
    return round(expected + DEVIATIONS * math.sqrt(max(variance, 0)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of WORDS words, A-Z in lower case.

    A text with fewer words has one shingle, one without words none."""
    words = np.frombuffer(_digests((text or "").encode().lower().split()), ">u8").astype(np.uint64)
    if not len(words):
        return words
    n = max(len(words) - WORDS + 1, 1)
    found = np.full(n, min(len(words), WORDS), np.uint64)
    for k in range(min(WORDS, len(words))):
        found = _mixed(found + words[k : k + n])
    return np.unique(found)


def _samples(hashes: np.ndarray) -> np.ndarray:
    """The smallest of the hashes under each of SAMPLES orders."""
    low, least = (hashes >> np.uint64(32)).astype(np.uint32), None
    for start in range(0, len(low), 256):
        some = (low[start : start + 256, None] * _FACTORS).min(axis=0)
        least = some if least is None else np.minimum(least, some)
    return least


def _signatures(batches: Iterator[pa.RecordBatch], n_bands: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, samples = [], [], []
        for text in batch.column(1):
            hashes = shingles(text.as_py())
            sizes.append(len(hashes))
            keys.append(xxhash.xxh3_128_digest(hashes) if len(hashes) else None)
            samples.append(_samples(hashes) if len(hashes) else np.zeros(SAMPLES, np.uint32))
        if not sizes:
            continue
        values = np.array(samples, np.uint64)
        bands = np.arange(n_bands, dtype=np.uint64)[None, :]
        for k in range(ROWS):
            bands = _mixed(bands + values[:, k : n_bands * ROWS : ROWS])
        bits = (_mixed(values ^ _SALTS) >> np.uint64(20)) % np.uint64(SKETCH_BITS)
        rows = np.arange(len(values), dtype=np.uint64)[:, None] * np.uint64(SKETCH_BITS)
        odd = np.bincount((bits + rows).ravel().astype(np.int64), minlength=len(values) * SKETCH_BITS) & 1
        sketches = np.packbits(odd.astype(np.uint8)).view(np.int64)
        lists = lambda flat, n: pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * n, pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             lists(bands.view(np.int64).ravel(), n_bands), lists(sketches, SKETCH_BITS // 64)],
            names=["id", "n_shingles", "set_key", "bands", "sketch"],
        )


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b, text_a, text_b) whose full shingle sets are similar enough."""
    last, other = None, None  # pairs come in the order of b
    for batch in batches:
        linked = []
        for a, b, text_a, text_b in zip(*batch.columns, strict=True):
            if last != b.as_py():
                last, other = b.as_py(), shingles(text_b.as_py())
            own = shingles(text_a.as_py())
            common = len(np.intersect1d(own, other, assume_unique=True))
            linked.append(100 * common >= percent * (len(own) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of the texts fall on each counter."""
    counts = np.zeros(TALLIES, np.int64)
    for batch in batches:
        for text in batch.column(0):
            np.add.at(counts, shingles(text.as_py()) % np.uint64(TALLIES), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["tally", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text (id, text), as many as a similar smaller text has to meet.

    `core` marks the fewer ones that have to meet a similar larger text."""
    for batch in batches:
        for key, text in zip(*batch.columns, strict=True):
            hashes = shingles(text.as_py())
            size = len(hashes)
            found = hashes[np.lexsort((hashes, counts[hashes % np.uint64(TALLIES)]))][: size + 1 + -percent * size // 100]
            core = np.arange(len(found)) < size + 1 + -2 * percent * size // (100 + percent)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), key.as_py(), np.int64)), pa.array(found.view(np.int64)), pa.array(core)],
                                             names=["id", "key", "core"])


def _open_keys(entries: DataFrame, placed: DataFrame) -> DataFrame:
    """Keys of entries (key, id, core) in several components: key, main (the largest one), stray (entries outside it)."""
    parts = entries.join(placed.select("id", "component"), "id").groupBy("key", "component").agg(
        F.count("*").alias("n"), F.bool_or("core").alias("core"))
    keys = parts.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("stray"), F.bool_or("core").alias("core"))
    return keys.where("core and stray > 0").select("key", "main", "stray")


def _across(entries: DataFrame, keys: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y) of entries with the same key in different components, by size and sketch similar enough.

    x is the smaller set, by a core entry. A key's largest component never meets itself."""
    rows = entries.join(keys.select("key", "main"), "key").join(placed, "id").withColumn("outside", F.col("component") != F.col("main"))
    meets = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    x, y = rows.where("core").withColumn("meets", F.explode(meets)).alias("x"), rows.alias("y")
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.meets") == F.col("y.outside"))
                  & (F.col("x.component") != F.col("y.component"))
                  & (F.struct("x.n_shingles", "x.id") < F.struct("y.n_shingles", "y.id"))
                  & (100 * F.col("x.n_shingles") >= percent * F.col("y.n_shingles"))
                  & _alike(F.col("x.sketch"), F.col("y.sketch"), percent))


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that the full texts confirm."""
    first, second = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(lambda batches: _confirmed(batches, percent), "a long, b long")


def _alike(x: Column, y: Column, percent: int) -> Column:
    """Whether two sketches allow a similarity of `percent`."""
    different = [F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(SKETCH_BITS // 64)]
    return sum(different[1:], different[0]) <= most_different_bits(percent)


def near_duplicates(docs: DataFrame, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: id, n_shingles, component_id, kept.

    Two documents are linked if their sets of shingles have at least `percent` % of their union in
    common. A component's smallest id is its component_id, and that document is kept. Documents
    without words have no shingles and no links; null ids have no links either. Ids are unique,
    except that rows may repeat an id with its text; these are kept or dropped together."""
    scratch, n_bands = Scratch(docs.sparkSession, "near-dedup"), bands_for(percent)
    text = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = "id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"
    signed = scratch.store(text.mapInArrow(lambda batches: _signatures(batches, n_bands), schema), "signatures")

    usable = signed.where("set_key is not null and id is not null")
    classes = scratch.store(usable.groupBy("set_key").agg(F.min("id").alias("id")), "classes")
    chosen = signed.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"])
    chosen = scratch.store(chosen.select("id", "n_shingles", "bands", "sketch"), "representatives")

    # Buckets with two members or more; a document's degree is how many it shares them with.
    entries = chosen.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.store(entries.join(shared, "bucket"), "members")
    degrees = scratch.store(members.groupBy("id").agg(F.sum("n").alias("degree")), "degrees")
    texts = scratch.store(text.join(degrees, "id", "left_semi").dropDuplicates(["id"]), "texts")
    sketches = chosen.join(degrees, "id", "left_semi")

    ranks = members.join(degrees, "id").groupBy("bucket").agg(F.max(F.struct("degree", (-F.col("id")).alias("of"))).alias("hub"))
    hubs = ranks.select("bucket", (-F.col("hub.of")).alias("b"))
    pairs = members.select("bucket", F.col("id").alias("a")).join(hubs, "bucket").where("a <> b").select("a", "b").distinct()
    sketch = lambda x: sketches.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"))
    likely = pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(_alike(F.col("sketch_a"), F.col("sketch_b"), percent))
    links = scratch.store(_links(likely.select("a", "b"), texts, percent), "hub-links")
    found = connected_components(links, scratch, "hub-components")

    # Pairs across components, each in the first bucket that it shares.
    placed = sketches.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "n_shingles", "sketch", F.coalesce("component", "id").alias("component"),
        F.transform("bands", lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int")).alias("bands"),
    )
    placed = scratch.store(placed, "placed")
    entries = members.select(F.col("bucket").alias("key"), "id", F.lit(True).alias("core"), "band")
    buckets = scratch.store(_open_keys(entries, placed), "open-buckets")
    first_shared = F.array_position(F.zip_with("x.bands", "y.bands", lambda p, q: p == q), True) == F.col("x.band") + 1
    few = buckets.where(F.col("stray") <= STRAY)
    across = _across(entries, few, placed, percent).where(first_shared).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))

    # Members of crowded buckets meet by their rarest shingles, whichever buckets they share.
    crowded = entries.join(buckets.where(F.col("stray") > STRAY), "key").select("id").distinct()
    crowded = scratch.store(texts.join(crowded, "id", "left_semi"), "crowded")
    if not crowded.isEmpty():
        tallies = crowded.select("text").mapInArrow(_tallies, "tally long, n long").groupBy("tally").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(TALLIES, np.int64)
        counts[tallies["tally"].to_numpy()] = tallies["n"].to_numpy()
        rarest = scratch.store(crowded.mapInArrow(lambda batches: _rarest(batches, counts, percent), "id long, key long, core boolean"), "rarest")
        met = _across(rarest, _open_keys(rarest, placed), placed, percent)
        across = across.union(met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))).distinct()
    more = scratch.store(_links(across, texts, percent), "cross-links")
    scratch.drop("texts", "members", "degrees", "placed", "representatives", "open-buckets", "crowded", "rarest")

    found = connected_components(links.union(more), scratch, "components")
    classes = classes.join(found.withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("set_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.select("id", "n_shingles", "set_key").join(classes, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each component of `near_duplicates`, with all columns.

    Rows are told apart by id and text together: other texts may share a dropped one's id. Rows
    that repeat both are kept or dropped together, and rows without an id are kept."""
    keyed, texts = with_row_keys(docs, Scratch(docs.sparkSession, "near-copies"), id_column, text_column)
    dropped = near_duplicates(texts, percent, "_key").where("not kept").select(F.col("_key").alias("_dropped"))
    return keyed.join(dropped, F.col("_key") == F.col("_dropped"), "left_anti").drop("_key")
