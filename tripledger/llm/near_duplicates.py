"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Every document gets MinHash samples of its five-word shingles. Groups of samples (bands) that two
documents share make them candidates. The samples are also folded into a bitmap of parities, the
odd sketch: the number of bits in which two sketches differ tells a high similarity precisely, so
most chance candidates are dropped without reading a text again. What remains is confirmed on the
full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.components import connected_components
from tripledger.llm.shingles import mixed, shingle_set
from tripledger.llm.storage import small_batches, written

MIN_PERCENT = 75
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
PARITY_WORDS = 16
# Turns in which band keys join their members by one hub before all that are still apart are compared.
HUB_TURNS = 2
# Partners of one hub that a task confirms before the hub is given to another task as well.
PARTNERS_PER_TASK = 500

_SEEDS = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_MASKS = (_SEEDS >> np.uint64(32)).astype(np.uint32).reshape(-1, 1)
_FACTORS = _SEEDS.astype(np.uint32).reshape(-1, 1) | np.uint32(1)
_PLACES = np.arange(SAMPLES, dtype=np.uint64)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """One sample per seed: the smallest of the set's values under that seed's hash."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(values), 1024):
        hashed = (values[start:start + 1024] ^ _MASKS) * _FACTORS
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Fold samples into a bitmap: each flips the bit that its place and value name."""
    bits = mixed(samples.astype(np.uint64) * np.uint64(SAMPLES) + _PLACES) % np.uint64(SKETCH_BITS)
    flips = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """The same fold over the whole set: two sets differ in at least as many shingles as bits."""
    flips = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of samples; the band's number is part of the key."""
    rows = samples.astype(np.uint64).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in rows.T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def max_differing_bits(percent: int = MIN_PERCENT, deviations: float = 5.0) -> int:
    """The sketch distance that pairs of at least ``percent`` similarity stay below.

    Of k samples, k(1-J) differ on average, and each of them flips two bits. The bound allows for
    so many standard deviations more, so it drops practically no true pair: sketches only rule
    out, full sets decide.
    """
    share = 1 - percent / 100
    differing = SAMPLES * share + deviations * math.sqrt(SAMPLES * share * (1 - share))
    return math.ceil(SKETCH_BITS * (1 - math.exp(-4 * differing / SKETCH_BITS)) / 2)


_SIGNATURES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()),
                         ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
                         ("parity", pa.list_(pa.int64()))])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            shingles = shingle_set(text.as_py())
            if not len(shingles):
                rows.append((doc_id, 0, None, None, None, None))
                continue
            samples = minhashes(shingles)
            digest = mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
            rows.append((doc_id, len(shingles), int(digest.view(np.int64)), band_keys(samples),
                         odd_sketch(samples), set_parity(shingles)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*rows), _SIGNATURES)]
            if rows else [pa.array([], field.type) for field in _SIGNATURES], schema=_SIGNATURES)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands, sketch, parity) of each document.

    Equal shingle sets have equal keys. Texts without words have no key and are never linked.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>, parity array<long>")


def _differing_bits(left: str, right: str, words: int) -> Column:
    total = F.lit(0)
    for word in range(words):
        total = total + F.bit_count(F.col(left)[word].bitwiseXOR(F.col(right)[word]))
    return total


def _plausible(left: str, right: str) -> Column:
    """Sizes and sketches of two sets allow the similarity asked for.

    Sets of that similarity differ in a seventh of their joint sizes at most. The parity of whole
    sets proves more than that for most pairs of short texts; the odd sketch works at any length.
    """
    one, two = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    apart = _differing_bits(f"{left}.parity", f"{right}.parity", PARITY_WORDS)
    return ((100 * F.least(one, two) >= MIN_PERCENT * F.greatest(one, two))
            & ((100 + MIN_PERCENT) * apart <= (100 - MIN_PERCENT) * (one + two))
            & (_differing_bits(f"{left}.sketch", f"{right}.sketch", SKETCH_WORDS) <= max_differing_bits()))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each partner's set with that of its hub, whose row comes just before."""
    hub = hub_set = None
    for batch in batches:
        pairs = []
        for a, b, text in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text"]):
            shingles = shingle_set(text.as_py())
            if b is None:
                hub, hub_set = a, shingles
            elif a == hub:
                common = len(np.intersect1d(hub_set, shingles, assume_unique=True))
                if 100 * common >= MIN_PERCENT * (len(hub_set) + len(shingles) - common):
                    pairs.append((a, b))
        yield pa.RecordBatch.from_pydict({"a": pa.array([p[0] for p in pairs], pa.int64()),
                                          "b": pa.array([p[1] for p in pairs], pa.int64())})


def confirm_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Texts are streamed: all partners of a hub follow its own row, and only the hub's set is held.
    A hub with many partners goes to several tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    share = F.floor(F.pmod(F.xxhash64("b"), F.lit(1 << 30)) * F.col("shares") / (1 << 30)).cast("int")
    shares = written(pairs.groupBy("a").agg(
        F.ceil(F.count(F.lit(1)) / PARTNERS_PER_TASK).cast("int").alias("shares")), "hub-shares")
    partners = (pairs.join(shares, "a").select("a", share.alias("share"), "b")
                .join(texts.withColumnRenamed("doc_id", "b"), "b").select("a", "share", "b", "text"))
    hubs = (shares.join(texts.withColumnRenamed("doc_id", "a"), "a")
            .select("a", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
                    F.lit(None).cast("long").alias("b"), "text"))
    return (hubs.unionByName(partners).repartition("a", "share")
            .sortWithinPartitions("a", "share", F.col("b").asc_nulls_first())
            .select("a", "b", "text").mapInArrow(_confirmed, "a long, b long"))


def _hub_links(sets: DataFrame, members: DataFrame, turn: int) -> DataFrame:
    """Candidates (a, b) that join each band key's hub to its members of other components.

    In the first turn the hub is the member that meets most others over all its bands: the
    original of a group of edited copies does, and is often their only common neighbour. Later
    turns take hubs at random, which soon joins what the first one left apart.
    """
    order = F.xxhash64("doc_id", F.lit(turn)) if turn else F.col("meets")
    hubs = written(members.groupBy("band").agg(
        F.max(F.struct(order.alias("order"), "doc_id", "component")).alias("hub"))
        .select("band", F.col("hub.doc_id").alias("a"), F.col("hub.component").alias("hub_component")), "band-hubs")
    pairs = (members.join(hubs, "band").filter("component != hub_component")
             .select("a", F.col("doc_id").alias("b")).distinct())
    one, two = (sets.select(F.col("doc_id").alias(end), F.struct("n_shingles", "sketch", "parity").alias(f"{end}_set"))
                for end in ("a", "b"))
    return written(pairs.join(one, "a").join(two, "b").filter(_plausible("a_set", "b_set"))
                   .select("a", "b"), "hub-links")


def _other_links(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Candidates (a, b) of all members that share a band key but no component.

    Sizes and sketches are compared inside the join, so only plausible pairs leave it.
    """
    rows = written(members.join(sets, "doc_id").select(
        "band", "component", F.struct("doc_id", "n_shingles", "sketch", "parity").alias("member")), "mixed-members")
    one, two = (rows.select("band", F.col("component").alias(f"{end}_component"), F.col("member").alias(f"{end}_set"))
                for end in ("a", "b"))
    pairs = one.join(two, (one.band == two.band) & (F.col("a_component") < F.col("b_component"))
                     & _plausible("a_set", "b_set"))
    return written(pairs.select(F.col("a_set.doc_id").alias("a"), F.col("b_set.doc_id").alias("b")).distinct(),
                   "other-links")


def _apart(met: DataFrame, known: DataFrame) -> DataFrame:
    """``met`` with each document's component, for band keys whose members have several."""
    members = met.join(known, met.doc_id == known.node, "left").withColumn(
        "component", F.coalesce("component", "doc_id")).drop("node")
    several = written(members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                      .filter("low != high").select("band"), "mixed-bands")
    return written(members.join(several, "band"), "band-members")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each document.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of at
    least 0.75. ``component_id`` is the smallest id that links reach, and the document with that
    id is the one kept. Equal sets count as one document until the end, so thousands of copies
    cost no more than one. Links are first sought from one hub of each band key; only
    members still apart after that are compared with each other, so a large group of near copies
    never yields all its pairs.

    Missing and empty texts are linked with nothing and kept. Rows that repeat an id share its
    component. A row without an id has no component and is kept. Other columns play no part.
    """
    small_batches(docs.sparkSession)
    signed = written(signatures(docs), "signatures")
    classes = written(signed.filter("set_key is not null and doc_id is not null").groupBy("set_key")
                      .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")), "classes")
    sets = written(signed.join(classes, ["set_key", "doc_id"], "left_semi").dropDuplicates(["doc_id"]), "sets")
    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = written(banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "bands")
    met = written(banded.join(shared, "band"), "band-members")
    sets = sets.select("doc_id", "n_shingles", "sketch", "parity")

    central = met.groupBy("doc_id").agg(F.sum("members").alias("meets"))
    members = written(met.join(central, "doc_id").select("band", "doc_id", "meets", F.col("doc_id").alias("component")),
                      "band-members")
    met, links = members.drop("component"), None
    for turn in range(HUB_TURNS + 1):
        pairs = _hub_links(sets, members, turn) if turn < HUB_TURNS else _other_links(sets, members)
        found = written(confirm_pairs(pairs, docs), "links")
        links = found if links is None else links.unionByName(found)
        known = written(connected_components(links), "components")
        if turn < HUB_TURNS:
            members = _apart(met, known)

    moved = written(classes.join(known, classes.doc_id == known.node, "left")
                    .withColumn("component_id", F.coalesce("component", "doc_id"))
                    .filter("component_id != last").select("set_key", "component_id"), "moved")
    joined = signed.select("doc_id", "n_shingles", "set_key").join(moved, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
