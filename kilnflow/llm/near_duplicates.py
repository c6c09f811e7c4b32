"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.llm.words import in_slices, lower_words, mixed, shingles, utf8, word_hashes
from kilnflow.operators.components import connected_components
from kilnflow.session import new_work_dir

BANDS, BAND_ROWS = 24, 4
SIGNATURE = BANDS * BAND_ROWS
#: Signature values compared before each look at the posterior.
BATCH = 16
#: Rows of one side of a block when the rest of a bucket is compared.
BLOCK = 48


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity_percent: int = 80,
    miss: float = 1e-6,
) -> DataFrame:
    """Give every row the id of the smallest document it is linked to, directly or through others.

    Two documents are linked when ``100 * |A & B| >= similarity_percent * |A | B|``
    for their sets of distinct ``shingle_words``-word shingles.

    1. Every text gets its set size, a digest of its set and a MinHash
       signature.  Documents with equal sets become one class, found with a
       partial ``min``, so thousands of copies cost one row.
    2. Classes that agree on all rows of a signature band share a bucket.
       Each bucket compares its members with one pivot: the member that
       shares buckets with most others, so the unedited original of a family
       of edited copies.  That is one pair per member, not one per pair.
    3. A comparison reads the signatures in batches and stops once the
       posterior probability that the pair reaches the similarity falls
       below ``miss``.  Survivors are verified on their full shingle sets.
    4. Members that the pivot did not link are compared in blocks with the
       whole rest of their bucket, by the same rule.  Only links leave a
       block, so no pair is dropped and none is emitted for nothing.

    A pair at exactly 80 % similarity misses every band with a probability of
    3e-6, so recall is limited by ``miss`` and that figure alone.

    Returns (id, n_shingles, component_id): one row per input row; repeated
    rows stay repeated.  A NULL, empty or blank text has no shingles and is
    linked with nothing.  Rows without id are returned with a NULL component.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), utf8(text_col).alias("text"))
    signed = stored(
        texts.mapInPandas(
            partial(_signed, shingle_words=shingle_words),
            "id bigint, n_shingles bigint, digest binary, signature binary",
        ),
        "signed",
    )
    copies = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("class"))
    classes = stored(copies, "classes")

    # Repeated keys: an id can carry several texts, so a class is an id with a digest.
    singles = signed.join(classes.select("digest", F.col("class").alias("id")), ["digest", "id"]).select(
        "id", "digest", "signature"
    )
    keys = [
        F.xxhash64(F.lit(b), F.expr(f"substring(signature, {1 + b * 4 * BAND_ROWS}, {4 * BAND_ROWS})"))
        for b in range(BANDS)
    ]
    banded = singles.select("digest", F.posexplode(F.array(*keys)).alias("band", "bucket")).distinct()
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(banded.join(shared, "bucket"), "buckets")

    # The documents that share a bucket, each with its full set.
    central = buckets.groupBy("digest").agg(F.sum("size").alias("central"))
    wanted = classes.join(central, "digest").select("digest", "central", F.col("class").alias("id"))
    sets = stored(
        texts.join(wanted, "id")
        .mapInPandas(
            partial(_with_sets, shingle_words=shingle_words),
            "digest binary, central bigint, signature binary, shingles binary",
        )
        .dropDuplicates(["digest"]),
        "sets",
    )

    rank = F.struct("central", "digest")
    members = buckets.join(sets.select("digest", "central"), "digest")
    pivots = stored(members.groupBy("bucket").agg(F.max(rank)["digest"].alias("pivot")), "pivots")
    pairs = buckets.join(pivots, "bucket").where("digest <> pivot").select("digest", "pivot").distinct()
    side = ["digest", "signature", "shingles"]
    first = stored(
        pairs.join(sets.select(*side), "digest")
        .join(sets.select(*[F.col(c).alias("p_" + c) for c in side]), F.col("pivot") == F.col("p_digest"))
        .mapInPandas(
            partial(_linked_pairs, percent=similarity_percent, miss=miss), "digest binary, pivot binary"
        ),
        "pivot-links",
    )

    # Who is not linked to a bucket's pivot meets the rest of the bucket.
    state = stored(
        buckets.where("size > 2")
        .join(pivots, "bucket")
        .join(first.withColumn("linked", F.lit(True)), ["digest", "pivot"], "left")
        .withColumn("outside", F.col("linked").isNull() & (F.col("digest") != F.col("pivot")))
        .drop("linked"),
        "state",
    )
    # Of buckets with the same members, the one of the first band does the work.
    members_hash = F.bit_xor(F.xxhash64("digest"))
    left_over = (
        state.groupBy("bucket", "band", "size")
        .agg(F.count_if("outside").alias("outsiders"), members_hash.alias("members"))
        .where("outsiders > 0")
        .groupBy("members", "size")
        .agg(F.min(F.struct("band", "bucket", "outsiders")).alias("kept"))
        .select("kept.bucket", "kept.outsiders")
    )
    left_over = stored(left_over, "left-over")
    blocks = state.join(left_over, "bucket").join(sets.select(*side), "digest")
    n_out, n_all = F.ceil(F.col("outsiders") / BLOCK), F.ceil(F.col("size") / BLOCK)
    spot = F.xxhash64("digest")
    part = ["bucket", "band", "digest", "outside", "signature", "shingles"]
    asking = blocks.where("outside").select(
        *part,
        F.lit(True).alias("asks"),
        F.pmod(spot, n_out).alias("i"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_all - 1)).alias("j"),
    )
    asked = blocks.select(
        *part,
        F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_out - 1)).alias("i"),
        F.pmod(spot, n_all).alias("j"),
    )

    block = ["bucket", "i", "j"]
    second = (
        asking.unionByName(asked)
        .repartition(*block)
        .sortWithinPartitions(*block)
        .mapInPandas(
            partial(_linked_blocks, percent=similarity_percent, miss=miss), "digest binary, pivot binary"
        )
    )
    links = stored(first.unionByName(second.distinct()), "links")
    linked = _components(links).join(classes, "digest")
    least = linked.groupBy("component").agg(F.min("class").alias("component_id"))
    named = classes.join(linked.join(least, "component").select("digest", "component_id"), "digest", "left")
    named = stored(named.select("digest", F.coalesce("component_id", "class").alias("component_id")), "named")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return signed.join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The input rows without those that near-duplicate a document with a smaller id.

    Of repeated rows with one id all stay, as do rows without id.  ``how`` is
    passed to :func:`near_duplicate_classes`.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, **how)
    extra = classes.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)


def _components(links: DataFrame) -> DataFrame:
    """(digest, component) of every linked class."""
    ends = links.select("digest", "pivot").unionByName(links.select(F.col("pivot").alias("digest"), "pivot"))
    return connected_components(ends, "digest", "pivot").select("digest", "component")


@cache
def _multipliers() -> np.ndarray:
    return mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def minhash_signature(members: np.ndarray) -> bytes:
    """The smallest of each of ``SIGNATURE`` hashes over a set of 64-bit values."""
    least = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    factors = _multipliers()[:, None]
    for begin in range(0, len(members), 4096):
        part = members[None, begin : begin + 4096] * factors
        np.minimum(least, (part.min(axis=1) >> np.uint64(32)).astype(np.uint32), out=least)
    return least.tobytes()


def _sets(frame: pd.DataFrame, shingle_words: int) -> Iterator[np.ndarray]:
    """The shingle set of every text of a slice; the words of all texts are hashed together."""
    words = [lower_words(t) for t in frame["text"]]
    hashes = word_hashes([w for own in words for w in own])
    begin = 0
    for own in words:
        yield shingles(hashes[begin : begin + len(own)], shingle_words)
        begin += len(own)


def _signed(frames: Iterable[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for frame in in_slices(frames, "text", 4_000_000):
        rows = [
            (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), minhash_signature(s) if len(s) else b"")
            for s in _sets(frame, shingle_words)
        ]
        out = pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])
        out.insert(0, "id", frame["id"].array)
        yield out


def _with_sets(frames: Iterable[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for frame in in_slices(frames, "text", 2_000_000):
        rows = []
        for s, digest, central in zip(_sets(frame, shingle_words), frame["digest"], frame["central"], strict=True):
            if hashlib.blake2b(s.tobytes(), digest_size=16).digest() == digest:
                rows.append((digest, central, minhash_signature(s), s.tobytes()))
        yield pd.DataFrame(rows, columns=["digest", "central", "signature", "shingles"])


@cache
def fewest_matches(percent: int, miss: float) -> tuple[tuple[int, int], ...]:
    """After each batch of n signature values: the matches a pair needs to stay in the race.

    With every similarity equally likely beforehand, m matches in n make the
    posterior a Beta(m + 1, n - m + 1), whose part above the threshold t is
    the chance of at most m successes in n + 1 draws with probability t.
    """
    t = percent / 100
    looks = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        looks.append((n, m))
    return tuple(looks)


def _survives(a: np.ndarray, b: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Whether each pair of signatures (last axis) passes every look at the posterior."""
    alive = np.ones(np.broadcast_shapes(a.shape, b.shape)[:-1], bool)
    matches = np.zeros(alive.shape, np.int64)
    for n, fewest in fewest_matches(percent, miss):
        matches += (a[..., n - BATCH : n] == b[..., n - BATCH : n]).sum(axis=-1)
        alive &= matches >= fewest
        if not alive.any():
            break
    return alive


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(len(column), SIGNATURE)


def _linked_pairs(frames: Iterable[pd.DataFrame], percent: int, miss: float) -> Iterator[pd.DataFrame]:
    for frame in frames:
        alive = _survives(_signatures(frame["signature"]), _signatures(frame["p_signature"]), percent, miss)
        frame = frame[alive]
        linked = []
        for x, y in zip(frame["shingles"], frame["p_shingles"], strict=True):
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= percent * (len(a) + len(b) - both))
        yield frame.loc[np.array(linked, bool), ["digest", "pivot"]]


def _linked_blocks(frames: Iterable[pd.DataFrame], percent: int, miss: float) -> Iterator[pd.DataFrame]:
    """Links between the asking and the other rows of each block; the rows of a block follow each other."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame[["bucket", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        rest = frame.iloc[starts[-1] :]
        yield _compared(frame, starts, percent, miss)
    if rest is not None:
        yield _compared(rest, np.array([0, len(rest)]), percent, miss)


def _compared(frame: pd.DataFrame, starts: np.ndarray, percent: int, miss: float) -> pd.DataFrame:
    """The links inside each block that begins at one of ``starts``, but for the last."""
    signatures = _signatures(frame["signature"])
    digests, shingle_bytes = frame["digest"].to_numpy(), frame["shingles"].to_numpy()
    asks, outside, bands = (frame[c].to_numpy() for c in ("asks", "outside", "band"))
    found: list[tuple[bytes, bytes]] = []
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        others = begin + np.flatnonzero(~asks[begin:end])
        for k in begin + np.flatnonzero(asks[begin:end]):
            # Two outsiders ask about each other; one of them is enough.
            theirs = others[~outside[others] | (digests[others] > digests[k])]
            # A pair that shares several buckets is verified in the first of them alone.
            agree = (signatures[theirs] == signatures[k]).reshape(-1, BANDS, BAND_ROWS).all(axis=2)
            theirs = theirs[agree.argmax(axis=1) == bands[k]]
            theirs = theirs[_survives(signatures[theirs], signatures[k], percent, miss)]
            if len(theirs):
                own = np.frombuffer(shingle_bytes[k], np.uint64)
                sets = [np.frombuffer(shingle_bytes[o], np.uint64) for o in theirs]
                sizes = np.array([len(s) for s in sets])
                everything = np.concatenate(sets)
                held = own[np.minimum(np.searchsorted(own, everything), len(own) - 1)] == everything
                both = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
                linked = 100 * both >= percent * (len(own) + sizes - both)
                found += [(digests[k], digests[o]) for o in theirs[linked]]
    return pd.DataFrame(found, columns=["digest", "pivot"])
