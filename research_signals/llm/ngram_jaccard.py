"""Exact similarity join of documents on the Jaccard measure of their word shingles.

Equal sets are joined by a digest. For the rest, the shingles of a set are ordered from
rare to common. A set of n shingles lacks at most d = n * (100 - percent) / 100 of its
shingles in any set that it links with, so that among its first d + k shingles at least
k are common to both sets. That gives two kinds of signature:

- light sets enumerate the 2-element subsets of their first d + 2 shingles. Few sets
  share such a subset, but their number grows with the square of d;
- heavy sets are listed under each of their first d + 1 shingles.

The boundary is the size at which a subset list costs more than the inverted lists it
saves. Sets just above it have both kinds, so that links across it are found.

Shingles before the first common one belong to one set only, so that their number on both
sides may not exceed the difference that a link allows. First every signature proposes
links to one centre, the set that has it earliest; the links found join most sets of a
group. Only sets that are still in different components are then compared with each
other, which loses no link that could join two components and doesn't compare all pairs
of a large group of near copies. They are compared inside the tasks that hold their lists,
by counts of shingles per hash bucket, whose smaller values bound the intersection. So sets
that are alike, but not enough to link, make no rows however many they are. What passes is
verified on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from research_signals.llm import exchange
from research_signals.llm.counting import count_slots, slots, used_slots
from research_signals.llm.words import mixed, sequence_keys, shingle_set, word_keys
from research_signals.operators.graph import connected_components
from research_signals.workspace import shared_dir

FREQUENCY_SLOTS = 1 << 21
WANTED_SLOTS = 1 << 22
PROFILE_BUCKETS = 128
LIST_ROWS = 2048
_LEVEL_BITS = np.uint64(6)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for slots near the usual count, then one level for each doubling."""
    usual = np.median(counts)
    above = np.maximum(counts - usual - 3 * np.sqrt(usual), 1)
    return np.ceil(np.log2(above, out=above), out=above).astype(np.uint8)


def order_by_frequency(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """New keys for the shingles, sorted from rare to common."""
    level = levels[slots(keys, len(levels))].astype(np.uint64)
    return np.sort((level << (np.uint64(64) - _LEVEL_BITS)) | (keys >> _LEVEL_BITS))


def light_limit(counts: np.ndarray, percent: int) -> int:
    """The largest size for which subsets are enumerated: (d + 2) / 2 subsets stand
    against one inverted list, whose length is the usual number of sets with a shingle."""
    busy = counts[counts > 0]
    typical = 2 if not len(busy) else max(2.0, float(np.percentile(busy, 90) / max(np.median(busy), 1)))
    return int((2 * typical - 1) * 100 / (100 - percent)) if percent < 100 else 0


def signatures(ordered: np.ndarray, percent: int, light: int) -> np.ndarray:
    """Keys such that two linked, different sets have at least one in common."""
    n = len(ordered)
    spare, out = n * (100 - percent) // 100, [np.empty(0, np.uint64)]
    if _is_light(n, percent, light):
        a, b = np.triu_indices(min(n, spare + 2), 1)
        out.append(mixed(ordered[a] * np.uint64(3) + mixed(ordered[b])))
    if n > light:
        out.append(mixed(ordered[:spare + 1]))
    return np.concatenate(out)


def positions(n: int, percent: int, light: int) -> np.ndarray:
    """For each of the signatures of a set of n shingles, how many shingles come before its
    last one, other than its own."""
    spare, out = n * (100 - percent) // 100, [np.empty(0, np.int64)]
    if _is_light(n, percent, light):
        out.append(np.triu_indices(min(n, spare + 2), 1)[1] - 1)
    if n > light:
        out.append(np.arange(spare + 1))
    return np.concatenate(out)


def _is_light(n: int, percent: int, light: int) -> bool:
    return n > 1 and n * percent <= 100 * light


def profile(keys: np.ndarray) -> bytes:
    """How many of the shingles fall into each hash bucket, 255 standing for more."""
    counts = np.bincount((keys & np.uint64(PROFILE_BUCKETS - 1)).astype(np.int64), minlength=PROFILE_BUCKETS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def group_similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `documents` (doc_id, text).

    Two documents link when 100 * intersection >= percent * union of their sets of
    lower-cased (A-Z) shingles; component_id is the smallest doc_id that links reach. A
    text with fewer words than a shingle is one shingle; a null text, or one without
    words, has none and links with nothing. doc_id must be unique and not null. `percent`
    is over 50: below that, a single shingle may link with larger sets, which no signature finds.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be over 50 and at most 100, not {percent}")
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select("doc_id", "text")
    chunks = exchange.chunk_count(spark)

    def all_shingles(batch: pd.DataFrame) -> np.ndarray:
        found = [sequence_keys(word_keys(x, lower=True), shingle_words) for x in batch["text"]]
        return slots(np.concatenate(found), FREQUENCY_SLOTS) if found else np.empty(0, np.int64)

    counts = count_slots(texts.select("text"), FREQUENCY_SLOTS, all_shingles)
    light = light_limit(counts, percent)
    levels = spark.sparkContext.broadcast(frequency_levels(counts))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [order_by_frequency(shingle_set(x, shingle_words), levels.value) for x in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(x) for x in sets],
                "digest": [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
                "signatures": [signatures(x, percent, light).tobytes() for x in sets],
                "profile": [profile(x) for x in sets]})

    summary = texts.mapInPandas(
        summarise, "doc_id long, n_shingles long, digest binary, signatures binary, profile binary").checkpoint()
    sets = summary.filter("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "signatures", "profile")).alias("first")).select("digest", "first.*").checkpoint()

    def signatures_of(rows: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(x, np.uint64) for x in rows["signatures"]]
        return exchange.packed(int(rows["chunk"].iloc[0]), exchange.at_most_twice(own), chunks)

    dealt = exchange.with_chunk(sets.select("doc_id", "n_shingles", "signatures"), chunks)
    shared = exchange.shared_keys(dealt.groupBy("chunk").applyInPandas(signatures_of, exchange.PACKED_KEYS))

    def listed(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        table = np.sort(exchange.unpacked(found["keys"]))
        own = [np.frombuffer(x, np.uint64) for x in rows["signatures"]]
        found = [exchange.member_of(x, table) for x in own]
        sizes = [int(x.sum()) for x in found]
        at = [positions(n, percent, light)[x] for n, x in zip(rows["n_shingles"], found, strict=True)]
        return pd.DataFrame({
            "signature": np.concatenate([x[y] for x, y in zip(own, found, strict=True)]).view(np.int64),
            "doc_id": np.repeat(rows["doc_id"].to_numpy(), sizes),
            "n": np.repeat(rows["n_shingles"].to_numpy(), sizes), "at": np.concatenate(at)})

    lists = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInPandas(
        lambda rows, found: listed(rows, found) if len(rows) and len(found) else pd.DataFrame(columns=_LISTED),
        "signature long, doc_id long, n long, at long").checkpoint()

    centres = lists.groupBy("signature").agg(
        F.min(F.struct("at", F.xxhash64("doc_id"), "doc_id", "n")).alias("b")).checkpoint()
    may_link = _may_link(F.col("n"), F.col("at"), F.col("b.n"), F.col("b.at"), percent)
    proposed = lists.join(centres, "signature").filter(may_link & (F.col("doc_id") != F.col("b.doc_id"))).select(
        F.col("doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    nodes = lists.select(F.col("doc_id").alias("node")).distinct().checkpoint()
    links = _verified(proposed, sets, texts, shingle_words, percent)
    groups = connected_components(nodes, links).checkpoint()

    labelled = lists.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    apart = labelled.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    open_lists = labelled.join(apart.filter("low < high").select("signature", "size").checkpoint(), "signature").join(
        sets.select("doc_id", "profile"), "doc_id")
    more = _verified(_close_pairs(open_lists, chunks, percent), sets, texts, shingle_words, percent)
    if not more.isEmpty():
        groups = connected_components(nodes, links.union(more))

    first = sets.select("digest", F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")).checkpoint()
    return summary.select("doc_id", "n_shingles", "digest").join(first, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


_LISTED = ["signature", "doc_id", "n", "at"]


def _may_link(n, at, m, to, percent: int):
    """Whether sets of n and m shingles may link if their first common signature has `at` and
    `to` shingles before it; of columns or of arrays."""
    alike = (n * 100 >= m * percent) & (m * 100 >= n * percent)
    return alike & ((at + to) * (100 + percent) <= (n + m) * (100 - percent))


def _similar(both: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (left + right - both)


def _profiles(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, PROFILE_BUCKETS)


def _may_be_similar(x: np.ndarray, y: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these profiles and sizes can have a large enough intersection."""
    least = np.minimum(x, y)
    return _similar(least.sum(1, dtype=np.int64), n, m, percent) | (least == 255).any(1)


def _close_pairs(lists: DataFrame, chunks: int, percent: int) -> DataFrame:
    """(a, b): sets of different components that share a signature and may be similar enough,
    from `lists` (signature, size, component, doc_id, n, at, profile).

    A task compares many short lists. A long one is cut into blocks, and each pair of its
    blocks is a task of its own.
    """
    blocks = F.ceil(F.col("size") / LIST_ROWS)
    dealt = lists.withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).withColumns({
            "task": F.when(blocks == 1, F.pmod("signature", F.lit(chunks))).otherwise(F.col("signature")),
            "low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("signature")
        signature, component, ids, n, at, own = (
            rows[c].to_numpy() for c in ("signature", "component", "doc_id", "n", "at", "own"))
        profiles, between = _profiles(rows["profile"]), rows["low"].iloc[0] != rows["high"].iloc[0]
        first, step, found = np.arange(len(rows)), 0, []
        while len(first):  # every row with the one `step` rows further on in its list
            step += 1
            first = first[first + step < len(rows)]
            first = first[signature[first] == signature[first + step]]
            a, b = first, first + step
            good = (component[a] != component[b]) & _may_link(n[a], at[a], n[b], at[b], percent)
            if between:  # pairs within a block have a task of their own
                good &= own[a] != own[b]
            a, b = a[good], b[good]
            good = _may_be_similar(profiles[a], profiles[b], n[a], n[b], percent)
            found.append(np.column_stack([ids[a[good]], ids[b[good]]]))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()

    return dealt.groupBy("task", "low", "high").applyInPandas(compare, "a long, b long")


def _verified(candidates: DataFrame, sets: DataFrame, texts: DataFrame, shingle_words: int,
              percent: int) -> DataFrame:
    """The distinct pairs among the candidates (a, b) whose whole sets are similar enough."""
    pairs = candidates.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = _profiles(batch["left"]), _profiles(batch["right"])
            yield batch.loc[_may_be_similar(x, y, batch["n"].to_numpy(), batch["m"].to_numpy(), percent), ["a", "b"]]

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [np.frombuffer(k, np.uint64) for k in batch["left"]]
            y = [np.frombuffer(k, np.uint64) for k in batch["right"]]
            both = np.array([exchange.member_of(i, j).sum() for i, j in zip(x, y, strict=True)], np.int64)
            sizes = (np.array([len(k) for k in side], np.int64) for side in (x, y))
            yield batch.loc[_similar(both, *sizes, percent), ["a", "b"]]

    left = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), F.col("profile").alias("left"))
    right = left.withColumnsRenamed({"a": "b", "n": "m", "left": "right"})
    pairs = pairs.join(left, "a").join(right, "b").mapInPandas(bounded, "a long, b long").checkpoint()
    # Slots of the documents in question: a few others share one, but no text is shuffled.
    id_slots = lambda ids: slots(mixed(ids.to_numpy(np.int64).view(np.uint64)), WANTED_SLOTS)
    wanted = used_slots(pairs, WANTED_SLOTS, lambda b: np.concatenate([id_slots(b["a"]), id_slots(b["b"])]))
    wanted = texts.sparkSession.sparkContext.broadcast(wanted)

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        present = np.unpackbits(wanted.value)
        for batch in batches:
            found = batch[present[id_slots(batch["doc_id"])] > 0]
            yield pd.DataFrame({"doc_id": found["doc_id"], "shingles": [
                shingle_set(x, shingle_words).tobytes() for x in found["text"]]})

    whole = texts.mapInPandas(shingles, "doc_id long, shingles binary").checkpoint()
    left = whole.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = whole.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(check, "a long, b long").checkpoint()
