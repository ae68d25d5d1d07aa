"""Mixing the sources of a corpus to target weights by Sainte-Laguë apportionment.

1. Each source gets a target of words: its weight's share of the total, at most `most`
   times its own size; what it can't take goes to the others by weight.
2. Equal blocks of words go to the sources one by one, always to the highest quotient
   target / (2 * blocks + 1), and a source's blocks to its shards in the same way, by
   size. A shard is a bounded, random part of a source, so a source of any size is cut
   by many tasks.
3. A shard's documents stand in seeded random order. All its words are taken as often as
   its quota covers the whole shard; the rest of the quota is a run of consecutive blocks
   from a seeded start. So whole documents are taken, but for the two at the run's ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from research_signals.workspace import shared_dir

BLOCK_WORDS = 16
SHARD_WORDS, SHARD_ROWS = 1 << 22, 1 << 20  # about what one task sorts at a time
_WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: dict[Hashable, int], weights: dict[Hashable, float], total: float,
            most: float) -> dict[Hashable, float]:
    """Words wanted of each source: by weight, at most `most` times its size, the excess
    shared by the others. If no source can take more, the targets add up to less than `total`."""
    out, open_sources = {}, {s for s in sizes if sizes[s]}
    left = total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        for s in full or open_sources:
            out[s] = most * sizes[s] if full else left * weights[s] / weight
        if not full:
            break
        left -= sum(out[s] for s in full)
        open_sources -= full
    return {s: float(out.get(s, 0.0)) for s in sizes}


def apportion(shares: dict[Hashable, float], seats: int) -> dict[Hashable, int]:
    """`seats` whole seats by the method of Sainte-Laguë: each goes to the highest
    share / (2 * seats held + 1), ties to the earlier key."""
    total = sum(shares.values())
    if not total:
        return dict.fromkeys(shares, 0)
    # No key ends more than half a seat, plus half a seat per key, below its exact share.
    slack = len(shares) / 2 + 1
    out = {k: max(0, int(v * seats / total - slack)) for k, v in shares.items()}
    queue = [(-v / (2 * out[k] + 1), i, k) for i, (k, v) in enumerate(shares.items()) if v]
    heapq.heapify(queue)
    for _ in range(seats - sum(out.values())):
        _, i, k = queue[0]
        out[k] += 1
        heapq.heapreplace(queue, (-shares[k] / (2 * out[k] + 1), i, k))
    return out


def words_in(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def shards_for(words: int, rows: int) -> int:
    """How many shards a source is dealt into; many short or empty texts need more than their words do."""
    return max(1, -(-words // SHARD_WORDS), -(-rows // SHARD_ROWS))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: int = 2, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, source_size, target, repeats, run_start, run_words, taken)
    for every row of `documents` (doc_id, text, source).

    Sources weigh `weights`, repeating, in the order of their names by code point, null
    last, and share `share` times all words. A document is taken `repeats` times whole,
    and once more for the `run_words` words from `run_start`, which may wrap round its
    end; `taken` counts all those words. An empty document is never taken. Equal input
    gives equal output. One row per shard passes through the driver.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    sized = documents.select("doc_id", "source", words_in(F.col("text")).alias("size")).checkpoint()
    found, rows_of = {}, {}
    for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect():
        found[r["source"]], rows_of[r["source"]] = r["size"], r["rows"]
    sizes = {s: found[s] for s in sorted(found, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))}
    wanted = targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)},
                     share * sum(sizes.values()), most)
    quota = apportion(wanted, round(sum(wanted.values()) / BLOCK_WORDS))
    plan = spark.createDataFrame(
        [(s, sizes[s], wanted[s], quota[s], shards_for(sizes[s], rows_of[s])) for s in sizes],
        "source string, source_size long, target double, quota long, shards int")
    dealt = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target", "quota",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards").cast("int").alias("shard")).checkpoint()

    shards: dict[str | None, dict[int, int]] = {s: {} for s in sizes}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("size")).orderBy("shard").collect():
        shards[r["source"]][r["shard"]] = r["size"]
    rows = []
    for s, own in shards.items():
        for shard, blocks in apportion(own, quota[s]).items():
            words = min(blocks * BLOCK_WORDS, most * own[shard])
            rows.append((s, shard, own[shard], words // own[shard] if own[shard] else 0,
                         words % own[shard] if own[shard] else 0))
    cuts = spark.createDataFrame(
        rows, "source string, shard int, shard_size long, repeats long, run long").withColumnsRenamed(
        {"source": "of", "shard": "part"})

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    placed = dealt.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(F.broadcast(cuts), placed["source"].eqNullSafe(cuts["of"]) & (F.col("shard") == F.col("part")))
    # The run begins at a seeded block and goes on from the shard's start when it reaches its end.
    blocks = F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1))  # a shard may hold empty texts only
    begin = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), blocks) * BLOCK_WORDS
    start, end = F.col("end") - F.col("size"), F.col("end")
    over = F.greatest(F.col("begin") + F.col("run") - F.col("shard_size"), F.lit(0))
    head = F.greatest(F.least(end, over) - start, F.lit(0))  # of the part that wrapped round
    first = F.least(F.greatest(F.col("begin"), start), end)
    tail = F.greatest(F.least(end, F.col("begin") + F.col("run")) - first, F.lit(0))
    return placed.withColumn("begin", begin).select(
        "doc_id", "source", "size", "source_size", "target", "repeats",
        F.when(tail > 0, first - start).otherwise(F.lit(0)).alias("run_start"),
        (head + tail).alias("run_words"), (F.col("repeats") * F.col("size") + head + tail).alias("taken"))


def mixed_texts(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """`documents` with each row as often as `mix` takes it whole, and once more with the
    text of its run of words if it has one. Copies of a row keep its doc_id; the columns
    are those of `documents`, with n_chars, if there, fitted to the text."""
    copies = F.transform(F.sequence(F.lit(1), F.col("repeats")), lambda _: F.lit(False))
    copies = F.when(F.col("repeats") > 0, copies).otherwise(F.array().cast("array<boolean>"))
    copies = F.concat(copies, F.when(F.col("run_words") > 0, F.array(F.col("run_words") < F.col("size"))).otherwise(
        F.array().cast("array<boolean>")))
    rows = documents.select(F.struct("*").alias("row")).join(mix, F.col("row.doc_id") == mix["doc_id"]).withColumn(
        "partial", F.explode(copies))
    # Words with the white space after them; the run may go on from the text's start.
    words = F.regexp_extract_all("row.text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    tail = F.least(F.col("run_words"), F.col("size") - F.col("run_start"))
    run = F.concat(F.array_join(F.slice(words, F.col("run_start").cast("int") + 1, tail.cast("int")), ""), F.lit("\n"),
                   F.array_join(F.slice(words, F.lit(1), (F.col("run_words") - tail).cast("int")), ""))
    text = F.when(F.col("partial"), F.btrim(run, F.lit(" \n"))).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in documents.columns))
