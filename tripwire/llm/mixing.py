"""Mixing sources to target weights.

The words of each source, document after document, are cut into blocks of a
fixed length.  A source has as many slots in the mix as fill its target, and every
slot draws its output shard.  Slots are numbered within their source and point
through a pseudorandom permutation to its blocks, which are joined by number.  All
draws are hashes, so reruns agree.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm import prefix
from tripwire.llm.storage import stored

WEIGHTS = (5, 2, 1)
#: All targets together, as a share of all words.
SHARE = 1.5
#: A source's target is at most this many times its size.
REPEATS = 2
BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
#: Numbers that one task counts up.
ROWS_TOGETHER = 1 << 18
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   repeats: float = REPEATS) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source, size``).

    Sources in code-point order, null last, weigh ``weights`` again and again.
    No target exceeds ``repeats`` times its source's size; what would is shared
    out among the others by weight.  That ends with every source at its cap or at
    one common multiple of its weight, which running sums find directly.
    """
    if share > repeats:
        raise ValueError("the targets can't exceed the repeated sources")
    w = F.element_at(F.array(*map(F.lit, map(float, weights))),
                     F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                            F.lit(len(weights))) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_weight", w).withColumn("_cap", F.col("source_size") * float(repeats)))
    # One row for each source from here on.  In order of cap / weight, those at their cap come first.
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    multiple = (F.sum("source_size").over(everything) * share - capped) / others
    return (sources.withColumn("_multiple", multiple)
            .withColumn("_multiple", F.max("_multiple").over(everything))
            .select("source", "source_size",
                    F.least("_cap", F.col("_multiple") * F.col("_weight")).alias("target")))


def _counted_up(sources: DataFrame, count: str, name: str) -> DataFrame:
    """``sources`` with a row for each number ``name`` from 0 to ``count`` - 1, made by many tasks for a large count."""
    parts = sources.where(F.col(count) > 0).withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"({count} - 1) div {ROWS_TOGETHER}"))))
    low = F.col("_part") * ROWS_TOGETHER
    return (parts.repartition("source", "_part")
            .withColumn(name, F.explode(F.sequence(low, F.least(F.col(count), low + ROWS_TOGETHER) - 1)))
            .drop("_part"))


def _shuffled_blocks(plan: DataFrame, seed: int) -> DataFrame:
    """``source, turn, block``: a pseudorandom permutation of each source's full blocks, then its short last one."""
    full = _counted_up(plan.select("source", (F.col("_blocks") - 1).alias("_full")), "_full", "block").drop("_full")
    full = stored(full.withColumn("_order", F.xxhash64("source", "block", F.lit(seed))), "blocks")
    turns = prefix.running_total(full, "source", [F.col("_order"), F.col("block")], F.lit(1), "turn")
    last = plan.where("_blocks > 0").select("source", (F.col("_blocks") - 1).alias("turn"),
                                            (F.col("_blocks") - 1).alias("block"))
    return turns.select("source", "turn", "block").unionByName(last)


def _slots(plan: DataFrame, output_shards: int, seed: int) -> DataFrame:
    """``source, shard, slot``: the places that each output shard has for a source, numbered within the source.

    Every place of a source draws its shard, so a source's counts in the shards are
    multinomial and add up to its target.
    """
    drawn = _counted_up(plan.select("source", "_slots"), "_slots", "_draw").select(
        "source", F.pmod(F.xxhash64("source", "_draw", F.lit(seed + 1)), F.lit(output_shards)).cast("int").alias("shard"))
    counts = drawn.groupBy("source", "shard").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("slot", F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_n") - 1)))
            .select("source", "shard", "slot"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, output_shards: int = OUTPUT_SHARDS,
        seed: int = 0, **targets) -> DataFrame:
    """What the mix takes of each document of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, source, size, source_size, target, taken`` and ``pieces``, an
    array of ``round, first, words, shard, slot``: ``words`` words from number
    ``first`` (from 0) of the document go to place ``slot`` of its source, which is in
    output shard ``shard``; a source that is used up starts its next round.
    Null and empty texts have size 0 and nothing taken; rows with equal ids are
    documents of their own.  An empty table gives an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("_text")), "document_sizes")
    placed = prefix.running_total(sizes, "source", [F.col("doc_id"), F.col("_text")], F.col("size"), "_at") \
        .withColumn("_source", F.struct("source"))  # never null itself, so documents without a source join too
    plan = source_targets(sizes, **targets)
    whole = F.expr("floor(target) div greatest(source_size, 1)")
    rest = F.expr("floor(target) % greatest(source_size, 1)")
    plan = stored(plan.withColumn("_blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        "_slots", whole * F.col("_blocks") + F.ceil(rest / block_words)), "sources")

    named = F.struct("source").alias("_source")
    slots = (_slots(plan, output_shards, seed).join(
        plan.select(named, "_blocks", "source_size", "target"),
        F.struct("source") == F.col("_source"))
        .withColumn("round", F.expr("slot div _blocks").cast("int")).withColumn("turn", F.expr("slot % _blocks")))
    # A slot takes what its place leaves of the target, which matters for the last one only.
    left = F.floor("target") - F.col("round") * F.col("source_size") - F.col("turn") * block_words
    slots = slots.select("_source", "turn", "round", "shard", "slot", left.alias("left"))
    taken = slots.join(_shuffled_blocks(plan, seed).select(named, "turn", "block"), ["_source", "turn"])

    last = F.expr(f"(_at + size - 1) div {block_words}")
    parts = (placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.expr(f"_at div {block_words}"), last)))
             .withColumn("_low", F.greatest(F.col("block") * block_words, F.col("_at")))
             .withColumn("_high", F.least((F.col("block") + 1) * block_words, F.col("_at") + F.col("size"))))
    words = F.least("_high", F.col("block") * block_words + F.col("left")) - F.col("_low")
    pieces = (parts.join(taken, ["_source", "block"]).withColumn("words", words).where("words > 0")
              .groupBy("_source", "_at", F.col("size").alias("_size"))
              .agg(F.array_sort(F.collect_list(F.struct(
                  "round", (F.col("_low") - F.col("_at")).alias("first"), "words", "shard", "slot"))).alias("pieces")))
    none = F.array().cast(pieces.schema["pieces"].dataType)
    return (placed.withColumn("_size", F.col("size")).join(pieces, ["_source", "_at", "_size"], "left")
            .join(plan.select(named, "source_size", "target"), "_source")
            .withColumn("pieces", F.coalesce("pieces", none))
            .withColumn("taken", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"]))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "pieces", "_text"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document comes once for each round that takes words of it, with the text
    between those words' first and last piece left as it was, and ``n_chars`` to fit.
    """
    taken = mix(docs, **options).where(F.size("pieces") > 0).select(
        F.struct("doc_id", "_text").alias("_key"), F.col("size").alias("_size"), F.col("pieces").alias("_pieces")).distinct()
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("_text")).alias("_key"),
                       F.struct(*docs.columns).alias("_row"))

    def cut(words: Column) -> Column:
        """The text of each round; words are split once for a document."""
        return F.transform(F.array_distinct(F.transform("_pieces", lambda p: p["round"])), lambda k: F.ltrim(F.array_join(
            F.transform(F.filter("_pieces", lambda p: p["round"] == k), lambda p: F.array_join(
                F.slice(words, p["first"].cast("int") + 1, p["words"].cast("int")), "")), "")))

    # Rounds that take the whole text need no cutting.
    text = F.col("_row.text")
    whole = F.aggregate("_pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"]) == \
        F.col("_size") * (F.array_max(F.transform("_pieces", lambda p: p["round"])) + 1)
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    rounds = F.when(whole, F.array_repeat(text, (F.array_max(F.transform("_pieces", lambda p: p["round"])) + 1).cast("int"))) \
        .otherwise(F.get(F.transform(F.array(words), cut), 0))
    out = rows.join(taken, "_key").select("_row", F.explode(rounds).alias("_new"))
    new = {"text": F.col("_new")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("_new").cast(docs.schema["n_chars"].dataType)
    return out.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
