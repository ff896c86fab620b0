"""Mix document sources to target weights by apportioning equal-token blocks.

A source's target is its share of all words by weight, at most ``MAX_REPEATS``
times what it has; what it cannot use goes to the others by weight. Targets
become whole numbers of equal blocks by the Sainte-Laguë method: the highest
quotients ``target / (2k + 1)`` win a block each. The same method splits a
source's blocks over its shards. Inside a shard the documents stand in a seeded
order, and the quota takes as many full passes as fit and then a run of blocks
from a seeded start, so that every rerun takes the same words.

Everything is DataFrame expressions. Hot sources have more shards, and only
tables with a row per source or shard are sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import WORD, free_name, row_key, stage, text_digest

MAX_REPEATS = 3
BLOCK_WORDS = 8
SHARD_DOCS = 4096


def word_count(text: Column) -> Column:
    """Number of words; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_words(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add each source's ``target`` in words to rows ``(source, source_size)``.

    ``weights`` repeat over the sources in code-point order, null last.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    number = F.row_number().over(ordered) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("most", MAX_REPEATS * F.col("source_size"))
    # Filling up: sources reach their limit in the order of limit per weight.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = limited.withColumn("level", words_left / F.sum("weight").over(onward))
    free = F.col("level") * F.col("weight") < F.col("most")
    filled = level.withColumn("level", F.min(F.when(free, F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"])
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return filled.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, within: list[str], claim: str, seats: Column, order: list[str]) -> DataFrame:
    """Give ``seats`` whole seats to the rows of each ``within`` group in proportion to ``claim``.

    Sainte-Laguë: a row's k-th seat (from zero) has the quotient
    ``claim / (2k + 1)`` and the highest quotients win. With ``n`` rows, all
    seats above the quotient ``total / (2 seats - n)`` are sure to win and all
    below ``total / (2 seats + n)`` to lose, which leaves about two seats per
    row to rank. Ties go by ``order``.
    """
    group = Window.partitionBy(*within)

    def at_least(quotient: Column) -> Column:
        return F.floor(F.col(claim) / (2 * quotient) + 0.5).cast("long")

    bounded = (
        parties.withColumn("seats", seats)
        .withColumn("total", F.sum(claim).over(group))
        .withColumn("n", F.count(F.lit(1)).over(group))
        .withColumn("high", F.when(2 * F.col("seats") > F.col("n"), F.col("total") / (2 * F.col("seats") - F.col("n"))))
        .withColumn("low", F.col("total") / (2 * F.col("seats") + F.col("n")))
        .withColumn("sure", F.when(F.col("total") > 0, F.coalesce(at_least(F.col("high")), F.lit(0))).otherwise(0))
        .withColumn("possible", F.when(F.col("total") > 0, at_least(F.col("low")) + 1).otherwise(0))
        .withColumn("open", F.col("seats") - F.sum("sure").over(group))
    )
    ranked = Window.partitionBy(*within).orderBy(F.desc("quotient"), *order)
    seat = F.explode(F.sequence(F.col("sure"), F.greatest("sure", F.col("possible") - 1)))
    won = (
        bounded.select("*", seat.alias("seat"))
        .withColumn("quotient", F.col(claim) / (2 * F.col("seat") + 1))
        .withColumn("wins", (F.row_number().over(ranked) <= F.col("open")) & (F.col(claim) > 0))
    )
    kept = [c for c in parties.columns]
    return won.groupBy(*kept).agg((F.first("sure") + F.count_if("wins")).alias("quota"))


def _overlap(low: Column, high: Column) -> Column:
    """Words of a document's span ``[at, at + size)`` that lie in ``[low, high)``."""
    return F.greatest(F.lit(0), F.least(F.col("at") + F.col("size"), high) - F.greatest("at", low))


def _span(low: Column, high: Column) -> Column:
    """The same part of a document, counted from its first word."""
    start = F.greatest(F.lit(0), low - F.col("at"))
    return F.struct(start.alias("from"), (start + _overlap(low, high)).alias("to"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """Decide how many words of each row of ``docs`` (``doc_id, text, source``) the mix takes.

    Returns ``doc_id, size, source_size, target, taken, row_key`` and the parts
    that make up ``taken``: ``passes`` over the whole text and the word ranges
    ``[from, to)`` in ``ranges``. A null text has no words; a null source is a
    source of its own. Repeated rows are taken independently.
    """
    rows = stage(
        docs.select(
            F.col("doc_id").cast("long"),
            "source",
            word_count(F.col("text")).alias("size"),
            row_key(F.col("doc_id"), text_digest(F.col("text"))).alias("row_key"),
        ),
        "sizes",
    )
    sources = stage(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")), "sources")
    targets = target_words(sources.select("source", "source_size"), weights)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    quotas = apportion(targets, [], "target", blocks, [F.col("source").isNull(), "source"])

    shard_count = sources.select(F.col("source").alias("of"), (F.floor(F.col("docs") / SHARD_DOCS) + 1).alias("shards"))
    sharded = rows.join(shard_count, rows["source"].eqNullSafe(shard_count["of"])).select(
        rows["*"], F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.col("shards")).alias("shard")
    )
    shards = sharded.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = quotas.select(F.col("source").alias("of"), "source_size", "target", "quota")
    claims = shards.join(quotas, shards["source"].eqNullSafe(quotas["of"])).drop("of").withColumnRenamed("quota", "blocks")
    plan = apportion(claims, ["source"], "shard_size", F.col("blocks"), ["shard"])

    size = F.col("shard_size")
    words = F.least(F.col("quota") * BLOCK_WORDS, MAX_REPEATS * size)
    count = F.ceil(size / BLOCK_WORDS)
    plan = stage(
        plan.withColumn("passes", F.when(size > 0, F.floor(words / F.greatest(size, F.lit(1)))).otherwise(0))
        .withColumn("run", F.ceil((words - F.col("passes") * size) / BLOCK_WORDS))
        .withColumn("begin", F.when(size > 0, F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.greatest(count, F.lit(1)))).otherwise(0))
        .select(
            F.col("source").alias("of"), F.col("shard").alias("part"), "source_size", "target", "passes",
            (F.col("begin") * BLOCK_WORDS).alias("low"),
            F.least((F.col("begin") + F.col("run")) * BLOCK_WORDS, size).alias("high"),
            # A run that passes the shard's end goes on at its start.
            (F.greatest(F.lit(0), F.col("begin") + F.col("run") - count) * BLOCK_WORDS).alias("wrapped"),
        ),
        "shard-quotas",
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "row_key"), "row_key")
    at = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sharded.withColumn("at", at)
    found = placed.join(plan, placed["source"].eqNullSafe(plan["of"]) & (placed["shard"] == plan["part"]))
    spans = F.array(_span(F.lit(0), F.col("wrapped")), _span(F.col("low"), F.col("high")))
    ranges = F.filter(spans, lambda r: r["to"] > r["from"])
    taken = F.col("passes") * F.col("size") + _overlap(F.lit(0), F.col("wrapped")) + _overlap(F.col("low"), F.col("high"))
    return found.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "row_key", "passes", ranges.alias("ranges")
    )


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of the mix: ``docs`` as often as ``mixed`` takes them, and the parts of texts it takes.

    Parts keep their white space. All other columns stay as they are, whatever
    their names. Rows without words are not taken, and an empty table gives none.
    """
    row, passes, ranges, taken = (free_name(docs, n) for n in ("row_key", "passes", "ranges", "taken_text"))
    plan = mixed.where("taken > 0").groupBy(F.col("row_key").alias(row)).agg(
        F.sum("passes").cast("int").alias(passes), F.flatten(F.collect_list("ranges")).alias(ranges)
    )
    keyed = docs.withColumn(row, row_key(F.col("doc_id"), text_digest(F.col("text")))).dropDuplicates([row])
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.transform(ranges, lambda r: F.array_join(F.slice(words, (r["from"] + 1).cast("int"), (r["to"] - r["from"]).cast("int")), ""))
    parts = F.when(F.size(ranges) > 0, part).otherwise(F.array().cast("array<string>"))
    texts = F.explode(F.concat(F.array_repeat("text", F.col(passes)), parts)).alias(taken)
    chosen = keyed.join(plan, row).select(*docs.columns, texts)
    return chosen.withColumn("text", F.col(taken)).drop(taken)
