"""Choose documents so that sources make up given shares of all tokens.

Shares are stated for a tree: domains, languages within a domain, sources within both. A token
budget is handed down from the root. A node that has too few tokens for its share gives the rest to
its siblings, in proportion to their shares; only what all of them together can't use was already
given to the siblings of their parent. A source then contributes its documents in an order drawn
from a seed, as many whole times (epochs) as its budget allows and a prefix of the next epoch.

All steps are built-in functions. Order and budgets are worked out on token counts alone, and running
sums within a source are taken in two steps, over blocks and within a block, so that one source may
hold any share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import read, written

LEVELS = ("domain", "lang", "source")
BLOCK_ROWS = 4096


def _share_out(nodes: DataFrame, parent: list[str], budget: Column) -> DataFrame:
    """Split each parent's ``budget`` among ``nodes`` by ``weight``, none getting more than its
    ``capacity``. Nodes fill up in the order of capacity to weight; the level that those still open
    reach is the greatest of the levels computed after each."""
    ordered = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *[c for c in LEVELS if c in nodes.columns])
    before, all_ = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*parent)
    full, open_ = F.coalesce(F.sum("capacity").over(before), F.lit(0)), F.sum("weight").over(all_) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = nodes.withColumn("level", (budget - full) / F.greatest(open_, F.lit(1e-12)))
    return leveled.withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("weight") * F.max("level").over(all_))).drop("level")


def budgets(stock: DataFrame, weights: DataFrame, tokens: float, epochs: int = 4) -> DataFrame:
    """The token budget of each source in ``stock`` (the levels and ``tokens``, one row each).

    ``weights`` has the levels and ``weight``; NULL in a lower level sets the share of the whole
    branch. Nodes without a weight have 1, those with a weight of 0 or less get nothing. No source
    gives more than ``epochs`` times its tokens, so a budget above that leaves all of them full.
    """
    out = stock.withColumn("capacity", F.col("tokens") * epochs).withColumn("budget", F.lit(float(tokens)))
    for depth, level in enumerate(LEVELS):
        own, parent = list(LEVELS[: depth + 1]), list(LEVELS[:depth])
        stated = weights.where(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in LEVELS[depth + 1 :]], F.col(level).isNotNull()))
        stated = stated.groupBy(*own).agg(F.max("weight").cast("double").alias("weight"))
        nodes = out.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.max("budget").alias("given"))
        nodes = nodes.join(stated, own, "left").withColumn("weight", F.coalesce("weight", F.lit(1.0))).where("weight > 0 and capacity > 0")
        shared = _share_out(nodes, parent, F.col("given")).select(*own, "budget")
        out = out.drop("budget").join(shared, own)
    return out.select(*LEVELS, "tokens", "budget")


def mix(docs: DataFrame, domain: Column, weights: DataFrame, share: float = 0.5, epochs: int = 4, seed: int = 7) -> DataFrame:
    """The chosen documents: ``doc_id``, the levels, ``tokens`` and ``epoch``, one row for each time
    that a document is used.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``domain`` is computed from its
    columns. The budget is ``share`` of all tokens (words between white space). NULL levels count as
    ''. NULL and empty texts have no tokens and are never chosen. Repeated rows are chosen one by
    one. The longest prefix that stays within a source's budget is taken.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    named = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in (("domain", domain), ("lang", F.col("lang")), ("source", F.col("source")))]
    rows = written(docs.select("doc_id", *named, words.alias("tokens")).where("tokens > 0"), "mix_tokens")
    stock = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    given = budgets(stock.drop("n"), weights, share * total, epochs)
    leaves = given.join(stock.select(*LEVELS, "n"), list(LEVELS)).select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("whole"), (F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest"), F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")
    )
    leaves = written(leaves, "mix_leaves")

    order = F.xxhash64("doc_id", F.lit(seed), "whole")
    dealt = rows.join(leaves, list(LEVELS)).withColumn("order", order)
    # Blocks are ranges of the order: its top 31 bits scaled to the number of blocks.
    dealt = dealt.withColumn("block", F.shiftright((F.shiftrightunsigned("order", 33) * F.col("blocks")), 31))
    # The order as an unsigned number, like the blocks.
    dealt = dealt.withColumn("order", F.col("order").bitwiseXOR(F.lit(-(2**63))))
    sums = dealt.groupBy(*LEVELS, "block").agg(F.sum("tokens").alias("in_block"))
    before = Window.partitionBy(*LEVELS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*LEVELS, "block", F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy(*LEVELS, "block").orderBy("order", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("so_far", F.sum("tokens").over(within)).join(sums, [*LEVELS, "block"])
    times = F.col("whole") + (F.col("earlier") + F.col("so_far") <= F.col("rest") + 1e-6).cast("int")
    return placed.withColumn("times", times).where("times > 0").select("doc_id", *LEVELS, "tokens", F.explode(F.sequence(F.lit(1), "times")).alias("epoch"))


def source_group(source: Column) -> Column:
    """The domain of a numbered source: its number modulo 4; sources without one are 'other'."""
    number = F.regexp_extract(source, r"(\d{1,9})", 1)
    return F.when(F.coalesce(number, F.lit("")) == "", "other").otherwise(F.concat(F.lit("group"), (F.when(number != "", number).cast("long") % 4).cast("string")))


def default_weights(spark: SparkSession) -> DataFrame:
    """Shares of the domains, and twice as much English as each other language within them."""
    domains = [("group0", 4.0), ("group1", 3.0), ("group2", 2.0), ("group3", 1.0), ("other", 1.0)]
    rows = [(d, None, None, w) for d, w in domains] + [(d, "en", None, 2.0) for d, _ in domains]
    return spark.createDataFrame(rows, "domain string, lang string, source string, weight double")


def run_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of all tokens, mixed to the default shares."""
    return mix(read(spark, base_dir, "documents"), source_group(F.col("source")), default_weights(spark))
