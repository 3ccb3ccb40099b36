"""Mixing documents to target weights along a tree of domains, languages and sources.

The token budget flows from the root down. Each node divides what it got among
its children by weight. A child that can't use its part, even with all its
documents in every allowed epoch, leaves the rest to its siblings; only what no
sibling can use is missing further up. A leaf's budget is then met by whole
epochs over its documents and a prefix of one more, in an order that a seeded
hash gives each epoch.

The prefix is found without sorting a leaf's documents: token sums of ranges of
the hash show in which range the budget ends, and only that range is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import session
from fleetlens.llm.common import small_side
from fleetlens.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
RANGE_ROWS = 20_000
MIN_RANGE_BITS = 10
#: Target shares, also used in the text pipeline: half of the tokens from long documents, half of those in English.
WEIGHTS = {"domain": {"long": 5.0, "medium": 3.0, "short": 2.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}


def length_domain(n_chars: Column) -> Column:
    """Short texts, articles and long works as domains."""
    return F.when(n_chars < 1000, "short").when(n_chars < 8000, "medium").otherwise("long")


def token_count(text: Column) -> Column:
    """An estimate of a text's tokens: four bytes each."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("long")


def _shares(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """nodes (capacity, weight, given to the parent) with `budget`: the parent's tokens shared by weight, none above its capacity."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "name")
    full_before = F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Tokens for each unit of weight if all nodes before this one in the order are full.
    level = (F.col("given") - F.coalesce(full_before, F.lit(0.0))) / weight_left
    nodes = nodes.withColumn("level", level).withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
    last = F.max(F.when(~F.col("full"), F.col("level"))).over(siblings)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(last * F.col("weight"))).drop("level", "full")


def leaf_budgets(leaves: DataFrame, budget: float, max_epochs: int, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Tokens for each leaf. leaves: a column for each level, and tokens; nodes without a weight weigh 1, and a weight of 0 means no tokens."""

    def weight(level: str) -> Column:
        table = F.create_map(*(F.lit(x) for pair in (weights.get(level) or {"": 1.0}).items() for x in pair))
        return F.coalesce(F.element_at(table, F.col(level)).cast("double"), F.lit(1.0))

    wanted = reduce(Column.__and__, [weight(level) > 0 for level in LEVELS])
    capacity = F.sum(F.when(wanted, F.col("tokens") * float(max_epochs)).otherwise(0.0)).alias("capacity")
    above = None
    for depth, level in enumerate(LEVELS, 1):
        path = list(LEVELS[:depth])
        nodes = leaves.groupBy(*path).agg(capacity)
        # Groups left out have no capacity, so any weight above 0 gives them nothing.
        nodes = nodes.withColumn("weight", F.when(weight(level) > 0, weight(level)).otherwise(1.0))
        nodes = nodes.withColumn("name", F.col(level))
        nodes = nodes.withColumn("given", F.lit(float(budget))) if above is None else nodes.join(above, path[:-1])
        above = _shares(nodes, path[:-1]).select(*path, F.col("budget").alias("given"))
    return above.withColumnRenamed("given", "budget")


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch: the hash without its sign."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id"), F.col("text_hash")), 1)


def _cutoffs(rows: DataFrame, plan: DataFrame, seed: int, bits: int) -> DataFrame:
    """plan with `cutoff`: in the epoch after the full ones, documents with a smaller order are taken."""
    placed = rows.join(small_side(plan), list(LEVELS)).withColumn("order", _order(F.col("epochs"), seed))
    placed = placed.withColumn("range", F.shiftright("order", 63 - bits))
    sums = placed.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("range"))
    last = sums.withColumn("before", so_far - F.col("tokens")).where("before <= rest and rest < before + tokens")
    last = session.cut_lineage(last.select(*LEVELS, "range", "before"))
    inside = placed.join(small_side(last), [*LEVELS, "range"])
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("order"))
    ends = inside.withColumn("running", running).where("running > rest").groupBy(*LEVELS).agg(F.min("order").alias("cutoff"))
    # Without a range in which the budget ends, the rest is as large as the leaf: every document is taken.
    return plan.join(ends, list(LEVELS), "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(2**63 - 1)))


def mix_documents(
    docs: DataFrame, *, budget_share: float = 0.5, max_epochs: int = 2, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, seed: int = 3,
) -> DataFrame:
    """docs with domain, tokens and epoch (from 1): one row for each time a document is taken.

    docs: doc_id, text, lang, source. The budget is `budget_share` of all tokens.
    A prefix never exceeds its leaf's budget, and rows with equal id and text stay together.
    Null languages and sources are a group named "". A weight of 0 leaves a group out.
    Columns of docs named domain, tokens or epoch are replaced, and one named text_hash is dropped.
    """
    docs = docs.drop("domain", "tokens", "epoch").withColumn("text_hash", F.xxhash64("text"))
    leaf = [length_domain(F.length(F.coalesce("text", F.lit("")))).alias("domain"), *(F.coalesce(c, F.lit("")).alias(c) for c in LEVELS[1:])]
    rows = session.cut_lineage(docs.select("doc_id", "text_hash", *leaf, token_count(F.col("text")).alias("tokens")))
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    total = leaves.agg(F.sum("tokens"), F.sum("n")).first()
    bits = max(MIN_RANGE_BITS, ((total[1] or 0) // RANGE_ROWS).bit_length())
    budgets = leaf_budgets(leaves, budget_share * (total[0] or 0), max_epochs, weights).join(leaves, list(LEVELS))
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    plan = budgets.withColumn("epochs", whole).select(
        *LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")
    )
    plan = session.cut_lineage(_cutoffs(rows, session.cut_lineage(plan), seed, bits)).select(
        *(F.col(c).alias(f"leaf_{c}") for c in LEVELS), "epochs", "cutoff"
    )
    same = [expression == F.col(f"leaf_{c}") for c, expression in zip(LEVELS, leaf)]
    taken = F.col("epochs") + (_order(F.col("epochs"), seed) < F.col("cutoff")).cast("int")
    joined = docs.join(small_side(plan), same).withColumn("times", taken).where("times > 0")
    mixed = joined.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return mixed.select(*(c for c in docs.columns if c != "text_hash"), F.col("leaf_domain").alias("domain"), token_count(F.col("text")).alias("tokens"), "epoch")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen to meet the target weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(docs).select("doc_id", "domain", "lang", "source", "tokens", "epoch")
