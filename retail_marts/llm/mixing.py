"""Mixing sources to target weights within a token budget.

The budget runs down a tree of domains, languages and sources.  Each node shares its
tokens among its children by weight; what a child lacks goes to its siblings, and only
what all of them lack goes back up, since a node never asks for more than its leaves
hold.  A leaf then takes whole epochs and a prefix of the next one, in an order drawn
from the seed and the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table, stored
from retail_marts.operators.joins import broadcast_checked

LEVELS = ["domain", "lang", "source"]
WEIGHTS = {"domain": {"head": 0.3, "tail": 0.7}, "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}}
OTHER_WEIGHT = 0.1  # of a name that its level's weights do not list; levels without weights share evenly
HEAD_SHARE = 0.1  # a source with this share of all tokens belongs to the domain "head"
EPOCHS = 2  # times that a document may be taken
SEED = 23
BINS = 4096  # a leaf's epoch is cut in two steps: among bins of its order, then inside one
MAX_LEAVES = 100_000  # more leaves than this are joined by a shuffle


def token_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    listed = weights.get(level)
    if not listed:
        return F.lit(1.0)
    names = F.create_map(*(F.lit(x) for pair in listed.items() for x in pair))
    return F.coalesce(F.try_element_at(names, F.coalesce(F.col(level), F.lit(""))), F.lit(OTHER_WEIGHT))


def share_budget(leaves: DataFrame, budget: float, weights: dict[str, dict[str, float]], epochs: int) -> DataFrame:
    """``leaves`` (domain, lang, source, tokens) with ``take``: the tokens that each leaf contributes.

    Among children in order of room per weight, the rate that the rest could have if all
    before it were full is greatest where the first child does not fill up; that rate
    holds for all of them.
    """
    shared = leaves.withColumn("take", F.lit(float(budget)))
    for depth, level in enumerate(LEVELS):
        parents, node = LEVELS[:depth], LEVELS[: depth + 1]
        nodes = shared.groupBy(*node).agg(F.sum(F.col("tokens") * epochs).alias("room"), F.first("take").alias("budget"))
        nodes = nodes.withColumn("weight", _weight(level, weights))
        among = Window.partitionBy(*(parents or [F.lit(0)]))  # one row per node, however many documents
        order = among.orderBy(F.try_divide("room", "weight").asc_nulls_last(), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        rates = nodes.withColumn("rate", F.try_divide(F.col("budget") - before, rest))
        given = rates.select(*(F.col(c).alias(f"_{c}") for c in node), F.least(
            F.col("room"), F.greatest(F.lit(0.0), F.coalesce(F.col("weight") * F.max("rate").over(among), F.lit(0.0)))
        ).alias("given"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in node]
        shared = shared.join(given, same).select(*LEVELS, "tokens", F.col("given").alias("take"))
    return shared


def _place(epoch: Column, seed: int) -> Column:
    """Place of a document in an epoch's order, as a whole number below 2^62."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), epoch.cast("long")), 2)


def plan(tokens: DataFrame, budget: float | None, weights: dict[str, dict[str, float]], epochs: int, seed: int) -> DataFrame:
    """For each leaf its whole epochs and the last place taken of the next one.

    ``tokens``: doc_id, lang, source, n_tokens.  Rows: domain, lang, source, take, epochs, last.
    """
    leaves = stored(tokens.groupBy("lang", "source").agg(F.sum("n_tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    of_source = F.sum("tokens").over(Window.partitionBy("source"))
    domain = F.when(of_source >= HEAD_SHARE * total, "head").otherwise("tail")
    leaves = share_budget(leaves.withColumn("domain", domain), total if budget is None else budget, weights, epochs)
    whole = F.coalesce(F.floor(F.try_divide("take", "tokens")), F.lit(0)).cast("int")
    leaves = leaves.withColumn("epochs", whole).withColumn("rest", F.col("take") - F.col("epochs") * F.col("tokens"))
    leaves = stored(leaves.select(*LEVELS, "take", "epochs", "rest"), "leaf-budgets")
    small = broadcast_checked(leaves.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "epochs", "rest"), MAX_LEAVES)
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    placed = tokens.join(small, same).select("lang", "source", "rest", "n_tokens", _place(F.col("epochs"), seed).alias("place"))
    leaf = ["lang", "source", "rest"]
    up_to = lambda *order: F.sum("n_tokens").over(Window.partitionBy(*leaf).orderBy(*order).rangeBetween(Window.unboundedPreceding, 0))
    width = (1 << 62) // BINS
    bins = placed.groupBy(*leaf, F.floor(F.col("place") / width).cast("int").alias("bin")).agg(F.sum("n_tokens").alias("n_tokens"))
    bins = bins.withColumn("upto", up_to("bin"))
    # The prefix ends in the first bin that does not fit whole.
    cut = bins.where("upto > rest").groupBy(*leaf).agg(F.min_by(F.struct("bin", (F.col("upto") - F.col("n_tokens")).alias("before")), "bin").alias("cut"))
    cut = stored(cut.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "cut.bin", "cut.before"), "cut-bins")
    inside = placed.join(broadcast_checked(cut, MAX_LEAVES), same & (F.floor(F.col("place") / width) == F.col("bin")))
    fits = inside.withColumn("upto", F.col("before") + up_to("place")).where("upto <= rest")
    ends = fits.groupBy("lang", "source").agg(F.max("place").alias("end"))
    ends = cut.join(ends, same, "left").select("_lang", "_source", F.coalesce("end", F.col("bin") * F.lit(width) - 1).alias("last"))
    ends = leaves.join(ends, same, "left").select(*LEVELS, "take", "epochs", F.coalesce("last", F.lit((1 << 62) - 1)).alias("last"))
    last = F.when(F.col("epochs") >= epochs, F.lit(-1)).otherwise(F.col("last"))  # no epoch is left to begin
    return stored(ends.withColumn("last", last), "mixing-plan")


def mix(
    docs: DataFrame, budget: float | None = None, weights: dict[str, dict[str, float]] | None = None,
    epochs: int = EPOCHS, seed: int = SEED,
) -> DataFrame:
    """How often each document is taken so that its sources meet their target weights.

    ``docs`` needs doc_id, text, lang and source; null names are leaves of their own.
    ``budget``: tokens (words) in all, by default as many as ``docs`` has.  Returns one row
    per input row: ``row`` (the input row), domain, n_tokens and copies (0 to ``epochs``).
    Rows that repeat a doc_id are taken together or not at all.  Texts without words cost
    nothing and follow their place in the order.
    """
    weights = WEIGHTS if weights is None else weights
    counted = docs.select("doc_id", "lang", "source", token_count(F.col("text")).alias("n_tokens"))
    leaves = plan(stored(counted, "token-counts"), budget, weights, epochs, seed)
    leaves = broadcast_checked(leaves, MAX_LEAVES)
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    same = F.col("row.lang").eqNullSafe(F.col("lang")) & F.col("row.source").eqNullSafe(F.col("source"))
    partial = (_place(F.col("epochs"), seed) <= F.col("last")).cast("int")
    return rows.join(leaves, same).select("row", "domain", token_count(F.col("row.text")).alias("n_tokens"), (F.col("epochs") + partial).alias("copies"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix as large as the corpus."""
    found = mix(read_table(spark, folder, "documents"))
    return found.select("row.doc_id", "domain", "row.lang", "row.source", "n_tokens", "copies")
