"""Mixing of sources to target weights by budgets in a tree of domains, languages and sources.

The total budget of tokens is split down the tree in proportion to the weights.  A branch can take no more than its
texts offer in ``max_epochs`` passes; what it can't take goes to its siblings first, and to the siblings of its
parent only when all of them are full.  Each leaf then takes whole passes over its documents and, for the rest of
its budget, the front part of one more pass in an order that the seed and the pass decide.

DataFrame operations only.  A leaf may hold any share of all rows: its order is cut into blocks by hash, and only
the blocks' sums are accumulated over the leaf.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.llm.storage import free_name, running_total, written

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mixture:
    """Weights of the children at each level by name; a name that isn't listed weighs ``other``.

    ``domains`` names the domain of a source, ``domain`` that of all sources not listed there.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    domain: str = "general"
    other: float = 1.0
    budget: float = 1.0  #: tokens to select, as a multiple of those in the documents
    max_epochs: int = 4
    seed: int = 17

    def weight(self, level: str) -> Column:
        return _pick(F.col(level), self.weights.get(level, {}), self.other)


def _pick(value: Column, table: Mapping, default) -> Column:
    if not table:
        return F.lit(default)
    entries = F.create_map(*(F.lit(x) for pair in table.items() for x in pair))
    return F.coalesce(F.try_element_at(entries, value), F.lit(default))


def estimated_tokens(text: Column, bytes_per_token: int = 4) -> Column:
    """Tokens by size: one per started ``bytes_per_token`` bytes, and one for the end of the document."""
    return (F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / bytes_per_token) + 1).cast("long")


def split_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    Children are taken in the order in which a rising level per unit of weight reaches their capacity.  For each,
    the level is what the ones before it leave, divided by the weights that are left.  It rises as long as children
    fill up and falls after the last of them, so the greatest value is the level at which the budget is used up.
    """
    ready = F.try_divide("capacity", "weight")
    over = Window.partitionBy(*parents).orderBy(F.asc_nulls_last("ready"), "name")
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(*parents)
    level = F.try_divide(F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)),
                         F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (nodes.withColumn("ready", ready).withColumn("level", level)
            .withColumn("level", F.coalesce(F.max("level").over(everyone), F.lit(0.0)))
            .withColumn("budget", F.least("capacity", F.col("level") * F.col("weight")))
            .drop("ready", "level"))


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Tokens to take from each leaf, given domain, lang, source and ``tokens`` of each."""
    tree = leaves.withColumn("capacity", F.col("tokens").cast("double") * mixture.max_epochs)
    total = F.coalesce(F.sum("tokens"), F.lit(0)) * float(mixture.budget)
    budgets = tree.agg(total.alias("budget"))
    for depth, level in enumerate(LEVELS):
        path = list(LEVELS[:depth + 1])
        nodes = (tree.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
                 .withColumn("name", F.col(level)).withColumn("weight", mixture.weight(level)))
        nodes = nodes.join(budgets, path[:-1]) if depth else nodes.crossJoin(F.broadcast(budgets))  # one row
        budgets = split_budget(nodes, path[:-1]).select(*path, "budget")
    return tree.join(budgets, list(LEVELS)).drop("capacity")


def mix(docs: DataFrame, mixture: Mixture = Mixture(), blocks: int = 256) -> DataFrame:
    """``docs`` with the columns mix_domain, mix_tokens and mix_copies: how often the mixture uses each row.

    ``docs`` needs doc_id, text, lang and source.  Null languages and sources are leaves of their own, named by the
    empty text.  Rows alike are counted separately.  A leaf's selection is at most one document off its budget.
    ``blocks`` is the number of parts in which a leaf's order is sorted.  An empty table gives an empty result.
    """
    own = {x: free_name(docs, f"mix_{x}") for x in ("domain", "lang", "source", "tokens", "copies")}
    block, order, take, start = (free_name(docs, f"mix_{x}") for x in ("block", "order", "take", "start"))
    source = F.coalesce(F.col("source"), F.lit(""))
    rows = docs.withColumns({
        own["domain"]: _pick(source, mixture.domains, mixture.domain), own["lang"]: F.coalesce(F.col("lang"), F.lit("")),
        own["source"]: source, own["tokens"]: estimated_tokens(F.col("text"))})
    keys = [own[x] for x in LEVELS]
    leaves = (rows.groupBy(*keys).agg(F.sum(own["tokens"]).alias("tokens"))
              .select(*(F.col(own[x]).alias(x) for x in LEVELS), "tokens"))
    budgets = written(leaf_budgets(leaves, mixture), "budgets")
    epochs = budgets.select(*(F.col(x).alias(own[x]) for x in LEVELS),
                            F.floor(F.col("budget") / F.col("tokens")).cast("int").alias(own["copies"]),
                            (F.col("budget") % F.col("tokens")).alias(take))
    shuffled = F.xxhash64(F.lit(mixture.seed), F.col(own["copies"]), "doc_id")
    rows = (rows.join(epochs, keys).withColumn(order, shuffled)
            .withColumn(block, F.pmod(F.shiftright(order, 40), F.lit(blocks))))
    rows = running_total(rows, keys, block, [F.col(order), F.col("doc_id")], F.col(own["tokens"]), start)
    more = F.col(start) + F.col(own["tokens"]) / 2 <= F.col(take)
    return (rows.withColumn(own["copies"], F.col(own["copies"]) + more.cast("int"))
            .select(*docs.columns, own["domain"], own["tokens"], own["copies"]))


def mixed(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The mixture's documents, each repeated as often as it is used; the columns are those of ``docs``."""
    chosen = mix(docs, mixture)
    copies = chosen.columns[-1]
    return chosen.where(F.col(copies) > 0).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
