"""Choose documents so that a tree of sources contributes tokens in given proportions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.session import ensure_checkpoint_dir

MAX_LEAVES = 100_000
HASH_BLOCKS = 4096

Path = tuple[str | None, ...]


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a NULL or blank text."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x09-\\x0D]", " ")), " +")
    return F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words)).cast("long")


def shared_out(budget: float, capacities: dict[str, int], weights: dict[str, float]) -> dict[str, float]:
    """Divide a budget in proportion to weights; what exceeds a child's capacity goes to the others."""
    given = dict.fromkeys(capacities, 0.0)
    open_children = {child for child in capacities if weights[child] > 0}
    left = budget
    while open_children and left > 0:
        total = sum(weights[child] for child in open_children)
        full = {c for c in open_children if left * weights[c] / total >= capacities[c]}
        if not full:
            return given | {c: left * weights[c] / total for c in open_children}
        given |= {child: float(capacities[child]) for child in full}
        left -= sum(capacities[child] for child in full)
        open_children -= full
    return given


def leaf_budgets(
    tokens: dict[Path, int], weights: dict[Path, float], budget: float, max_epochs: int
) -> dict[Path, float]:
    """Tokens to take from every leaf of the tree.

    A leaf can give its tokens `max_epochs` times. Each node's budget is divided among its children
    by weight (1 unless given), so what one child lacks goes to its siblings, and reaches the
    siblings of an ancestor only when the whole subtree is short.
    """
    capacity: dict[Path, int] = defaultdict(int)
    children: dict[Path, set[str | None]] = defaultdict(set)
    for leaf, count in tokens.items():
        for depth in range(len(leaf) + 1):
            capacity[leaf[:depth]] += count * max_epochs
            if depth:
                children[leaf[: depth - 1]].add(leaf[depth - 1])
    budgets: dict[Path, float] = {}
    nodes: list[tuple[Path, float]] = [((), min(budget, capacity[()]))]
    while nodes:
        node, given = nodes.pop()
        if node not in children:
            budgets[node] = given
            continue
        names = sorted(children[node], key=lambda name: (name is not None, name))
        parts = shared_out(
            given,
            {name: capacity[(*node, name)] for name in names},
            {name: weights.get((*node, name), 1.0) for name in names},
        )
        nodes += [((*node, name), part) for name, part in parts.items()]
    return budgets


def mix_sources(
    docs: DataFrame,
    levels: list[Column],
    weights: dict[Path, float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Select documents whose tokens match the weights of a tree of sources.

    `levels` names a document's place in the tree from the top (for example domain, language,
    source); `weights` gives a node's weight among its siblings by its path. The budget is
    `budget_share` of the words of all documents. A leaf's documents are read in a new seeded order
    in every epoch, and it contributes the longest prefix of whole documents that fits its budget.

    Returns the selected rows with all their columns and `mix_epoch`, from 0; a document that is
    taken in several epochs repeats. An input column of that name is replaced. NULL in a level is a
    node of its own, named None, a NULL text has no words, and documents without words come with every epoch's prefix. Raises ValueError when the
    tree has more than MAX_LEAVES leaves.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    names = [f"_level{depth}" for depth in range(len(levels))]
    # Names are marked by a sign before them, so that joins find NULL and tell it from an empty name.
    places = [
        F.coalesce(F.concat(F.lit("="), level.cast("string")), F.lit("")).alias(name)
        for level, name in zip(levels, names)
    ]
    rows = docs.select(*places, F.col("doc_id").alias("_id"), word_count(F.col("text")).alias("_tokens")).checkpoint()
    leaves = rows.groupBy(*names).agg(F.sum("_tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(leaves) > MAX_LEAVES:
        raise ValueError(f"the tree has more than {MAX_LEAVES} leaves")
    tokens = {tuple(row[name][1:] if row[name] else None for name in names): row["tokens"] for row in leaves}
    budgets = leaf_budgets(tokens, weights, budget_share * sum(tokens.values()), max_epochs)
    plan = []
    for leaf, count in tokens.items():
        whole, rest = divmod(round(budgets[leaf]), count) if count else (0, 0)
        plan.append((*("" if name is None else f"={name}" for name in leaf), int(whole), int(rest)))
    schema = ", ".join([f"{name} string" for name in names] + ["_whole int", "_rest long"])
    leaf_plan = F.broadcast(spark.createDataFrame(plan, schema))

    def order(id_column: str) -> Column:
        return F.xxhash64(F.col(id_column), F.lit(seed), F.col("_whole"))

    last = _last_selected(rows.join(leaf_plan, names).withColumn("_order", order("_id")), names)
    cuts = F.broadcast(spark.createDataFrame(last.collect(), last.schema))
    placed = docs.select("*", *places).join(leaf_plan, names).join(cuts, names, "left")
    copies = F.col("_whole") + F.coalesce(order("doc_id") <= F.col("_last"), F.lit(False)).cast("int")
    chosen = placed.withColumn("_copies", copies).filter("_copies > 0")
    epochs = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    kept = [docs[name] for name in docs.columns if name != "mix_epoch"]
    return chosen.select(*kept, epochs.alias("mix_epoch"))


def _last_selected(rows: DataFrame, names: list[str]) -> DataFrame:
    """The last `_order` of every leaf whose running tokens stay within `_rest`, as `_last`.

    Sums blocks of the order first, and looks at single rows only in the block where the budget
    ends, so that no task reads a whole leaf.
    """
    block = F.shiftright("_order", 64 - HASH_BLOCKS.bit_length() + 1)
    blocked = rows.filter("_rest > 0").withColumn("_block", block)
    by_block = Window.partitionBy(*names).orderBy("_block")
    blocks = (
        blocked.groupBy(*names, "_rest", "_block")
        .agg(F.sum("_tokens").alias("_sum"), F.max("_order").alias("_end"))
        .withColumn("_through", F.sum("_sum").over(by_block))
    )
    full = blocks.filter("_through <= _rest").groupBy(*names).agg(F.max("_end").alias("_last"))
    crossed = blocks.filter("_through > _rest and _through - _sum <= _rest").select(
        *names, "_block", (F.col("_through") - F.col("_sum")).alias("_before")
    )
    by_order = Window.partitionBy(*names).orderBy("_order")
    partial = (
        blocked.join(crossed, [*names, "_block"])
        .groupBy(*names, "_rest", "_before", "_order")
        .agg(F.sum("_tokens").alias("_sum"))
        .withColumn("_through", F.col("_before") + F.sum("_sum").over(by_order))
        .filter("_through <= _rest")
        .groupBy(*names)
        .agg(F.max("_order").alias("_last"))
    )
    return full.unionByName(partial).groupBy(*names).agg(F.max("_last").alias("_last"))
