"""Mix sources to target weights with hash-based sampling, without sorting or shuffling any text.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for as many full
epochs as its target allows, and the remainder is sampled with a hash threshold. The threshold comes
from a histogram of word counts by hash prefix, where only the boundary bucket is refined further.
All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.frames import unique_column_name, materialize
from martflow.operators.joins import broadcast_if_small, skew_join, union_all
from martflow.operators.ranking import add_running_total

MAX_EPOCHS = 3

_DRAW_BITS = 60
_BUCKET_BITS = 12

WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign ``weights`` to the listed sources and ``default`` to all others."""
    cases = (F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items())
    weight = F.coalesce(*cases, F.lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns({"all": F.lit(0), "unnamed": F.isnull("source")})
        ranked = add_running_total(
            keyed, ["all"], ["unnamed", "source"], F.lit(1), "rank"
        )
        cycle_idx = ((F.col("rank") - 1) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns, F.lit(list(cycle))[cycle_idx].alias("weight")
        )

    return assign_weights


def _hash_draw(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget`` times the total words by weight, redistributing any excess over a cap."""
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    capped, n_capped = F.lit(False), 0
    while True:
        sums = sources.agg(
            F.sum(size), F.sum(F.when(capped, size)), F.sum(F.when(~capped, weight))
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sums.first()
        )
        remaining = float(Fraction(budget) * total_size - max_epochs * capped_size)
        allocation = (
            weight * remaining / uncapped_weight if uncapped_weight else F.lit(0.0)
        )
        target = F.when(capped, max_epochs * size).otherwise(allocation)
        capped = capped | (allocation > max_epochs * size)
        prev_n_capped = n_capped
        n_capped = sources.filter(capped).count()
        if n_capped == prev_n_capped:
            return sources.withColumns(
                {"budget": F.lit(float(budget)), "target": target}
            )


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash ``threshold`` that samples closest to ``need`` words per source and budget."""
    window = Window.partitionBy("source", "budget").orderBy("bucket")
    pending = targets.select("source", "budget", "need", F.lit(0).alias("bucket"))
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        join_keys = ["source", "parent"]
        parent_buckets = pending.selectExpr(
            "source", "budget", "need", "bigint(bucket) AS parent"
        )
        bucketed = sizes.filter("size > 0").withColumn(
            "bucket", F.shiftright("draw", shift)
        )
        bucketed = bucketed.withColumn("parent", F.shiftright("bucket", _BUCKET_BITS))
        if resolved:
            parent_keys = broadcast_if_small(parent_buckets.select(*join_keys))
            bucketed = skew_join(
                bucketed, parent_keys, join_keys, "left_semi", null_safe=True
            )
        histogram = bucketed.groupBy(*join_keys, "bucket").agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        boundary = materialize(
            skew_join(histogram, parent_buckets, join_keys, null_safe=True)
            .withColumn(
                "need", F.col("need") - F.sum("words").over(window) + F.col("words")
            )
            .filter("need > 0 AND need <= words")
        )
        resolved.append(boundary.filter("low = high"))
        pending = boundary.filter("low < high")
        if pending.isEmpty():
            break
    threshold = "IF(2 * need >= words, low + 1, low) AS threshold"
    return union_all(resolved).selectExpr("source", "budget", threshold)


def _count_copies(rule: Column, sample_hash: Column) -> Column:
    return rule["epochs"] + (sample_hash < rule["threshold"]).cast("int")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan: ``size`` and ``draw`` per document, and ``rules`` per source and budget."""

    sizes: DataFrame
    rules: DataFrame
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: WeightFunction,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
    ) -> MixPlan:
        """Compute thresholds for ``budgets``, given as multiples of the word count of ``docs``.

        Size is the number of words delimited by ASCII whitespace, or 0 for null and empty texts.
        Null is treated as its own source. No document is sampled more than ``max_epochs`` times,
        and each source ends up within half a document of its target. Rows with the same ``doc_id``
        and ``text`` share a hash and are sampled together. Sources without words are not sampled.
        """
        size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        sampling_cols = size.cast("long").alias("size"), _hash_draw(seed).alias("draw")
        sizes = materialize(docs.select("doc_id", "source", *sampling_cols))
        sources = materialize(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(weights(sources))
        budgets = tuple(sorted(set(budgets)))
        targets = (
            union_all(
                _allocate_word_budget(sources, budget, max_epochs) for budget in budgets
            )
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("epochs", F.expr("int(words DIV greatest(source_size, 1))"))
            .withColumn("need", F.expr("words - epochs * source_size"))
        )
        thresholds = _compute_sampling_thresholds(sizes, targets)
        rules = skew_join(
            targets, thresholds, ["source", "budget"], "left", null_safe=True
        )
        rules = materialize(rules.fillna({"threshold": 0}).drop("words", "need"))
        return cls(sizes, rules, budgets, seed)

    def decisions(self, budget: float = 1.0) -> DataFrame:
        """Return each planned row's size, source size and target, ``copies`` and sampled words."""
        df = self._with_rule(self.sizes, budget, "rule")
        copies = _count_copies(F.col("rule"), F.col("draw"))
        count_cols = [(copies * F.col("size")).alias("taken"), copies.alias("copies")]
        return df.select(
            "doc_id", "size", "rule.source_size", "rule.target", *count_cols, "source"
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated as many times as it is sampled."""
        rule_col = unique_column_name(docs, "rule")
        copy_col = unique_column_name(docs, "copy")
        repeats = F.array_repeat(
            F.lit(0), _count_copies(F.col(rule_col), _hash_draw(self.seed))
        )
        df = self._with_rule(docs, budget, rule_col)
        return df.withColumn(copy_col, F.explode(repeats)).drop(rule_col, copy_col)

    def _with_rule(self, df: DataFrame, budget: float, name: str) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not {budget}"
            )
        rules = self.rules.filter(F.col("budget") == budget).select(
            F.struct("*").alias(name)
        )
        return df.join(
            broadcast_if_small(rules), F.col("source").eqNullSafe(F.col(name).source)
        )
