"""Mix sources to target weights with exact word counts, using only Spark SQL functions.

Each source gets a word budget, filled with as many full epochs as fit plus one partial epoch in
pseudorandom hash order. Distributed prefix sums over a narrow projection find the cutoff key for
the partial epoch. Documents are then filtered against their source's cutoff, so the text itself
is never sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hingeworks.llm.ordering import with_running_aggregates
from hingeworks.llm.texts import WHITESPACE_CHARS, WORD_PATTERN
from hingeworks.operators.joins import lookup_join, stage_lookup
from hingeworks.operators.rows import unique_column_name
from hingeworks.storage.scratch import stage


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings and the names of the document key, source and text columns.

    The mixture has ``share`` times the input word count. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the other sources by weight.

    ``weights`` has ``source`` and ``weight`` columns. Null is a valid source, and sources without
    a positive weight contribute nothing. Null and blank texts count as zero words. Rows with the
    same key and text are treated identically: at the cutoff they split the remaining budget evenly,
    rounding down. The result depends on ``seed``, but not on row order or partitioning.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    key: str = "doc_id"
    source: str = "source"
    text: str = "text"

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row's key, source, ``size``, ``source_size``, ``target`` and ``taken``.

        The last four are word counts. Per source, ``taken`` sums to the rounded ``target``.
        """
        sizes = self._sizes(docs)
        with_cutoffs = self._with_cuts(sizes, sizes, weights, "group", "draw", "cut")
        cutoff, size = col("cut"), col("size")
        partial_epoch_words = (
            when(col("draw") < cutoff["draw"], size)
            .when(col("draw") == cutoff["draw"], least(size, cutoff["words"]))
            .otherwise(0)
        )
        return with_cutoffs.select(
            col("key").alias(self.key),
            col("source").alias(self.source),
            size,
            cutoff["source_size"].alias("source_size"),
            cutoff["target"].alias("target"),
            (cutoff["epochs"] * size + partial_epoch_words).alias("taken"),
        )

    def mix(
        self, docs: DataFrame, weights: DataFrame, epoch: str = "epoch"
    ) -> DataFrame:
        """Build the mixture, emitting each row once per zero-based ``epoch`` that samples it.

        The document at the cutoff is truncated to fit the word budget. All columns are preserved,
        except that an existing ``epoch`` column is replaced. Empty input returns an empty result.
        """
        group_col, hash_col, cutoff_col = (
            unique_column_name(docs, name) for name in ("_group", "_draw", "_cut")
        )
        keyed = docs.withColumns(
            {group_col: _source_join_key(self.source), hash_col: self._draw()}
        )
        with_cutoffs = self._with_cuts(
            keyed, self._sizes(docs), weights, group_col, hash_col, cutoff_col
        )
        cutoff, text = col(cutoff_col), col(self.text)
        at_cutoff = (col(hash_col) == cutoff["draw"]) & (cutoff["words"] > 0)
        copies = cutoff["epochs"] + when(
            (col(hash_col) < cutoff["draw"]) | at_cutoff, 1
        ).otherwise(0)
        words = split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
        truncated = array_join(F.slice(words, 1, cutoff["words"].cast("int")), "")
        should_truncate = at_cutoff & (col(epoch) == cutoff["epochs"])
        return (
            with_cutoffs.filter((copies > 0) & text.rlike(WORD_PATTERN))
            .withColumn(epoch, explode(sequence(lit(0), copies.cast("int") - 1)))
            .withColumn(self.text, when(should_truncate, truncated).otherwise(text))
            .drop(group_col, hash_col, cutoff_col)
        )

    def _draw(self) -> Column:
        return xxhash64(lit(self.seed), self.key, self.text)

    def _sizes(self, docs: DataFrame) -> DataFrame:
        word_count = zeroifnull(regexp_count(self.text, lit(WORD_PATTERN)))
        sizes = docs.select(
            col(self.key).alias("key"),
            col(self.source).alias("source"),
            _source_join_key(self.source).alias("group"),
            self._draw().alias("draw"),
            word_count.cast("long").alias("size"),
        )
        return stage(sizes, "sizes")

    def _with_cuts(
        self,
        df: DataFrame,
        sizes: DataFrame,
        weights: DataFrame,
        group_col: str,
        hash_col: str,
        cutoff_col: str,
    ) -> DataFrame:
        """Join each row to its source's budget and cutoff (``draw`` hash and ``words`` limit)."""
        budgets, budget_bytes = stage_lookup(self._budgets(sizes, weights), "budgets")
        hash_sizes = sizes.groupBy("group", "draw").agg(
            F.sum("size").alias("size"), count("*").alias("copies")
        )
        prefix_sums = with_running_aggregates(
            hash_sizes, ["group"], ["draw"], F.sum, before=col("size")
        )
        boundaries = (
            lookup_join(
                prefix_sums, budgets, ["group"], ["draw"], "inner", budget_bytes
            )
            .withColumn("room", col("remainder") - zeroifnull("before"))
            .filter("room >= 0 AND room < size")
            .select("group", "draw", expr("room DIV copies AS words"))
        )
        cutoffs, cutoff_bytes = stage_lookup(
            budgets.join(boundaries, "group", "left"), "cuts"
        )
        lookup = cutoffs.select(
            col("group").alias(group_col),
            struct(*cutoffs.columns[1:]).alias(cutoff_col),
        )
        return lookup_join(df, lookup, [group_col], [hash_col], "inner", cutoff_bytes)

    def _budgets(self, sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target: its weight times a shared scale, capped at its supply.

        The scale is found by water-filling. Sources are ordered by supply / weight, and each gives
        a candidate scale assuming only the preceding sources are exhausted. The maximum is used.
        """
        weight = col("weight").cast("double")
        valid_weights = (
            weights.filter((weight > 0) & (weight < float("inf")))
            .groupBy(_source_join_key("source").alias("group"))
            .agg(F.max(weight).alias("weight"))
        )
        sources = stage(
            sizes.groupBy("group")
            .agg(F.sum("size").alias("source_size"))
            .join(valid_weights, "group", "left")
            .withColumn("supply", col("source_size") * self.max_epochs),
            "sources",
        )
        total_words, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        scale = 0.0
        if total_weight:
            weighted = sources.filter("weight > 0").withColumn(
                "lasts", expr("supply / weight")
            )
            prefix_sums = with_running_aggregates(
                weighted,
                [],
                ["lasts", "group"],
                F.sum,
                given=col("supply"),
                out=col("weight"),
            )
            remaining = total_words * self.share - zeroifnull("given")
            scale = prefix_sums.agg(
                F.max(try_divide(remaining, total_weight - zeroifnull("out")))
            )
            scale = scale.first()[0]
        target = least(zeroifnull("weight") * scale, col("supply").cast("double"))
        return (
            sources.withColumns(
                {"target": target, "budget": F.round(target).cast("long")}
            )
            .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
            .withColumn("remainder", expr("budget - epochs * source_size"))
            .select("group", "source_size", "target", "epochs", "remainder")
        )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(
        col(source).alias("source"), _source_join_key(source).alias("group")
    ).distinct()
    ranked = with_running_aggregates(sources, [], ["group"], F.sum, place=lit(1))
    weight_idx = (zeroifnull("place") % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in cycle])[weight_idx].alias("weight")
    )


def _source_join_key(source: str) -> Column:
    """Build a non-null join key for the source column that sorts the null source last."""
    return coalesce(concat(lit("0"), col(source).cast("string")), lit("1"))
