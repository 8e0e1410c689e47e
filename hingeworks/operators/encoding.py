"""Encode a record's numeric features, flags and code lists as one feature vector.

The vector has a one-hot block per flag, then a one-hot block per binned numeric feature, then a
mean embedding per list. Missing values are not estimated: a sentinel value puts them in their own
category. Every one-hot block drops its highest category, which is encoded as all zeros.
"""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from hingeworks.functions.categories import (
    bin_lookup_sql,
    one_hot_sql,
    quoted,
    category_index_sql,
)
from hingeworks.functions.vectors import add, nested_literal, argmax
from hingeworks.learning.model import LinearModel
from hingeworks.operators.embeddings import CodeVectors, unpivot_code_lists
from hingeworks.operators.joins import lookup_join
from hingeworks.storage.scratch import stage

_TIE_DECIMALS = 9


@dataclass(frozen=True)
class Recode:
    """A rule that replaces values greater than ``above`` with ``by`` before binning."""

    above: float
    by: float


@dataclass(frozen=True)
class NumericFeature:
    """A numeric column and its bin edges. A value on an edge belongs to the upper bin."""

    name: str
    edges: tuple[float, ...]
    recode: Recode | None = None


@dataclass(frozen=True)
class EncodingConfig:
    """The columns to encode, in block order, and the sentinels for missing values."""

    flags: tuple[str, ...]
    measures: tuple[NumericFeature, ...]
    lists: tuple[str, ...]
    missing_flag: int
    missing_measure: int

    def filled(self) -> dict[str, Column]:
        """Return each flag and numeric feature with null and NaN replaced by its sentinel."""
        filled = {name: self.flag_sql(name) for name in self.flags}
        for feature in self.measures:
            value = quoted(feature.name)
            is_missing = f"isnull({value}) OR isnan({value})"
            filled[feature.name] = f"if({is_missing}, {self.missing_measure}, {value})"
        return _parse_expressions(filled)

    def recoded(self) -> dict[str, Column]:
        """Fill and then recode each numeric feature that has a recode rule."""
        filled = self.filled()
        recodes = {
            feature.name: feature.recode for feature in self.measures if feature.recode
        }
        return {
            name: when(filled[name] > recode.above, recode.by).otherwise(filled[name])
            for name, recode in recodes.items()
        }

    def categories(self) -> dict[str, Column]:
        """Return each block's category: the filled flag, or the bin after filling and recoding."""
        flags = {name: self.flag_sql(name) for name in self.flags}
        bins = {m.name: self.bin_sql(m, range(len(m.edges) + 1)) for m in self.measures}
        return _parse_expressions(flags | bins)

    def negative_flag(self) -> Column:
        """Return the name of the first negative (and so unencodable) flag, or null if none."""
        return _first_matching_name(
            {name: f"{quoted(name)} < 0" for name in self.flags}
        )

    def flag_sql(self, name: str) -> str:
        return f"coalesce({quoted(name)}, {self.missing_flag})"

    def bin_sql(self, feature: NumericFeature, bin_values: Sequence[str | int]) -> str:
        """Build SQL that selects the entry of ``bin_values`` at the feature's bin index."""
        recode = feature.recode and astuple(feature.recode)
        return bin_lookup_sql(
            quoted(feature.name),
            feature.edges,
            bin_values,
            self.missing_measure,
            recode,
        )


@dataclass(frozen=True)
class OneHotLayout:
    """An encoding config together with the one-hot width of each flag."""

    encoding: EncodingConfig
    flag_widths: tuple[int, ...]

    @classmethod
    def fit(cls, df: DataFrame, encoding: EncodingConfig) -> "OneHotLayout":
        """Use each flag's maximum value in ``df`` as its width."""
        max_values_df = df.selectExpr(
            *[f"max({encoding.flag_sql(name)})" for name in encoding.flags]
        )
        return cls(encoding, tuple(value or 0 for value in max_values_df.first()))

    @classmethod
    def of_measures(cls, encoding: EncodingConfig) -> "OneHotLayout":
        """Build a layout of only the numeric feature blocks, which need no fitting."""
        return cls(replace(encoding, flags=()), ())

    @classmethod
    def from_dict(cls, data: dict) -> "OneHotLayout":
        config = data["encoding"]
        numeric_features = tuple(
            NumericFeature(
                spec["name"],
                tuple(spec["edges"]),
                spec["recode"] and Recode(**spec["recode"]),
            )
            for spec in config["measures"]
        )
        sentinels = config["missing_flag"], config["missing_measure"]
        encoding = EncodingConfig(
            tuple(config["flags"]), numeric_features, tuple(config["lists"]), *sentinels
        )
        return cls(encoding, tuple(data["flag_widths"]))

    def to_dict(self) -> dict:
        return asdict(self)

    @property
    def widths(self) -> dict[str, int]:
        """The width of each one-hot block, in order."""
        bins = {feature.name: len(feature.edges) for feature in self.encoding.measures}
        return dict(zip(self.encoding.flags, self.flag_widths, strict=True)) | bins

    @property
    def size(self) -> int:
        return sum(self.widths.values())

    def flag_slots(self) -> dict[str, Column]:
        """Return each flag's one-hot index, or null for the highest or an out-of-range value."""
        return _parse_expressions(
            {
                name: category_index_sql(value, width)
                for name, value, width in self._flags()
            }
        )

    def arrays(self) -> dict[str, Column]:
        """Return each block as a dense one-hot array."""
        blocks = {
            name: one_hot_sql(
                category_index_sql(value, width, otherwise=str(width)), width
            )
            for name, value, width in self._flags()
        }
        for feature in self.encoding.measures:
            width = len(feature.edges)
            bin_values = [one_hot_sql(index, width) for index in range(width + 1)]
            blocks[feature.name] = self.encoding.bin_sql(feature, bin_values)
        return _parse_expressions(blocks)

    def ones(self) -> Column:
        """Return the nonzero indices across all blocks, in ascending order."""
        offsets = dict(zip(self.widths, accumulate(self.widths.values(), initial=0)))
        indices = [
            category_index_sql(value, width, offsets[name], "-1")
            for name, value, width in self._flags()
        ]
        for feature in self.encoding.measures:
            block_indices = range(
                offsets[feature.name], offsets[feature.name] + len(feature.edges)
            )
            indices.append(self.encoding.bin_sql(feature, [*block_indices, -1]))
        return expr(f"array_remove(array({', '.join(indices)}), -1)")

    def unforeseen_flag(self) -> Column:
        """Return the name of the first flag that is negative or above its width, or null if none."""
        return _first_matching_name(
            {
                name: f"{value} NOT BETWEEN 0 AND {width}"
                for name, value, width in self._flags()
            }
        )

    def _flags(self) -> list[tuple[str, str, int]]:
        """Return each flag's name, the SQL for its filled value, and its width."""
        named_widths = zip(self.encoding.flags, self.flag_widths)
        return [
            (name, self.encoding.flag_sql(name), width) for name, width in named_widths
        ]


@dataclass(frozen=True)
class RecordEncoder:
    """A fitted encoder from records to features. Methods take the input's ``key`` columns."""

    layout: OneHotLayout
    vectors: CodeVectors

    @property
    def lists(self) -> tuple[str, ...]:
        return self.layout.encoding.lists

    @property
    def size(self) -> int:
        return self.layout.size + len(self.lists) * self.vectors.dimensions

    def with_embedded(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replace the list columns with ``embedded``, their concatenated mean embeddings.

        Rows are sorted within partitions so that they compress better when written.
        """
        embedded_df = self.vectors.embed(df, self.lists, key, clustered=True)
        return embedded_df.withColumn("embedded", col("embedded.means"))

    def with_features(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replace the list columns with ``features``, the full feature vector as a dense array."""
        features = concat(*self.layout.arrays().values(), "embedded")
        return (
            self.with_embedded(df, key)
            .withColumn("features", features)
            .drop("embedded")
        )

    def with_ml_vectors(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Like ``with_features``, but ``features`` is a dense Spark ML vector."""
        vector = array_to_vector(col("features"))
        return self.with_features(df, key).withColumn("features", vector)


@dataclass(frozen=True)
class RecordScorer:
    """Scores records with a one-vs-rest model without materializing their feature vectors.

    Each margin is computed from the weights of the active one-hot features, plus each list's mean
    of code embeddings that were premultiplied by the weights.
    """

    encoder: RecordEncoder
    linear: LinearModel

    def __post_init__(self):
        if (num_features := self.linear.weights.shape[1]) != self.encoder.size:
            raise ValueError(
                f"the model has {num_features} slots and its encoder {self.encoder.size}"
            )

    def predict(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replace the list columns with ``margins`` and ``predicted_class``.

        A flag value beyond its fitted width is encoded as all zeros.
        """
        embedded_df = self._projected.embed(df, self.encoder.lists, key)
        predicted_class = lit(list(self.linear.classes))[argmax(col("margins"))]
        scored_df = embedded_df.withColumn("margins", self._margins).drop("embedded")
        return scored_df.withColumn("predicted_class", predicted_class)

    def explain(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``contribution`` to the ``predicted_class`` margin per ``key`` and ``block``.

        A row's contributions plus that class's intercept sum to the margin. For a list with a
        known code, ``top_code`` is the largest contributor and ``top_contribution`` its value.
        Ties go to the code that sorts first.
        """
        layout = self.encoder.layout
        lists = self.encoder.lists
        predictions_df = self.predict(df.withColumn("lists", struct(*lists)), key)
        id_cols = [*key, "predicted_class"]
        predictions_df = stage(
            predictions_df.select(*id_cols, *layout.widths, "lists.*"), "predicted"
        )
        list_contributions_df = self._list_contributions(predictions_df, id_cols)
        one_hot_contributions_df = predictions_df.select(
            *id_cols, inline(self._slot_contributions())
        )
        return list_contributions_df.unionByName(
            one_hot_contributions_df, allowMissingColumns=True
        )

    def _slot_contributions(self) -> Column:
        layout = self.encoder.layout
        categories = layout.encoding.categories()
        block_weights = np.hsplit(
            self.linear.weights, list(accumulate(layout.widths.values()))
        )
        blocks = []
        for name, weights in zip(layout.widths, block_weights):
            class_weights = nested_literal(weights.tolist(), "array<array<double>>")[
                self._class_place()
            ]
            weight = zeroifnull(get(class_weights, categories[name]))
            blocks.append(
                struct(lit(name).alias("block"), weight.alias("contribution"))
            )
        return array(*blocks)

    def _list_contributions(
        self, predictions_df: DataFrame, id_cols: Sequence[str]
    ) -> DataFrame:
        projected = self._projected
        codes_df = unpivot_code_lists(
            predictions_df, self.encoder.lists, id_cols
        ).selectExpr(
            *map(quoted, id_cols),
            "list_name",
            "size(codes) AS listed",
            "explode_outer(codes) AS code",
        )
        weighted_df = lookup_join(
            codes_df,
            projected.table,
            ["list_name", "code"],
            id_cols,
            "left",
            projected.size_in_bytes,
        )
        code_contribution = F.sum(
            try_divide(col("embedding")[self._class_place()], "listed")
        )
        sort_key = when(
            isnotnull("part"), struct(-F.round("part", _TIE_DECIMALS), "code")
        )
        return (
            weighted_df.groupBy(*id_cols, "list_name", "code")
            .agg(code_contribution.alias("part"))
            .groupBy(*id_cols, col("list_name").alias("block"))
            .agg(
                zeroifnull(F.sum("part")).alias("contribution"),
                min_by("code", sort_key).alias("top_code"),
                min_by("part", sort_key).alias("top_contribution"),
            )
        )

    def _class_place(self) -> Column:
        classes = lit(list(self.linear.classes))
        return array_position(classes, col("predicted_class")).cast("int") - 1

    @cached_property
    def _projected(self) -> CodeVectors:
        lists = self.encoder.lists
        list_weights = np.hsplit(
            self.linear.weights[:, self.encoder.layout.size :], len(lists)
        )
        return self.encoder.vectors.project(dict(zip(lists, list_weights)))

    @cached_property
    def _margins(self) -> Column:
        layout = self.encoder.layout
        num_classes = len(self.linear.classes)
        one_hot_weights = nested_literal(
            self.linear.weights.T[: layout.size].tolist(), "array<array<double>>"
        )
        offsets = range(0, num_classes * len(self.encoder.lists), num_classes)
        sums = (
            " + ".join(f"embedded.means[{offset + c}]" for offset in offsets)
            for c in range(num_classes)
        )
        intercepts = nested_literal(self.linear.intercepts.tolist(), "array<double>")
        base_margins = add(intercepts, expr(f"array({', '.join(sums)})"))
        return aggregate(
            layout.ones(),
            base_margins,
            lambda acc, index: add(acc, one_hot_weights[index]),
        )


def _parse_expressions(expressions: dict[str, str]) -> dict[str, Column]:
    return {name: expr(sql) for name, sql in expressions.items()}


def _first_matching_name(conditions: dict[str, str]) -> Column:
    return coalesce(
        *[when(expr(condition), name) for name, condition in conditions.items()]
    )
