"""Strict parsing of delimited files from a ``(file_name, line_no, line)`` DataFrame.

Spark's CSV reader tolerates stray and unclosed quotes, so a malformed line can be misread as a
different record. This parser either parses a line exactly or rejects it with a reason.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from hingeworks.functions.categories import quoted
from hingeworks.operators.joins import lookup_join, stage_lookup
from hingeworks.operators.rows import repartition_for_parallelism
from hingeworks.sources.lines import first_lines, scan_lines, stage_with_line_numbers
from hingeworks.storage.scratch import stage

# Ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = "[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_SKIPPED = ""
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}


@dataclass(frozen=True)
class DelimitedFormat:
    """Schema and dialect of a delimited file. Column types must be in ``INFERRED_TYPES``.

    Columns are matched by name in each file, so order is irrelevant and extra columns are ignored.
    ``header_names`` maps schema column names to header names where they differ, and
    ``optional`` columns are null when missing from the header.
    """

    schema: str
    separator: str = ";"
    null_marker: str = "NA"
    optional: tuple[str, ...] = ()
    header_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        fields = StructType.fromDDL(self.schema)
        return {column.name: column.dataType.simpleString() for column in fields}

    def names_in(self, header: Column) -> Column:
        """Split a header line into column names and map them to their schema names."""

        def to_schema_name(raw_name: Column) -> Column:
            unquoted = btrim(raw_name, lit('"'))
            renamed = [
                when(unquoted == source, target)
                for target, source in self.header_names.items()
            ]
            return coalesce(*renamed, unquoted)

        return transform(split(header, re.escape(self.separator)), to_schema_name)


@dataclass(frozen=True)
class ParsedLines:
    """Parse result: typed ``records`` and ``rejected`` raw lines with a ``reason`` column."""

    records: DataFrame
    rejected: DataFrame


def parse_lines(
    lines_df: DataFrame, fmt: DelimitedFormat, required: Sequence[str] = ()
) -> ParsedLines:
    """Parse lines into typed records, skipping empty lines and headers. Other columns are kept.

    Records with a null in any ``required`` column are also rejected. A header missing a
    non-optional column raises ``ValueError``. The result is staged, so lines are parsed only once
    regardless of how often the records are scanned.
    """
    repartitioned_df = repartition_for_parallelism(lines_df, "file_name", "line_no")
    validated_df = _parse_and_validate(
        repartitioned_df, lines_df.filter("line_no = 1"), fmt, required
    )
    return _split_valid_and_rejected(stage(validated_df, "parsed-lines"), fmt)


def parse_files(
    spark: SparkSession,
    path: str,
    fmt: DelimitedFormat,
    description: str = "delimited files",
) -> ParsedLines:
    """Parse a file or directory like ``parse_lines``. Lines are parsed as they are read."""
    scanned_df = scan_lines(spark, path, description)
    validated_df = _parse_and_validate(
        scanned_df, first_lines(scanned_df), fmt, required=()
    )
    return _split_valid_and_rejected(
        stage_with_line_numbers(validated_df, "parsed-lines"), fmt
    )


def infer_types(lines_df: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """Return the narrowest compatible type and the non-empty value count per file and column.

    This shows where inference would silently read a numeric column as a string, which happens if
    it contains a single decimal comma or has no values at all.
    """
    by_column = _cell_type_ranks(lines_df, fmt).groupBy("file_name", "column_name")
    return by_column.agg(
        _widest_type().alias("inferred_type"), count("width").alias("filled")
    )


def infer_schema(lines_df: DataFrame, fmt: DelimitedFormat) -> DelimitedFormat:
    """Return ``fmt`` with all header columns, each given the narrowest type that fits all files.

    Parsing with the result preserves undeclared columns, at the cost of an extra scan.
    """
    by_column = _cell_type_ranks(lines_df, fmt).groupBy("column_name")
    inferred = by_column.agg(_widest_type(), F.min("position")).collect()
    types = {
        name: dtype
        for name, dtype, _ in sorted(inferred, key=lambda row: (row[2], row[0]))
    }
    schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
    return replace(fmt, schema=schema or fmt.schema, optional=tuple(types))


def _with_fields(
    lines_df: DataFrame,
    headers_df: DataFrame,
    fmt: DelimitedFormat,
    declared_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``_header``, its column ``_names``, the indices of ``declared_cols`` as ``_places``, and
    ``_fields``, which is null unless the line has one unquoted or fully quoted field per column.
    """
    headers_df, size_bytes = stage_lookup(
        headers_df.selectExpr("file_name", "line AS _header"), "headers"
    )
    col_indices = transform(
        lit(list(declared_cols)).cast("array<string>"),
        lambda name: array_position("_names", name).cast("int") - 1,
    )
    headers_df = headers_df.withColumn("_names", fmt.names_in(col("_header")))
    if expected_cols := [name for name in declared_cols if name not in fmt.optional]:
        missing_cols = array_except(lit(expected_cols), "_names").alias("absent")
        invalid_headers_df = headers_df.select("file_name", missing_cols).filter(
            "size(absent) > 0"
        )
        for file_name, names in invalid_headers_df.orderBy("file_name").take(1):
            raise ValueError(
                f"the header of {file_name} lacks the columns {', '.join(names)}"
            )

    separator = re.escape(fmt.separator)
    line = col("line")
    field_pattern = f'("[^"]*+"|[^"{separator}]*+){separator}'
    terminated_line = concat(line, lit(fmt.separator))
    is_well_formed = (line != col("_header")) & terminated_line.rlike(
        rf"\A(?:{field_pattern})*+\z"
    )
    fields = when(
        is_well_formed, regexp_extract_all(terminated_line, lit(field_pattern))
    )
    # The name and index arrays add up to four times the size of the header they are derived from.
    headers_df = headers_df.withColumn("_places", col_indices)
    size_bytes = 5 * size_bytes
    return (
        lookup_join(lines_df, headers_df, ["file_name"], ["line"], "left", size_bytes)
        .withColumn("_fields", fields)
        .withColumn(
            "_fields", F.expr("if(size(_fields) = size(_names), _fields, NULL)")
        )
    )


def _parse_field(raw_field: Column, fmt: DelimitedFormat) -> Column:
    """Unquote a field. The null marker and empty fields become null; a quoted empty stays empty."""
    is_null = raw_field.isin("", fmt.null_marker, f'"{fmt.null_marker}"')
    return when(~is_null, btrim(raw_field, lit('"')))


def _parse_and_validate(
    lines_df: DataFrame,
    headers_df: DataFrame,
    fmt: DelimitedFormat,
    required: Sequence[str],
) -> DataFrame:
    """Parse typed values. Invalid and skipped lines get a ``_reason`` and their raw ``_line``."""
    types = fmt.types
    cells = transform("_places", lambda index: _parse_field(get("_fields", index), fmt))
    cell_exprs = {name: f"_cells[{index}]" for index, name in enumerate(types)}
    cast_exprs = {
        name: f"try_cast({cell_exprs[name]} AS {dtype})"
        for name, dtype in types.items()
    }
    numeric_patterns = {
        name: _NUMBER_PATTERNS[dtype]
        for name, dtype in types.items()
        if dtype != "string"
    }
    rules = {
        _SKIPPED: ["line = ''", "line = _header"],
        "no header": ["_header IS NULL"],
        "wrong number of fields or stray quote": ["_fields IS NULL"],
        "malformed number": [
            rf"{cell_exprs[name]} NOT RLIKE r'\A(?:{pattern})?\z'"
            for name, pattern in numeric_patterns.items()
        ],
        "number out of range": [
            f"{cell_exprs[n]} != '' AND {cast_exprs[n]} IS NULL"
            for n in numeric_patterns
        ],
        **{f"no {name}": [f"{cast_exprs[name]} IS NULL"] for name in required},
    }
    reasons = [
        when(F.expr(" OR ".join(checks)), reason)
        for reason, checks in rules.items()
        if checks
    ]
    return (
        _with_fields(lines_df, headers_df, fmt, list(types))
        .withColumn("_cells", cells)
        .withColumn("_reason", coalesce(*reasons))
        .selectExpr(
            *[quoted(name) for name in lines_df.columns if name != "line"],
            *[f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items()],
            "if(_reason IS NULL, NULL, line) AS _line",
            "_reason",
        )
    )


def _split_valid_and_rejected(
    validated_df: DataFrame, fmt: DelimitedFormat
) -> ParsedLines:
    rejected_df = validated_df.filter(col("_reason") != _SKIPPED).drop(*fmt.types)
    return ParsedLines(
        records=validated_df.filter("_reason IS NULL").drop("_line", "_reason"),
        rejected=rejected_df.withColumnsRenamed({"_line": "line", "_reason": "reason"}),
    )


def _cell_type_ranks(lines_df: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """Return the ``INFERRED_TYPES`` index of the narrowest type for each line and column.

    Lines that are not records produce nulls, so files without records still appear in the output.
    """
    cell = col("cell")
    int_rank, bigint_rank, double_rank, string_rank = range(len(INFERRED_TYPES))
    integral_rank = (
        when(cell.try_cast("int").isNotNull(), int_rank)
        .when(cell.try_cast("bigint").isNotNull(), bigint_rank)
        .otherwise(double_rank)
    )
    type_rank = (
        when(cell.rlike(rf"\A{_INTEGER_PATTERN}\z"), integral_rank)
        .when(cell.rlike(rf"\A{_DECIMAL_PATTERN}\z"), double_rank)
        .when(cell != "", string_rank)
    )
    return (
        _with_fields(
            repartition_for_parallelism(lines_df, "file_name", "line_no"),
            lines_df.filter("line_no = 1"),
            fmt,
        )
        .select(
            "file_name",
            "_fields",
            posexplode("_names").alias("position", "column_name"),
        )
        .withColumn("cell", _parse_field(get("_fields", "position"), fmt))
        .select("file_name", "position", "column_name", type_rank.alias("width"))
    )


def _widest_type() -> Column:
    return coalesce(get(lit(list(INFERRED_TYPES)), F.max("width")), lit("string"))
