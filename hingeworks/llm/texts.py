"""Tokenize texts and apply vectorized functions to a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hingeworks.llm import segments
from hingeworks.operators.rows import unique_column_name

# Words are delimited by ASCII whitespace.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Vectorized code needs about 30 times the chunk size in memory, on top of the executor heap.
CHUNK_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded."""

    lengths: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def text_or_empty(text_col: str) -> Column:
    """Return ``text_col``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null ``texts`` into words, lowercasing ASCII letters."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    nonempty = pc.binary_length(tokens).to_numpy() > 0
    lengths = segments.sums(nonempty, token_lists.value_lengths().to_numpy())
    encoded = tokens.filter(nonempty).dictionary_encode()
    return TokenizedTexts(lengths, encoded.indices.to_numpy(), encoded.dictionary)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, so memory use scales with ``max_bytes`` or the longest text."""
    for chunk_slice in segments.slice_by_size(
        pc.binary_length(texts).to_numpy(), max_bytes
    ):
        yield texts[chunk_slice]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    compute_fn: Callable[[pa.Array], Sequence],
    chunk_fn: Callable[[pa.Array], Iterator[pa.Array]] = chunks,
) -> DataFrame:
    """Add or replace the columns declared in ``schema_ddl``, computing them in an Arrow UDF.

    ``chunk_fn`` splits ``input_col`` into chunks, and ``compute_fn`` returns one array per field
    for each chunk. Only ``input_col`` is serialized to Python, and there is no shuffle.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def cast_to_field_type(values, arrow_field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return (
            values.cast(arrow_field.type)
            if is_arrow
            else pa.array(values, arrow_field.type)
        )

    @arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            with returning_memory():
                for chunk in chunk_fn(batch):
                    columns = list(
                        map(cast_to_field_type, compute_fn(chunk), arrow_fields)
                    )
                    yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Prevent the optimizer from re-evaluating the UDF in downstream filters on its result.
    compute_udf = compute_batches.asNondeterministic()
    result_col = unique_column_name(df, "_results")
    output_cols = {field: col(result_col)[field] for field in schema.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )


@contextmanager
def returning_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory on exit.

    Otherwise each allocator retains its peak memory for the lifetime of the worker, on top of the
    executor heap.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        system_pool.release_unused()
