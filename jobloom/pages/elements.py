"""Parse a DataFrame's ``html`` column into element arrays, and access them with Spark column expressions."""

import sys
from collections.abc import Iterator, Mapping
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jobloom.pages import markup
from jobloom.pages.markup import Pick, pick_elements
from jobloom.session import configure_arrow_batch_size

# Pickle this module and the HTML parser by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(markup)

# Limit memory use: parsed pages take several times their raw size, and even an empty page has per-row overhead.
_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256

Picks = dict[str, Pick]


def _element_array_type(pick: Pick) -> ArrayType:
    base_fields = [
        StructField("lines", StringType()),
        StructField("attribute", StringType()),
    ]
    return ArrayType(
        StructType(
            base_fields
            + [
                StructField(name, _element_array_type(child))
                for name, child in pick.inside.items()
            ]
        )
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of any size into chunks of about 1 MiB of HTML, keeping each page intact."""
    for batch in batches:
        row_sizes = (
            np.array([len(page.as_py() or b"") for page in batch["html"]], np.int64)
            + _ROW_BYTES
        )
        _, starts, lengths = np.unique(
            row_sizes.cumsum() // _CHUNK_BYTES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


def _offsets(values: list) -> pa.Buffer:
    return pa.py_buffer(np.fromiter(accumulate(map(len, values), initial=0), np.int32))


def _to_arrow(values: list, arrow_type: pa.DataType) -> pa.Array:
    """Build an Arrow array of lists, structs or strings. Only strings can be null.

    Equivalent to ``pa.array``, but avoids its pandas import, which uses more memory per worker than the pages do.
    """
    if pa.types.is_list(arrow_type):
        elements = _to_arrow(list(chain.from_iterable(values)), arrow_type.value_type)
        return pa.Array.from_buffers(
            arrow_type, len(values), [None, _offsets(values)], children=[elements]
        )
    if pa.types.is_struct(arrow_type):
        field_arrays = [
            _to_arrow([element[field.name] for element in values], field.type)
            for field in arrow_type
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=list(arrow_type))
    encoded_texts = [(text or "").encode() for text in values]
    validity_bitmap = np.packbits(
        np.array([text is not None for text in values], bool), bitorder="little"
    )
    buffers = [
        pa.py_buffer(validity_bitmap),
        _offsets(encoded_texts),
        pa.py_buffer(b"".join(encoded_texts)),
    ]
    return pa.Array.from_buffers(arrow_type, len(values), buffers)


def read_elements(
    pages: DataFrame, picks_by_portal: Mapping[str, Picks], others: Picks | None = None
) -> DataFrame:
    """Replace ``html`` with one array column per pick for the row's portal, using ``others`` for unlisted portals.

    Each page is parsed once regardless of the number of picks, in small Arrow batches and without a shuffle. All
    other columns of ``pages`` are also serialized to the Python worker, so select only those that are needed.
    """
    configure_arrow_batch_size(pages.sparkSession)
    picks_by_portal, others = dict(picks_by_portal), others or {}
    spark_types = {
        name: _element_array_type(pick)
        for picks in (*picks_by_portal.values(), others)
        for name, pick in picks.items()
    }
    arrow_types = {
        name: to_arrow_type(data_type) for name, data_type in spark_types.items()
    }
    schema = StructType(
        [field for field in pages.schema if field.name != "html"]
        + [StructField(*item) for item in spark_types.items()]
    )

    def parse_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(chunk["html"], chunk["portal"].to_pylist())
        parsed_pages = [
            pick_elements(source.as_py(), picks_by_portal.get(portal, others))
            for source, portal in rows
        ]
        chunk = chunk.drop_columns("html")
        for name, arrow_type in arrow_types.items():
            chunk = chunk.append_column(
                name,
                _to_arrow([page.get(name, []) for page in parsed_pages], arrow_type),
            )
        return chunk

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use one call per chunk so its Python objects are freed before the next chunk is parsed.
        return map(parse_chunk, _split_batches(batches))

    return pages.withColumn("html", F.col("html").cast("binary")).mapInArrow(
        parse_batches, schema
    )


def _elements(elements: Column | str) -> Column:
    return F.col(elements) if isinstance(elements, str) else elements


def as_text(lines: Column) -> Column:
    """Replace the newlines in an element's text with spaces."""
    return F.replace(lines, F.lit("\n"), F.lit(" "))


def first_lines(elements: Column | str) -> Column:
    """Return the first non-empty element text, preserving newlines."""
    return F.get(F.array_compact(_elements(elements).lines), 0)


def first_text(elements: Column | str) -> Column:
    """Return the first non-empty element text as a single line."""
    return as_text(first_lines(elements))


def all_texts(elements: Column | str) -> Column:
    """Return each element's text as a single line, skipping elements without text."""
    return F.transform(F.array_compact(_elements(elements).lines), as_text)


def first_attribute(elements: Column | str) -> Column:
    """Return the extracted attribute value of the first element."""
    return F.get(_elements(elements), 0).attribute


def is_present(elements: Column | str) -> Column:
    """Check whether any element matched, with or without text."""
    return F.size(elements) > 0
