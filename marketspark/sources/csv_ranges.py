"""Executor-side parsing of the lines in byte ranges of CSV files.

Whether a line feed ends a record depends on the preceding quotes. An even-length run of quotes
leaves the quote state unchanged. An odd-length run toggles the state if it follows a delimiter, and
otherwise resets it to unquoted. The state at each byte is therefore a running parity, which can be
vectorized.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, count, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One row per line. ``start`` is its range's offset; ``is_split`` marks files with multiple ranges.
LINES_SCHEMA = "path string, start long, is_split boolean, line binary"
# The ``rest_*`` columns hold a range's trailing partial record, assuming the range starts outside
# or inside quotes. They are null if the range lies entirely within one record. Only the first range
# of a file has a header.
RANGE_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "rest_from_outside": pa.binary(),
        "rest_from_inside": pa.binary(),
        "header": pa.binary(),
        "columns": pa.list_(pa.string()),
    }
)
# Value counts over one batch of a file's records, for the column at position ``place``.
COUNTS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "column_name": pa.string(),
        "place": pa.int32(),
        "counts": pa.list_(pa.struct({"values": pa.string(), "counts": pa.int64()})),
    }
)
# File name prefix for copies of hidden files, which Spark would otherwise skip.
HIDDEN_FILE_PREFIX = "hidden="

_QUOTE, _COMMA, _RETURN, _FEED = b'",\r\n'

# Maps (path, 0) to a split file's header, and (path, start) of a later range to the partial record
# carried over from the previous range, if any.
RangePrefixes = Mapping[tuple[str, int], bytes]


def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one ``RANGE_SCAN_SCHEMA`` row for each range in the ``LINES_SCHEMA`` batches."""
    for (path, start, _), chunks in _iter_ranges(batches):
        splitters, header = (_RecordSplitter(), _RecordSplitter(inside=start > 0)), b""
        for chunk in chunks:
            complete_records, _ = (splitter.records(chunk) for splitter in splitters)
            header = header or (
                b"" if start else _split_first_record(complete_records)[0]
            )
        row = (
            path,
            start,
            *(splitter.rest for splitter in splitters),
            header,
            _column_names(header),
        )
        yield pa.record_batch([[value] for value in row], schema=RANGE_SCAN_SCHEMA)


def read_fields(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], prefixes: RangePrefixes
) -> Iterator[pa.RecordBatch]:
    """Yield ``columns``, followed by the source file, for each record that ends in these ranges."""
    for source, positions, records in _tables(batches, prefixes):
        arrays = [
            records.column(positions.get(column, len(positions))) for column in columns
        ]
        arrays.append(pa.repeat(source, len(records.widths)))
        yield pa.record_batch(arrays, positional_column_names(len(arrays)))


def count_values(
    batches: Iterable[pa.RecordBatch], prefixes: RangePrefixes
) -> Iterator[pa.RecordBatch]:
    """Yield ``COUNTS_SCHEMA`` rows for every column of the records that end in these ranges."""
    for source, positions, records in _tables(batches, prefixes):
        counts = [
            records.column(position).value_counts() for position in positions.values()
        ]
        offsets = np.cumsum([0, *map(len, counts)])
        count_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(counts))
        metadata = [source] * len(positions), list(positions), list(positions.values())
        yield pa.record_batch([*metadata, count_lists], schema=COUNTS_SCHEMA)


def positional_column_names(n_fields: int) -> list[str]:
    """Return positional column names that, unlike header names, are safe in any expression."""
    return [f"field_{index}" for index in range(n_fields)]


class _QuoteRuns:
    """Runs of consecutive quotes in complete lines, which may start ``inside`` a quoted field."""

    def __init__(self, data: np.ndarray, inside: bool):
        self._places = np.flatnonzero(data == _QUOTE)
        self._firsts = np.flatnonzero(np.diff(self._places, prepend=-2) > 1)
        self._lengths = np.diff(self._firsts, append=len(self._places))
        self._starts = self._places[self._firsts]
        self._leads = np.isin(data[self._starts - 1], (_COMMA, _FEED))
        is_odd = self._lengths % 2 == 1
        toggles = np.cumsum(np.append(inside, is_odd & self._leads))
        toggles_at_reset = np.maximum.accumulate(
            toggles * np.append(False, is_odd & ~self._leads)
        )
        self._open_before = (toggles - toggles_at_reset) % 2 == 1

    def outside(self, mask: np.ndarray) -> np.ndarray:
        """Return the positions selected by ``mask`` that are outside quoted fields."""
        positions = np.flatnonzero(mask)
        return positions[~self._open_before[np.searchsorted(self._starts, positions)]]

    def markup(self) -> np.ndarray:
        """Return the positions of quotes that open or close a field, or escape another quote."""
        is_open = self._open_before[:-1]
        n_markup = (
            np.where(is_open, self._lengths + 1, (self._lengths + 2) * self._leads) // 2
        )
        ends = np.repeat(self._firsts + n_markup, self._lengths)
        return self._places[np.arange(len(ends)) < ends]


class _Records(NamedTuple):
    """A flat array of parsed ``fields``, with each record's first field index and field count."""

    fields: pa.Array
    firsts: np.ndarray
    widths: np.ndarray

    def column(self, position: int) -> pa.Array:
        return self.fields.take(
            pa.array(self.firsts + position, mask=self.widths <= position)
        )


class _RecordSplitter:
    """Splits lines into complete records and buffers the trailing partial record in ``rest``.

    ``rest`` is None while reading a record that started in an earlier range.
    """

    def __init__(self, inside: bool = False):
        self.rest = None if inside else bytearray()

    def records(self, chunk: bytes) -> bytes:
        record_ends = _find_record_ends(chunk, inside=self.rest != b"")
        complete_records = b""
        boundary = record_ends[-1] if len(record_ends) else 0
        if boundary:
            complete_records, self.rest = (
                bytes(self.rest or b"") + chunk[:boundary],
                bytearray(),
            )
        if self.rest is not None:
            self.rest += chunk[boundary:]
        return complete_records


def _tables(
    batches: Iterable[pa.RecordBatch], prefixes: RangePrefixes
) -> Iterator[tuple[str, dict[str, int], _Records]]:
    """Parse the ranges in chunks, yielding the source file, column positions and records of each."""
    for (path, start, is_split), chunks in _iter_ranges(batches):
        folder, name = map(unquote, path.split("/")[-2:])
        source, splitter, header = (
            f"{folder}/{name.removeprefix(HIDDEN_FILE_PREFIX)}",
            _RecordSplitter(),
            b"",
        )
        prefix_chunks = [
            prefixes.get((path, offset), b"") for offset in (0, start) if start
        ]
        for complete_records in map(splitter.records, chain(prefix_chunks, chunks)):
            if not header:
                header, complete_records = _split_first_record(complete_records)
                positions = {
                    name: position
                    for position, name in enumerate(_column_names(header))
                }
            records = _split_fields(complete_records, header.endswith(b"\r\n"))
            if records.widths.max(initial=0) > len(positions):
                first_field = records.column(0)[records.widths.argmax()]
                raise ValueError(
                    f"surplus fields in {source}, record starting with {first_field}"
                )
            if header:
                yield source, positions, records
        if splitter.rest and not is_split:
            raise ValueError(f"a quote in {source} is never closed")


def _iter_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield each range's ``(path, start, is_split)`` key and an iterator over its text chunks."""

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bytes]]:
        *keys, lines = batch.columns
        key_changed = np.logical_or(
            *(pc.not_equal(key[1:], key[:-1]) for key in keys[:2])
        )
        offsets = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
        )
        for offset, chunk in zip(offsets, chunks):
            yield tuple(key[offset].as_py() for key in keys), chunk.as_py() + b"\n"

    for key, group in groupby(
        chain.from_iterable(map(iter_chunks, batches)), itemgetter(0)
    ):
        yield key, map(itemgetter(1), group)


def _find_record_ends(chunk: bytes, inside: bool = False) -> np.ndarray:
    data = np.frombuffer(chunk, np.uint8)
    return _QuoteRuns(data, inside).outside(data == _FEED) + 1


def _split_first_record(records: bytes) -> tuple[bytes, bytes]:
    """Return the first non-blank record and the remaining records."""
    records = records.lstrip(b"\r\n")
    boundary = _find_record_ends(records)[0] if records else 0
    return records[:boundary], records[boundary:]


def _split_fields(records: bytes, with_returns: bool) -> _Records:
    data = np.frombuffer(records.decode(errors="replace").encode(), np.uint8)
    quotes = _QuoteRuns(data, inside=False)
    ends = quotes.outside((data == _COMMA) | (data == _FEED))
    last_fields = np.flatnonzero(data[ends] == _FEED)
    cr_positions = (
        ends[last_fields][with_returns & (data[ends[last_fields] - 1] == _RETURN)] - 1
    )
    markup = np.append(quotes.markup(), cr_positions)
    n_markup = np.bincount(np.searchsorted(ends, markup), minlength=len(ends)).cumsum()
    offsets = np.append(0, ends - np.arange(len(ends)) - n_markup).astype(np.int32)
    content = np.delete(data, np.append(ends, markup))
    fields = pa.StringArray.from_buffers(
        len(ends), pa.py_buffer(offsets), pa.py_buffer(content)
    )
    field_counts = np.diff(last_fields, prepend=-1)
    return _Records(fields, last_fields + 1 - field_counts, field_counts)


def _column_names(header: bytes) -> list[str]:
    """Parse column names from a header, giving duplicates the first unused suffix .1, .2, etc."""
    raw_names = _split_fields(header, with_returns=True).fields.to_pylist()
    unique_names = {}
    used_names = set(raw_names)
    for name in raw_names:
        if name in unique_names:
            name = next(
                candidate
                for n in count(1)
                if (candidate := f"{name}.{n}") not in used_names
            )
            used_names.add(name)
        unique_names[name] = None
    return list(unique_names)
