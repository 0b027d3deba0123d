"""Arrow helpers that run inside tasks, on single Parquet files that are given by their bytes or their URI.

The module needs only pyarrow and travels with the tasks, so executors need not have this package.
"""

import io
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAGIC = b"PAR1"
# What pyarrow raises for damaged bytes.
_DAMAGE = (OSError, ValueError, NotImplementedError)

_DESCRIPTION = pa.struct(
    [("n_rows", pa.int64()), ("types", pa.map_(pa.string(), pa.string()))]
)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
_MICROS_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1}
_ROWS_PER_BATCH = 50_000


class _ErrorTrackingFile(io.RawIOBase):
    """A stored file that remembers a failure of its storage, which pyarrow would report like damaged bytes."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._size = source.size()
        self._position = 0
        self.failure: OSError | None = None

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def read(self, size: int = -1) -> bytes:
        left = self._size - self._position
        if not 0 < left <= self._size:
            return b""
        try:
            content = self._source.read_at(
                left if size < 0 else min(size, left), self._position
            )
        except OSError as error:
            self.failure = error
            raise
        self._position += len(content)
        return content


@contextmanager
def _open_source(file: pa.Scalar) -> Iterator[pa.NativeFile]:
    """A file that is given by its bytes or by its URI. If its storage fails, so does the task, to be retried."""
    if isinstance(file, (pa.StringScalar, pa.LargeStringScalar)):
        scheme, _, place = file.as_py().partition(":")
        system, path = FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(place, safe='/:@')}"
        )
        with system.open_input_file(path) as source:
            stored = _ErrorTrackingFile(source)
            yield pa.PythonFile(stored, mode="r")
            if stored.failure:
                raise stored.failure
    else:
        yield pa.BufferReader(file.as_buffer())


def _open_and_validate(source: pa.NativeFile) -> pq.ParquetFile:
    """Open a file and decode all of it for trial, in pieces. This alone decides whether a file is readable."""
    file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
    if source.read_at(len(_MAGIC), 0) != _MAGIC:
        raise ValueError("The start of the file is missing.")
    n_rows = sum(
        len(piece) for piece in file.iter_batches(_ROWS_PER_BATCH, use_threads=False)
    )
    if file.schema_arrow.names and n_rows != file.metadata.num_rows:
        raise ValueError("The file does not hold the rows that its footer counts.")
    return file


def describe_files(files: pa.Array) -> pa.Array:
    """For each file its row count and its lower-case columns with their types, or null if it is not whole."""

    def describe(given: pa.Scalar) -> dict | None:
        with _open_source(given) as source:
            try:
                file = _open_and_validate(source)
            except _DAMAGE:
                return None
            types = {
                field.name.lower(): _type_name(field.type)
                for field in reversed(list(file.schema_arrow))
            }
            return {"n_rows": file.metadata.num_rows, "types": types}

    return pa.array(map(describe, files), _DESCRIPTION)


def decode_files(
    files: Iterator[pa.RecordBatch], columns: Mapping[str, str], times: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The rows of files in the declared columns, then ``<time>_text`` per time, ``file_path`` and ``fault``.

    The last column of ``files`` gives each file. An unreadable one gives one row with a fault.
    Small files of one schema are converted together.
    """
    waiting: dict[pa.Schema, list] = {}
    n_waiting = 0
    for batch in files:
        for path, given in zip(batch["file_path"].to_pylist(), batch.columns[-1]):
            for piece, fault in _read_file(given, columns):
                waiting.setdefault(piece.schema, []).append((piece, path, fault))
                n_waiting += piece.num_rows
                if n_waiting >= _ROWS_PER_BATCH:
                    yield from _flush_batches(waiting, columns, times)
                    n_waiting = 0
    yield from _flush_batches(waiting, columns, times)


def _read_file(
    given: pa.Scalar, columns: Mapping[str, str]
) -> Iterator[tuple[pa.RecordBatch, str | None]]:
    """The rows of a file in pieces, or one row with its fault. A damaged file gives none of its own rows."""
    with _open_source(given) as source:
        try:
            file = _open_and_validate(source)
        except _DAMAGE as error:
            yield pa.record_batch({"unreadable": [None]}), str(error)
            return
        wanted = [name for name in file.schema_arrow.names if name.lower() in columns]
        for piece in file.iter_batches(
            _ROWS_PER_BATCH, columns=wanted or None, use_threads=False
        ):
            yield piece.replace_schema_metadata(), None


def _flush_batches(
    waiting: dict, columns: Mapping[str, str], times: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    while waiting:
        pieces, paths, faults = zip(*waiting.popitem()[1])
        table = pa.Table.from_batches(pieces)
        found = {
            name.lower(): _to_plain_array(values)
            for name, values in reversed(list(zip(table.column_names, table)))
        }
        absent = pa.nulls(table.num_rows)
        result = {
            name: _cast_array(found.get(name, absent), kind)
            for name, kind in columns.items()
        }
        for name in times:
            values = found.get(name, absent)
            result[f"{name}_text"] = (
                values if _type_name(values.type) == "string" else absent
            ).cast(pa.string())
        file_of_row = pa.concat_arrays(
            [pa.repeat(at, piece.num_rows) for at, piece in enumerate(pieces)]
        )
        result["file_path"] = pa.array(paths).take(file_of_row)
        result["fault"] = pa.array(faults, pa.string()).take(file_of_row)
        yield from pa.table(result).to_batches(_ROWS_PER_BATCH)


def _to_plain_array(values: pa.ChunkedArray) -> pa.Array:
    if pa.types.is_dictionary(values.type):
        values = values.cast(values.type.value_type)
    return values.combine_chunks()


def _cast_array(values: pa.Array, kind: str) -> pa.Array:
    target, found = _ARROW_TYPES[kind], values.type
    is_number = (
        pa.types.is_integer(found)
        or pa.types.is_floating(found)
        or pa.types.is_decimal(found)
    )
    if found == target:
        return values
    if pa.types.is_timestamp(found) and kind == "bigint":
        return _to_micros(values)
    if is_number and kind in ("int", "bigint"):
        return _safe_cast_integer(values, target, 2 ** (target.bit_width - 1))
    if is_number or kind == _type_name(found):
        return values.cast(target, safe=False)
    return pa.nulls(len(values), target)


def _safe_cast_integer(numbers: pa.Array, target: pa.DataType, limit: int) -> pa.Array:
    """The numbers that are whole and lie in ``[-limit, limit)``; the others become null."""
    if pa.types.is_signed_integer(numbers.type):
        fits = pc.and_(
            pc.greater_equal(numbers, -limit), pc.less_equal(numbers, limit - 1)
        )
    else:
        size = numbers.cast(pa.float64(), safe=False)
        in_range = pc.and_(
            pc.greater_equal(size, float(-limit)), pc.less(size, float(limit))
        )
        fits = pc.and_(in_range, pc.equal(pc.floor(size), size))
    return pc.if_else(fits, numbers, None).cast(target, safe=False)


def _to_micros(timestamps: pa.Array) -> pa.Array:
    ticks = timestamps.cast(pa.int64())
    unit = timestamps.type.unit
    if unit == "ns":
        return pc.divide(pc.round_to_multiple(ticks, 1_000, round_mode="down"), 1_000)
    return pc.multiply(
        _safe_cast_integer(ticks, pa.int64(), 2**63 // _MICROS_PER_UNIT[unit]),
        _MICROS_PER_UNIT[unit],
    )


def _type_name(found: pa.DataType) -> str:
    if pa.types.is_dictionary(found):
        return _type_name(found.value_type)
    if pa.types.is_timestamp(found):
        return "timestamp"
    if pa.types.is_large_string(found) or pa.types.is_string_view(found):
        return "string"
    return next(
        (name for name, known in _ARROW_TYPES.items() if found == known), "other"
    )
