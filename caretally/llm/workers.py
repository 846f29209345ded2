"""Shared helpers for operators that run Python on the executors."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from caretally.filesystem import Folder
from caretally.llm.tables import select_texts
from caretally.runtime import new_scratch_path

RaggedArray = tuple[np.ndarray, np.ndarray]

# Keep batches small: intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 4 << 20
_ROW_BYTES = 64

_LIBRARY = __name__.partition(".")[0]
_contexts_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so that current and future executors can import it without having it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files(_LIBRARY), _LIBRARY):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark))
    name = f"{folder.root.rpartition('/')[2]}.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    context.addPyFile(folder.path(name))
    _contexts_with_library.add(context)


def prepare_texts_for_python(docs: DataFrame) -> DataFrame:
    """Ship the library and select ``doc_id`` and ``text`` for Python workers, replacing invalid UTF-8 with U+FFFD."""
    ship_library(docs.sparkSession)
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by size, ending each batch with the row that brings it to at least ``SLICE_BYTES``."""
    buffered, remaining_bytes = [], SLICE_BYTES
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        while (
            stop := int(np.searchsorted(np.cumsum(row_sizes), remaining_bytes)) + 1
        ) <= len(batch):
            yield pa.concat_batches([*buffered, batch.slice(0, stop)])
            batch = batch.slice(stop)
            row_sizes = row_sizes[stop:]
            buffered = []
            remaining_bytes = SLICE_BYTES
        if len(batch):
            buffered = [*buffered, batch]
            remaining_bytes = remaining_bytes - row_sizes.sum()
    if buffered:
        yield pa.concat_batches(buffered)


def to_utf8_buffers(texts: pa.Array) -> RaggedArray:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
