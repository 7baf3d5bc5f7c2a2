"""SentencePiece encoding and decoding of whole text columns.

In a model whose pieces hold the white-space marker only at their start, no
piece crosses from a word into the next marker.  Each distinct marked word is
then segmented once and the ids are joined back by position.  A model with
pieces that do cross is rejected.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.chunks import ChunkTable
from starloom.llm.textbuf import slices

MARKER = "▁"
CHUNKED_BYTES = 1 << 19


@lru_cache(maxsize=2)
def _processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _table(model: bytes) -> ChunkTable:
    sp = _processor(model)

    def encode(chunk: str, opening: bool) -> bytes:
        # The library puts a marker before what it encodes: a text's own, or in place of a later chunk's first.
        if not opening and len(chunk) == 1:
            return array("i", [sp.piece_to_id(MARKER)]).tobytes()
        return array("i", sp.encode(chunk if opening else chunk[1:])).tobytes()

    return ChunkTable(" " + MARKER, encode, keep=200_000)


def check_model(model: bytes) -> None:
    """Raise unless words can be segmented apart: pieces hold markers only at
    their start, and the model adds one marker before a text and changes
    nothing else."""
    sp = _processor(model)
    crossing = [p for p in map(sp.id_to_piece, range(sp.get_piece_size())) if MARKER in p.lstrip(MARKER)]
    probe = " Aé  ﬁ\n b "
    if crossing or sp.decode(sp.encode(probe)) != probe or sp.normalize(probe) != MARKER + probe.replace(" ", MARKER):
        raise ValueError("the model's pieces cross word starts, or it rewrites texts")


def piece_ids(model: bytes, text: Column | str) -> Column:
    """The ids (array of int) that the library's ``encode`` gives for each
    text, without begin or end ids.  Null and empty texts give no ids."""
    check_model(model)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in slices(column, CHUNKED_BYTES):
            found, bounds = _table(model).ids(data, offsets)
            ids.append(found)
            sizes.append(np.diff(bounds))
        ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))

    return encode(text)


@lru_cache(maxsize=2)
def _surfaces(model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What each id stands for: all bytes end to end, their starts and sizes,
    and whether only the library can decode the id."""
    sp = _processor(model)
    ids = range(sp.get_piece_size())
    special = np.array([sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in ids])
    texts = [bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
    sizes = np.array([len(t) for t in texts])
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes, sizes, special


def _decoded(model: bytes, column: pa.Array) -> pa.Array:
    """The texts of some rows of ids, put together from what each id stands for."""
    surfaces, starts, sizes, special = _surfaces(model)
    ids = column.flatten().to_numpy(zero_copy_only=False)
    rows = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
    plain = not len(ids) or (0 <= ids.min() and ids.max() < len(special) and not special[ids].any())
    if plain:
        size = sizes[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = surfaces[np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], size)]
        bounds = ends[rows]
        # The marker that encoding put before a text is not part of it.
        first = bounds[:-1][np.diff(bounds) > 0]
        keep = np.ones(len(data), bool)
        keep[first[data[first] == 0x20]] = False
        plain = not ((data[first] & 0xC0) == 0x80).any()
        data, bounds = data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
    if plain:
        try:
            data.tobytes().decode()
        except UnicodeDecodeError:
            plain = False
    if not plain:
        return pa.array(_processor(model).decode([x or [] for x in column.to_pylist()], num_threads=1), pa.string())
    return pa.StringArray.from_buffers(len(column), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))


def piece_text(model: bytes, ids: Column | str) -> Column:
    """The text that the library's ``decode`` gives for each array of ids; null
    ids give an empty text."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        parts = [_decoded(model, column.slice(i, 500)) for i in range(0, len(column), 500)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)


def read_model(path: str) -> bytes:
    """The model file's bytes; they travel to the executors with the query."""
    with open(path, "rb") as f:
        return f.read()
