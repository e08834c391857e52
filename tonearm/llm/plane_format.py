"""File format that stores token ids as compressed byte or bit planes.

Token ids are split into fixed-size chunks. Within a chunk, plane `p` holds byte or bit `p` of
every id. Frequent tokens have small ids, so the high planes compress far better than the low ones,
and each plane is a separate zstandard frame. All numbers are little-endian. The file layout is:

    frames: ordered by chunk, then by plane
    chunk index: int64 start offset of each frame, plus the end offset of the last
    document table: int64 id, one-byte flag (1 if the id is null) and int64 token count per document
    trailer: int64 counts of ids, documents and ids per chunk; a byte each for id and plane bits
    magic bytes: "TONETOK1"
"""

import struct
from dataclasses import dataclass
from math import ceil
from typing import BinaryIO

import numpy as np
import zstandard

from tonearm.llm.tokenizing import TOKEN_ID_DTYPE

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])

_MAGIC = b"TONETOK1"
_TRAILER = struct.Struct("<qqqBB8s")
_OFFSET_DTYPE = np.dtype("<i8")


@dataclass(frozen=True)
class Layout:
    """Storage layout: token ids per chunk, bits per id, and bits per plane (1 or 8)."""

    chunk_ids: int
    id_bits: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.plane_bits not in (1, 8)
            or not 0 < self.id_bits <= 32
            or self.chunk_ids < 1
        ):
            raise ValueError(f"Impossible layout: {self}")

    @property
    def planes(self) -> int:
        return ceil(self.id_bits / self.plane_bits)

    def transpose(self, ids: np.ndarray) -> list[bytes]:
        values = (
            (ids >> (p * self.plane_bits)).astype(np.uint8) for p in range(self.planes)
        )
        return [
            (np.packbits(v & 1) if self.plane_bits == 1 else v).tobytes()
            for v in values
        ]

    def restore(self, planes: list[bytes], count: int) -> np.ndarray:
        ids = np.zeros(count, TOKEN_ID_DTYPE)
        for p, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.plane_bits == 1:
                values = np.unpackbits(values, count=count)
            ids |= values.astype(TOKEN_ID_DTYPE) << (p * self.plane_bits)
        return ids


class PlaneWriter:
    """Sequential writer that buffers one chunk, the chunk index and the document table."""

    def __init__(self, stream: BinaryIO, layout: Layout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._offsets = [0]
        self._documents = bytearray()
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self.n_ids = 0

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        """Append `DOCUMENT_DTYPE` records and their token ids."""
        self._documents += documents.tobytes()
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        layout = self._layout
        n_documents = len(self._documents) // DOCUMENT_DTYPE.itemsize
        metadata = (
            self.n_ids,
            n_documents,
            layout.chunk_ids,
            layout.id_bits,
            layout.plane_bits,
        )
        self._stream.write(np.array(self._offsets, _OFFSET_DTYPE).tobytes())
        self._stream.write(self._documents)
        self._stream.write(_TRAILER.pack(*metadata, _MAGIC))

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for frame in map(self._compressor.compress, self._layout.transpose(chunk)):
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Random-access reader that decompresses only the chunks overlapping the requested range."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = stream.seek(0, 2) - _TRAILER.size
        trailer = self._bytes(max(trailer_offset, 0), _TRAILER.size)
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file")
        self.n_ids, n_documents, *layout_fields, _ = _TRAILER.unpack(trailer)
        self.layout = Layout(*layout_fields)
        n_offsets = ceil(self.n_ids / self.layout.chunk_ids) * self.layout.planes + 1
        index_size = n_offsets * _OFFSET_DTYPE.itemsize
        table_size = n_documents * DOCUMENT_DTYPE.itemsize
        tables = self._bytes(
            trailer_offset - index_size - table_size, index_size + table_size
        )
        self._offsets = np.frombuffer(tables[:index_size], _OFFSET_DTYPE).tolist()
        self.documents = np.frombuffer(tables[index_size:], DOCUMENT_DTYPE)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `stop`) in this file."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"The file has {self.n_ids} ids, not those from {start} to {stop}"
            )
        first_chunk, offset = divmod(start, self.layout.chunk_ids)
        chunks = map(
            self._chunk, range(first_chunk, ceil(stop / self.layout.chunk_ids))
        )
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *chunks])[
            offset : offset + stop - start
        ]

    def _chunk(self, index: int) -> np.ndarray:
        chunk_size = self.layout.chunk_ids
        n_planes = self.layout.planes
        start, *ends = self._offsets[index * n_planes : (index + 1) * n_planes + 1]
        data = self._bytes(start, ends[-1] - start)
        frames = [data[a - start : b - start] for a, b in zip([start, *ends], ends)]
        count = min(chunk_size, self.n_ids - index * chunk_size)
        return self.layout.restore(
            list(map(self._decompressor.decompress, frames)), count
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
