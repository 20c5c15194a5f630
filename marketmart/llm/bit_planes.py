"""Binary chunk format for the token store.

Token ids are small values stored as 32-bit integers: their high bits vary little and their low bits are nearly random.
Each block of ids is therefore transposed into planes, each holding the same byte or bit of every id, and each plane is
compressed separately with Zstandard. Planes above the bit length of the block's largest id are all zero and are omitted.

Chunk layout (little-endian): id count (4 bytes), CRC-32 of the ids (4), bits per plane (1), plane count (1),
compressed size of each plane (4 each), CRC-32 of the preceding fields (4), then the planes, least significant first.
"""

import math
import struct
import zlib
from typing import BinaryIO

import numpy as np
import zstandard

ID_TYPE = np.dtype("<u4")
HEADER = struct.Struct("<IIBB")


class CorruptChunkError(ValueError):
    """Raised when a chunk cannot be decoded or fails checksum validation."""


def encode_chunk(ids: np.ndarray, plane_bits: int, level: int) -> bytes:
    """Encode a block of ids as a chunk of byte planes (``plane_bits=8``) or bit planes (``plane_bits=1``)."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    planes = ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize)
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0)
    num_planes = math.ceil(int(ids.max(initial=0)).bit_length() / plane_bits)
    compressor = zstandard.ZstdCompressor(level=level)
    frames = [compressor.compress(plane.tobytes()) for plane in planes.T[:num_planes]]
    header = HEADER.pack(
        len(ids), zlib.crc32(ids), plane_bits, num_planes
    ) + struct.pack(f"<{num_planes}I", *map(len, frames))
    return b"".join([header, _header_checksum(header), *frames])


def read_chunk(stream: BinaryIO) -> np.ndarray:
    """Read the ids of the chunk at the current position and advance the stream to the next chunk."""
    try:
        num_ids, checksum, plane_bits, sizes = _read_header(stream)
        planes = np.zeros(
            (math.ceil(num_ids * plane_bits / 8), 8 * ID_TYPE.itemsize // plane_bits),
            np.uint8,
        )
        for plane, size in enumerate(sizes):
            planes[:, plane] = np.frombuffer(
                zstandard.decompress(stream.read(size)), np.uint8
            )
    except (struct.error, zstandard.ZstdError) as error:
        raise CorruptChunkError(f"The chunk can't be unpacked: {error}") from error
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=0, count=num_ids), axis=1, bitorder="little"
        )
    ids = planes.view(ID_TYPE).ravel()
    if zlib.crc32(ids) != checksum:
        raise CorruptChunkError("The chunk's ids don't match its checksum")
    return ids


def _read_header(stream: BinaryIO) -> tuple[int, int, int, tuple[int, ...]]:
    """Read the header and validate it before use, since a corrupt count or size could allocate gigabytes of memory."""
    fixed_header = stream.read(HEADER.size)
    num_ids, checksum, plane_bits, num_planes = HEADER.unpack(fixed_header)
    packed_sizes = stream.read(4 * num_planes)
    if stream.read(4) != _header_checksum(fixed_header + packed_sizes):
        raise CorruptChunkError("The chunk's header doesn't match its checksum")
    return num_ids, checksum, plane_bits, struct.unpack(f"<{num_planes}I", packed_sizes)


def _header_checksum(header: bytes) -> bytes:
    return zlib.crc32(header).to_bytes(4, "little")
