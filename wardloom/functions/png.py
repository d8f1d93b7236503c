"""Decode simple greyscale PNG images without an imaging library."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# IHDR fields for plain 8-bit greyscale: bit depth, colour type, compression, filter and interlace methods.
_PLAIN_GREY = (8, 0, 0, 0, 0)


def decode_grey_png(content: bytes) -> np.ndarray | None:
    """Decode a complete, non-interlaced, unfiltered 8-bit greyscale PNG to pixel rows; otherwise return None."""
    try:
        chunks = _read_chunks(content)
        width, height, *image_format = struct.unpack(">IIBBBBB", chunks[0][1])
        size = height * (width + 1)
        decompressor = zlib.decompressobj()
        raw = decompressor.decompress(
            b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT"),
            size + 1,
        )
    except (ValueError, OverflowError, struct.error, zlib.error):
        return None
    if (
        chunks[0][0] != b"IHDR"
        or tuple(image_format) != _PLAIN_GREY
        or not width
        or not height
    ):
        return None
    if len(raw) != size or not decompressor.eof:
        return None
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, width + 1)
    return None if scanlines[:, 0].any() else scanlines[:, 1:]


def _read_chunks(content: bytes) -> list[tuple[bytes, bytes]]:
    """Return the type and data of each chunk up to and including IEND."""
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a PNG")
    chunks, offset = [], len(_SIGNATURE)
    while not chunks or chunks[-1][0] != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        data, checksum = struct.unpack_from(f">{length}sI", content, offset + 8)
        if zlib.crc32(chunk_type + data) != checksum:
            raise ValueError("damaged chunk")
        chunks.append((chunk_type, data))
        offset += length + 12
    return chunks
