"""Decode PNG bytes into pixel arrays.

Spark's image reader works on paths only, so it cannot decode a binary column.
"""

import struct
import zlib

import numpy as np

# From the PNG specification: the file signature, the channel counts of the grayscale, RGB and RGBA
# colour types, and the first row, first column, row step and column step of each interlace pass.
SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 6: 4}
INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode an 8-bit grayscale, RGB or RGBA PNG into a (height, width, 3) RGB array.

    Grayscale is copied to all three channels, and alpha is dropped without blending. Returns None
    if the image is missing, truncated, corrupt or unsupported.
    """
    try:
        pixels = _decode_pixels(*_parse_chunks(content or b""))
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
        return None
    return pixels.repeat(3, axis=2) if pixels.shape[2] == 1 else pixels[:, :, :3]


def _parse_chunks(content: bytes) -> tuple[bytes, bytes]:
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    chunks, offset = {}, len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        body, checksum = struct.unpack_from(f">{length}sI", content, offset + 8)
        if checksum != zlib.crc32(chunk_type + body):
            raise ValueError("damaged chunk")
        chunks.setdefault(chunk_type, []).append(body)
        offset += length + 12
    return chunks[b"IHDR"][0], b"".join(chunks[b"IDAT"])


def _decode_pixels(header: bytes, data: bytes) -> np.ndarray:
    width, height, bit_depth, colour_type, compression, filter_method, interlace = (
        struct.unpack(">2I5B", header)
    )
    if bit_depth != 8 or compression or filter_method or not width or not height:
        raise ValueError("unsupported image")
    channels = CHANNELS[colour_type]
    passes = [
        (range(y, height, dy), range(x, width, dx))
        for y, x, dy, dx in INTERLACE_PASSES[interlace]
    ]
    passes = [(rows, columns) for rows, columns in passes if rows and columns]
    expected_size = sum(
        len(rows) * (1 + len(columns) * channels) for rows, columns in passes
    )
    decompressor = zlib.decompressobj()
    scanlines = np.frombuffer(
        decompressor.decompress(data, expected_size + 1), np.uint8
    )
    if len(scanlines) != expected_size or not decompressor.eof:
        raise ValueError("incomplete image data")

    pixels = np.empty((height, width, channels), np.uint8)
    for rows, columns in passes:
        pass_lines, scanlines = np.split(
            scanlines, [len(rows) * (1 + len(columns) * channels)]
        )
        pass_lines = pass_lines.reshape(len(rows), -1)
        pass_pixels = _unfilter(
            pass_lines[:, :1],
            pass_lines[:, 1:].reshape(len(rows), len(columns), channels),
        )
        pixels[rows.start :: rows.step, columns.start :: columns.step] = pass_pixels
    return pixels


def _unfilter(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the PNG scanline filters by adding each pixel's predicted value to its residual.

    A prediction depends only on neighbours in the two preceding anti-diagonals, so each
    anti-diagonal is reconstructed in one vectorised step.
    """
    height, width, channels = residuals.shape
    padded = np.zeros((height + 1, width + 1, channels), np.int16)
    padded[1:, 1:] = residuals
    flat = padded.reshape(-1, channels)
    for diagonal in range(height + width - 1):
        top, bottom = max(diagonal - width + 1, 0), min(diagonal + 1, height)
        up_left, up, left, current = (
            flat[diagonal + offset :: width][top:bottom]
            for offset in (0, 1, width + 1, width + 2)
        )
        dx, dy = up - up_left, left - up_left
        dist_left = abs(dx)
        dist_up = abs(dy)
        dist_up_left = abs(dx + dy)
        nearest_above = np.where(dist_up <= dist_up_left, up, up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left), left, nearest_above
        )
        current += filter_types[top:bottom].choose(
            [0, left, up, (left + up) >> 1, paeth]
        )
        current &= 0xFF
    return padded[1:, 1:]
