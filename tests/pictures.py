"""Generate PNG files for tests."""

import struct
import zlib

import numpy as np

COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
# Adam7 interlace pass number (1-based) for each pixel of an 8x8 tile.
ADAM7_PATTERN = np.array(
    [
        [1, 6, 4, 6, 2, 6, 4, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
        [5, 6, 5, 6, 5, 6, 5, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
        [3, 6, 4, 6, 3, 6, 4, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
        [5, 6, 5, 6, 5, 6, 5, 6],
        [7, 7, 7, 7, 7, 7, 7, 7],
    ]
)


def _filter_scanlines(pixels: np.ndarray) -> bytes:
    """Encode pixels as scanlines, cycling through the five PNG filter types."""
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth_indices = np.abs(left + up - upper_left - neighbours).argmin(axis=0)
    predictions = [
        0 * left,
        left,
        up,
        (left + up) // 2,
        np.choose(paeth_indices, neighbours),
    ]
    return b"".join(
        bytes([y % 5]) + (row - predictions[y % 5][y]).astype(np.uint8).tobytes()
        for y, row in enumerate(pixels)
    )


def _split_interlace_passes(pixels: np.ndarray) -> list[np.ndarray]:
    height, width, channels = pixels.shape
    pass_numbers = np.tile(ADAM7_PATTERN, (height, width))[:height, :width]
    pass_masks = [pass_numbers == number for number in range(1, 8)]
    return [
        pixels[m].reshape(m.any(axis=1).sum(), -1, channels)
        for m in pass_masks
        if m.any()
    ]


def _chunk(tag: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + tag
        + data
        + struct.pack(">I", zlib.crc32(tag + data))
    )


def encode_png(pixels: np.ndarray, interlaced: bool = False) -> bytes:
    """Encode a (height, width, channels) array as an 8-bit PNG with two IDAT chunks."""
    height, width, channels = pixels.shape
    header = struct.pack(
        ">2I5B", width, height, 8, COLOUR_TYPES[channels], 0, 0, interlaced
    )
    data = zlib.compress(
        b"".join(
            map(
                _filter_scanlines,
                _split_interlace_passes(pixels) if interlaced else [pixels],
            )
        )
    )
    chunks = [
        (b"IHDR", header),
        (b"IDAT", data[:5]),
        (b"IDAT", data[5:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(_chunk(*chunk) for chunk in chunks)


def noise(height: int, width: int, channels: int = 3, seed: int = 0) -> np.ndarray:
    """Generate an image of random 8-bit pixels."""
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def as_rgb(pixels: np.ndarray) -> np.ndarray:
    """Convert to RGB by replicating the grayscale channel or dropping the alpha channel."""
    return np.dstack([pixels] * 3)[:, :, :3]
