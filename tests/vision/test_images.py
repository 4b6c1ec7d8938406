"""Tests for image decoding, resizing and augmentation. The corrupt files are synthetic."""

import numpy as np
import pytest
from oddsmith.vision.images import (
    Preprocessing,
)
from oddsmith.vision.png import decode_png
from tests.pictures import as_rgb, encode_png, noise
from tests.support import rows_of


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("channels", [1, 3, 4])
@pytest.mark.parametrize("size", [(1, 1), (2, 9), (23, 17)])
def test_decoding_reverses_every_filter(size, channels, interlaced):
    pixels = noise(*size, channels)
    np.testing.assert_array_equal(
        decode_png(encode_png(pixels, interlaced)), as_rgb(pixels)
    )


def test_decoding_rejects_truncated_or_corrupt_files():
    content = encode_png(noise(4, 4))
    for offset in range(len(content)):
        assert decode_png(content[:offset]) is None
        assert (
            decode_png(
                content[:offset]
                + bytes([content[offset] ^ 0x81])
                + content[offset + 1 :]
            )
            is None
        )


def test_grayscale_with_alpha_is_not_supported():
    assert decode_png(encode_png(noise(4, 4, channels=2))) is None


@pytest.mark.parametrize("method", ["nearest", "bilinear"])
@pytest.mark.parametrize(
    ("scaling", "expected"),
    [("standard", [-1.073, -2.036, 2.64]), ("symmetric", [-0.522, -1, 1])],
)
def test_preprocessing_keeps_solid_colour_uniform(method, scaling, expected):
    tensor = Preprocessing(7, method, scaling).tensor(
        np.full((3, 50, 3), [61, 0, 255], np.uint8)
    )
    np.testing.assert_allclose(
        tensor.T, np.broadcast_to(expected, (7, 7, 3)), atol=5e-4
    )
