"""Resize, normalize and augment a DataFrame of PNG files.

Each operator decodes and processes the `content` column in a single Python stage, returning null
for files that cannot be decoded. `pixels` holds RGB bytes in height, width, channel (HWC) order.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.functions.hashing import seeded_uniform
from oddsmith.runtime import spread
from oddsmith.vision.png import decode_png

CONTENT = "content"
# A tensor can be thousands of times larger than its file, so Arrow batches are sliced to this size.
ROWS_PER_SLICE = 64

# Per-channel RGB mean and standard deviation, on a scale from 0 to 1, for each scaling mode.
NORMALIZATION_STATS = {
    "standard": ((0.485, 0.456, 0.406), (0.229, 0.224, 0.225)),
    "symmetric": ((0.5, 0.5, 0.5), (0.5, 0.5, 0.5)),
}

ResizeMethod = Literal["nearest", "bilinear"]


def map_slices(
    df: DataFrame,
    input_cols: Sequence[str],
    schema: str,
    init_task: Callable[[], Callable[..., Sequence[Sequence]]],
    drops: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in the DDL `schema`, computed from slices of `input_cols`.

    `init_task` is called once per task. It returns a function that takes one list of values per
    input column and returns one list per added column.
    """
    passthrough_schema = df.drop(*drops).schema
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        process_slice = init_task()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_SLICE):
                batch_slice = batch.slice(start, ROWS_PER_SLICE)
                results = process_slice(
                    *(batch_slice[name].to_pylist() for name in input_cols)
                )
                arrays = [
                    pa.array(data, field.type)
                    for data, field in zip(results, arrow_schema)
                ]
                columns = batch_slice.select(passthrough_schema.names).columns + arrays
                yield pa.record_batch(
                    columns, passthrough_schema.names + added_schema.names
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_schema.fields + added_schema.fields)
    )


def map_images(
    df: DataFrame, schema: str, func: Callable, arg_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace `CONTENT` with one column, computed by `func` from the RGB array and `arg_cols`."""

    def init_task() -> Callable:
        # Copies of an image are in consecutive rows, so one cache entry is enough.
        decode = lru_cache(maxsize=1)(decode_png)

        def process_image(content: bytes | None, *args: object) -> object:
            return None if (rgb := decode(content)) is None else func(rgb, *args)

        return lambda *columns: [list(map(process_image, *columns))]

    return map_slices(
        spread(df), [CONTENT, *arg_cols], schema, init_task, drops=[CONTENT]
    )


def extract_image_sizes(df: DataFrame) -> DataFrame:
    """Replace `CONTENT` with the `width` and `height` of the image."""
    size_df = map_images(
        df, "_size struct<width: int, height: int>", lambda rgb: rgb.shape[1::-1]
    )
    return size_df.select("*", "_size.*").drop("_size")


def _resize(image: np.ndarray, size: int, method: ResizeMethod) -> np.ndarray:
    """Resize the last two axes. The bilinear kernel widens when downsampling to avoid aliasing."""
    height, width = image.shape[-2:]
    if method == "nearest":
        centers = 2 * np.arange(size) + 1
        row_indices = centers * height // (2 * size)
        col_indices = centers * width // (2 * size)
        return image.take(col_indices, axis=-1).take(row_indices, axis=-2)
    return _bilinear_weights(height, size) @ image @ _bilinear_weights(width, size).T


def _bilinear_weights(in_size: int, out_size: int) -> np.ndarray:
    scale = in_size / out_size
    distance = np.abs(
        np.arange(in_size) + 0.5 - (np.arange(out_size)[:, None] + 0.5) * scale
    )
    weights = (1 - distance / max(scale, 1)).clip(0)
    return weights / weights.sum(axis=1, keepdims=True)


def resize_images(df: DataFrame, size: int, method: ResizeMethod) -> DataFrame:
    """Replace `CONTENT` with `pixels`, resized to `size` x `size` and rounded to integers."""

    def resize_image(rgb: np.ndarray) -> bytes:
        return _to_pixel_bytes(_resize(rgb.transpose(2, 0, 1), size, method))

    return map_images(df, "pixels binary", resize_image)


def _to_pixel_bytes(image: np.ndarray) -> bytes:
    return np.rint(image).astype(np.uint8).transpose(1, 2, 0).tobytes()


@dataclass(frozen=True)
class Preprocessing:
    """Image preprocessing settings, which must match between training and serving."""

    size: int
    method: ResizeMethod
    scaling: Literal["standard", "symmetric"]

    @property
    def shape(self) -> tuple[int, int, int]:
        """The tensor shape as (channels, height, width)."""
        return 3, self.size, self.size

    def tensor(self, rgb: np.ndarray) -> np.ndarray:
        """Normalize and resize an image into a channel-first tensor, without rounding."""
        mean, std = NORMALIZATION_STATS[self.scaling]
        normalized = (rgb / 255 - mean) / std
        return _resize(normalized.transpose(2, 0, 1), self.size, self.method)


def normalize_images(df: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Replace `CONTENT` with a preprocessed, flattened, channel-first `tensor`."""

    def to_flat_tensor(rgb: np.ndarray) -> np.ndarray:
        return preprocessing.tensor(rgb).astype(np.float32).ravel()

    return map_images(df, "tensor array<float>", to_flat_tensor)


@dataclass(frozen=True)
class Augmentation:
    """Parameter ranges for randomly augmenting a training image.

    The crop keeps at least `min_area` of the image, and changes its aspect ratio by a factor within
    `aspect_ratios`. Angles are in degrees.
    """

    size: int
    max_angle: float = 50.0
    min_area: float = 0.9
    aspect_ratios: tuple[float, float] = (0.9, 1.1)
    flip_chance: float = 0.5
    seed: int = 42


def _uniform_draws(seed: int, keys: Sequence[str]) -> Callable[..., Column]:
    def uniform(salt: str, low: float | Column, high: float | Column) -> Column:
        return low + (high - low) * seeded_uniform(f"{salt}{seed}", *keys)

    return uniform


def augment_images(
    df: DataFrame, keys: Sequence[str], config: Augmentation
) -> DataFrame:
    """Randomly crop, rotate and flip images, replacing `CONTENT` with the parameters and `pixels`.

    Sampling is seeded by `keys`, such as file and epoch, so results are reproducible.
    """
    uniform = _uniform_draws(config.seed, keys)
    area = uniform("area", config.min_area, 1.0)
    # Only ratios between the area and its inverse keep the crop inside the image.
    min_ratio, max_ratio = map(F.lit, config.aspect_ratios)
    ratio = uniform("ratio", F.greatest(min_ratio, area), F.least(max_ratio, 1 / area))
    w, h = F.sqrt(area * ratio), F.sqrt(area / ratio)
    params = {
        "angle": uniform("angle", -config.max_angle, config.max_angle),
        "flipped": uniform("flip", 0.0, 1.0) < config.flip_chance,
        "_crop": F.array(uniform("left", 0.0, 1 - w), uniform("top", 0.0, 1 - h), w, h),
    }

    def augment(
        rgb: np.ndarray, angle: float, flipped: bool, relative_crop: list[float]
    ) -> tuple:
        crop_box = np.multiply(relative_crop, rgb.shape[1::-1] * 2)
        return (
            *crop_box,
            _resample(rgb, config.size, angle, flipped, *crop_box).tobytes(),
        )

    crop_fields = ", ".join(
        f"crop_{name}: double" for name in ("left", "top", "width", "height")
    )
    added_schema = f"_copy struct<{crop_fields}, pixels: binary>"
    augmented_df = map_images(
        df.withColumns(params), added_schema, augment, list(params)
    )
    return augmented_df.select("*", "_copy.*").drop("_crop", "_copy")


def _resample(rgb, size, angle, flipped, left, top, width, height) -> np.ndarray:
    """Crop, rotate and flip with nearest-neighbor sampling. Out-of-bounds pixels are black."""
    n_rows, n_cols = rgb.shape[:2]
    centers = np.arange(size) + 0.5
    v = top + centers[:, None] * height / size - n_rows / 2
    u = left + (centers[::-1] if flipped else centers) * width / size - n_cols / 2
    cos = np.cos(np.radians(angle))
    sin = np.sin(np.radians(angle))
    x = np.floor(n_cols / 2 + (u * cos - v * sin)).astype(np.intp)
    y = np.floor(n_rows / 2 + (u * sin + v * cos)).astype(np.intp)
    in_bounds = (x >= 0) & (x < n_cols) & (y >= 0) & (y < n_rows)
    return (
        rgb.reshape(-1, 3).take(y * n_cols + x, axis=0, mode="clip")
        * in_bounds[:, :, None]
    )


@dataclass(frozen=True)
class Distortion:
    """Parameter ranges for random shear, in degrees, and relative zoom along each axis."""

    size: int
    max_shear: float = 10.0
    max_zoom: float = 0.1
    flip_chance: float = 0.0
    seed: int = 42


def distort_images(df: DataFrame, keys: Sequence[str], config: Distortion) -> DataFrame:
    """Randomly shear, zoom and flip images, replacing `CONTENT` with the parameters and `pixels`.

    Images are resized first. Pixels are interpolated, and out-of-bounds coordinates are clamped to
    the nearest edge.
    """
    uniform = _uniform_draws(config.seed, keys)
    size = config.size
    params = {
        "shear": uniform("shear", -config.max_shear, config.max_shear),
        "zoom_x": uniform("zoom_x", 1 - config.max_zoom, 1 + config.max_zoom),
        "zoom_y": uniform("zoom_y", 1 - config.max_zoom, 1 + config.max_zoom),
        "flipped": uniform("flip", 0.0, 1.0) < config.flip_chance,
    }

    def distort(
        rgb: np.ndarray, shear: float, zoom_x: float, zoom_y: float, flip: bool
    ) -> bytes:
        image = _resize(rgb.transpose(2, 0, 1), size, "nearest")
        center = (size - 1) / 2
        u = zoom_x * (np.arange(size) - center)
        v = zoom_y * (np.arange(size)[:, None] - center)
        image = _interpolate(image, center + v * np.cos(np.radians(shear)), axis=1)
        image = _interpolate(image, center + u - v * np.sin(np.radians(shear)), axis=2)
        return _to_pixel_bytes(image[..., ::-1] if flip else image)

    return map_images(df.withColumns(params), "pixels binary", distort, list(params))


def _interpolate(image: np.ndarray, coords: np.ndarray, axis: int) -> np.ndarray:
    coords = coords.clip(0, image.shape[axis] - 1)[None]
    neighbors = (np.floor(coords), np.ceil(coords))
    lower, upper = (
        np.take_along_axis(image, index.astype(np.intp), axis) for index in neighbors
    )
    return lower * (1 - coords % 1) + upper * (coords % 1)
