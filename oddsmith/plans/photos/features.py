"""Build a labelled table, tensors and augmented images from a directory tree of photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.jobs import job, storing_job
from oddsmith.operators.ordering import number_rows
from oddsmith.operators.splits import SPLIT
from oddsmith.runtime import spread
from oddsmith.sources.outputs import Outputs
from oddsmith.sources.tables import read_table
from oddsmith.vision.images import (
    CONTENT,
    Augmentation,
    Distortion,
    Preprocessing,
    augment_images,
    distort_images,
    extract_image_sizes,
    normalize_images,
    resize_images,
)

KEY, LABEL = "file_path", "class_index"


def parse_photo_paths(df: DataFrame) -> DataFrame:
    """Keep rows whose path matches `split/class/file` and add `split` and `class_name`."""
    segments = F.split(KEY, "/")
    path_cols = {SPLIT: F.get(segments, 0), "class_name": F.get(segments, 1)}
    return df.filter(F.size(segments) == 3).withColumns(path_cols)


def read_photos(spark: SparkSession, tables: str) -> DataFrame:
    """Read the `photos` table and apply `parse_photo_paths`."""
    return parse_photo_paths(read_table(spark, tables, "photos"))


def build_class_index(photos: DataFrame, outputs: Outputs) -> DataFrame:
    """Index the class names of all splits in code point order and write the `classes` table."""
    indexed = number_rows(photos.select("class_name").distinct(), ["class_name"], LABEL)
    return outputs.table("classes", indexed.withColumn(LABEL, F.col(LABEL).cast("int")))


def build_labelled_tensors(
    photos: DataFrame, classes: DataFrame, preprocessing: Preprocessing
) -> DataFrame:
    """Convert readable photos to tensors and join their class indices."""
    tensors = normalize_images(photos, preprocessing).dropna(subset="tensor")
    return tensors.join(classes, "class_name", "left")


def write_unreadable_paths(
    photos: DataFrame, readable_photos: DataFrame, outputs: Outputs
) -> None:
    """Write the paths missing from the stored `readable_photos` table to `unreadable`."""
    outputs.table(
        "unreadable", photos.select(KEY).join(readable_photos, KEY, "left_anti")
    )


@storing_job
def photo_folder_index(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Index the photo files with their split, class index, dimensions and a `readable` flag."""
    outputs = Outputs.at(spark, output)
    photos = read_photos(spark, tables)
    index = (
        extract_image_sizes(photos)
        .join(build_class_index(photos, outputs), "class_name", "left")
        .select(
            KEY,
            SPLIT,
            "class_name",
            LABEL,
            F.isnotnull("width").alias("readable"),
            "width",
            "height",
        )
    )
    index = outputs.table("photo_index", index)
    outputs.table("unreadable", index.filter(~F.col("readable")).select(KEY))
    return index


@job
def photo_thumbnails(spark: SparkSession, tables: str, size: int = 16) -> DataFrame:
    """Return a fixed-size square thumbnail of each readable photo as RGB bytes."""
    resized = resize_images(read_table(spark, tables, "photos"), size, "bilinear")
    size_cols = (F.lit(size).alias(name) for name in ("height", "width"))
    return resized.dropna(subset="pixels").select(KEY, *size_cols, "pixels")


@storing_job
def photo_training_tensors(
    spark: SparkSession, tables: str, output: str | None = None, size: int = 32
) -> DataFrame:
    """Resize and normalise photos into channel-first tensors; write them partitioned by split."""
    outputs = Outputs.at(spark, output)
    photos = read_photos(spark, tables)
    preprocessing = Preprocessing(size, "bilinear", "standard")
    tensors = build_labelled_tensors(
        photos, build_class_index(photos, outputs), preprocessing
    )
    shape = F.lit(list(preprocessing.shape)).alias("shape")
    tensors = outputs.table(
        "tensors", tensors.select(KEY, SPLIT, LABEL, shape, "tensor"), [SPLIT]
    )
    write_unreadable_paths(photos, tensors, outputs)
    return tensors.drop(SPLIT)


@job
def photo_augmentation(
    spark: SparkSession, tables: str, epochs: int = 10, size: int = 32
) -> DataFrame:
    """Augment each training photo once per epoch with a random rotation, crop and flip."""
    photos = spread(read_photos(spark, tables).filter(F.col(SPLIT) == "train"))
    epoch = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    augmented = augment_images(
        photos.select(KEY, epoch, CONTENT), [KEY, "epoch"], Augmentation(size)
    )
    return augmented.dropna(subset="pixels")


@storing_job
def photo_shear_zoom_augmentation(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    epoch: int = 1,
    size: int = 150,
    flip: bool = False,
) -> DataFrame:
    """Augment each training photo with a random shear and zoom for a single epoch.

    If `flip` is set, each image is also flipped with probability 0.5. Each epoch is written to its
    own partition of `copies`.
    """
    outputs = Outputs.at(spark, output)
    photos = read_photos(spark, tables)
    train_df = photos.filter(F.col(SPLIT) == "train").withColumn("epoch", F.lit(epoch))
    augmented = distort_images(
        train_df, [KEY, "epoch"], Distortion(size, flip_chance=flip / 2)
    )
    augmented = augmented.dropna(subset="pixels").join(
        build_class_index(photos, outputs), "class_name"
    )
    transform_cols = ["shear", "zoom_x", "zoom_y", *(["flipped"] if flip else [])]
    augmented = augmented.select(KEY, LABEL, *transform_cols, "pixels")
    return outputs.table(f"copies/epoch={epoch}", augmented, row_bytes=3 * size * size)
