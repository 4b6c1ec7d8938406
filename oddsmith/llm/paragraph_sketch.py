"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraph digests.

A paragraph is a non-blank line with surrounding whitespace trimmed. A sketch has three rows of
cells. Each distinct paragraph is hashed to one cell per row, which stores a count, the XOR of the
digests and the XOR of their checksums. Paragraphs common to two versions cancel when their sketches
are subtracted, so a small sketch can recover the diff of a long document (Goodrich and
Mitzenmacher, 2011; Eppstein et al., 2011). All operations are row-level SQL expressions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions.values import prevent_filter_pushdown
from oddsmith.llm.corpus import text_or_empty

SKETCH_DEPTH = 3
SKETCH_WIDTH = 8
# Matches from the first to the last non-whitespace character of a line.
PARAGRAPH_PATTERN = r"[^\x20\x09-\x0D](?:[^\n]*[^\x20\x09-\x0D])?"
# Peeling that needs more passes is treated as a decode failure and retried with a larger sketch.
MAX_PEEL_PASSES = 16
# Enough to reach Spark's maximum array length.
MAX_WIDTH_DOUBLINGS = 28

_CELLS_TYPE = "array<struct<n: int, digest: bigint, checksum: int>>"
_DIFF_RESULT_TYPE = (
    "struct<decoded: boolean, width: int, removed: array<bigint>, added: array<bigint>>"
)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    paragraphs = F.regexp_extract_all(text, F.lit(PARAGRAPH_PATTERN), 0)
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: str = "text", width: int = SKETCH_WIDTH) -> Column:
    """Sketch a text column and serialize it as hexadecimal `count:digest:checksum` cells.

    Texts with the same set of paragraphs have the same fingerprint. A null or blank text has only
    empty cells.
    """

    def serialize_cell(cell: Column) -> Column:
        checksum = cell["checksum"].cast("long").bitwiseAND(0xFFFFFFFF)
        return F.concat_ws(
            ":", F.hex(cell["n"]), F.hex(cell["digest"]), F.hex(checksum)
        )

    cells = _build_sketch(paragraph_digests(text_or_empty(text)), F.lit(width))
    return F.lower(F.array_join(F.transform(cells, serialize_cell), ","))


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints of the same width without reading their source texts.

    Returns a struct with the digests of the `removed` and `added` paragraphs. These are complete
    only if `decoded` is true, which requires about 1.5 cells per change.
    """
    return _peel_sketch(
        _subtract_sketches(_parse_fingerprint(old), _parse_fingerprint(new))
    )


def compare_versions(
    df: DataFrame, old: str, new: str, name: str = "changes", width: int = SKETCH_WIDTH
) -> DataFrame:
    """Add a struct column with the paragraph-level diff between the text columns `old` and `new`.

    Their sketches are subtracted and peeled, doubling the width each time decoding fails. The
    struct holds the sorted digests of all `removed` and `added` paragraphs, the final `width`, and
    `likeness`: the Jaccard similarity of the two paragraph sets. Null texts are treated as empty,
    and two texts without paragraphs have similarity 1. Rows are processed independently. Long texts
    are not truncated, an existing `name` column is replaced, and empty input gives empty output.
    """

    def diff_digests(old_digests: Column, new_digests: Column) -> Column:
        def try_decode(previous: Column, doublings: Column) -> Column:
            new_width = F.call_function("shiftleft", F.lit(width), doublings)
            attempt = _peel_sketch(
                _subtract_sketches(
                    _build_sketch(old_digests, new_width),
                    _build_sketch(new_digests, new_width),
                )
            )
            return F.when(previous["decoded"], previous).otherwise(attempt)

        def add_similarity(diff: Column) -> Column:
            n_common = F.size(old_digests) - F.size(diff["removed"])
            jaccard = F.try_divide(
                n_common, F.size(old_digests) + F.size(diff["added"])
            )
            return diff.dropFields("decoded").withField(
                "likeness", F.nvl(jaccard, F.lit(1.0))
            )

        initial = F.lit(None).cast(_DIFF_RESULT_TYPE)
        return F.aggregate(
            _index_range(F.lit(MAX_WIDTH_DOUBLINGS)),
            initial,
            try_decode,
            add_similarity,
        )

    digests = F.array(
        paragraph_digests(text_or_empty(old)), paragraph_digests(text_or_empty(new))
    )
    return df.withColumn(
        name,
        prevent_filter_pushdown(
            _let(digests, lambda pair: diff_digests(pair[0], pair[1]))
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _index_range(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def _make_cell(n: Column, digest: Column, checksum: Column) -> Column:
    return F.struct(n.alias("n"), digest.alias("digest"), checksum.alias("checksum"))


def _build_sketch(digests: Column, width: Column) -> Column:
    """Build the cells for an array of digests. Sorting by cell keeps long texts at O(n log n)."""

    def make_entry(cell_index: Column, digest: Column) -> Column:
        return F.struct(
            cell_index.cast("int").alias("cell"), digest.cast("long").alias("digest")
        )

    def build_row_entries(row: int) -> Column:
        return F.transform(
            digests,
            lambda d: make_entry(
                row * width + F.pmod(F.xxhash64(d, F.lit(row)), width), d
            ),
        )

    def insert_entry(cell: Column, entry: Column) -> Column:
        digest = entry["digest"]
        checksum = cell["checksum"].bitwiseXOR(F.hash(digest))
        return _make_cell(cell["n"] + 1, cell["digest"].bitwiseXOR(digest), checksum)

    def build_cells(entries: Column) -> Column:
        def aggregate_cell(start: Column, stop: Column) -> Column:
            empty_cell = _make_cell(F.lit(0), F.lit(0).cast("long"), F.lit(0))
            return F.aggregate(
                F.slice(entries, start + 2, stop - start - 1), empty_cell, insert_entry
            )

        sentinel_positions = F.array_compact(
            F.transform(entries, lambda e, i: F.when(e["digest"].isNull(), i))
        )
        cell_indices = _index_range(SKETCH_DEPTH * width)
        return _let(
            sentinel_positions,
            lambda pos: F.transform(
                cell_indices, lambda i: aggregate_cell(pos[i], pos[i + 1])
            ),
        )

    # A null-digest sentinel sorts before each cell's entries; an extra one terminates the last cell.
    sentinels = F.transform(
        _index_range(SKETCH_DEPTH * width + 1), lambda i: make_entry(i, F.lit(None))
    )
    return _let(
        F.sort_array(F.concat(sentinels, *map(build_row_entries, range(SKETCH_DEPTH)))),
        build_cells,
    )


def _subtract_sketches(left: Column, right: Column, times: int = 1) -> Column:
    def subtract_cells(a: Column, b: Column) -> Column:
        digest, checksum = (
            a[field].bitwiseXOR(b[field]) for field in ("digest", "checksum")
        )
        return _make_cell(a["n"] - times * b["n"], digest, checksum)

    return F.zip_with(left, right, subtract_cells)


def _peel_sketch(diff_sketch: Column) -> Column:
    """Decode a sketch by peeling pure (single-digest) cells, for up to `MAX_PEEL_PASSES` passes."""

    def make_state(
        cells: Column, removed: Column, added: Column, stuck: bool = False
    ) -> Column:
        return F.struct(
            cells.cast(_CELLS_TYPE).alias("cells"),
            removed.cast("array<bigint>").alias("removed"),
            added.cast("array<bigint>").alias("added"),
            F.lit(stuck).alias("stuck"),
        )

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells, lambda c: (c["n"] == sign) & (c["checksum"] == F.hash(c["digest"]))
        )
        return F.array_distinct(pure_cells["digest"])

    def get_width(state: Column) -> Column:
        return (F.size(state["cells"]) / SKETCH_DEPTH).cast("int")

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            removed, added = digests[0], digests[1]
            residual = _subtract_sketches(
                state["cells"], _build_sketch(removed, get_width(state))
            )
            residual = _subtract_sketches(
                residual, _build_sketch(added, get_width(state)), times=-1
            )
            next_state = make_state(
                residual,
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
            )
            stuck_state = make_state(
                state["cells"], state["removed"], state["added"], stuck=True
            )
            return F.when(F.size(removed) + F.size(added) > 0, next_state).otherwise(
                stuck_state
            )

        pure_digests = F.array(
            find_pure_digests(state["cells"], 1), find_pure_digests(state["cells"], -1)
        )
        return F.when(state["stuck"], state).otherwise(
            _let(pure_digests, remove_digests)
        )

    def build_result(final_state: Column) -> Column:
        def is_empty(cell: Column) -> Column:
            return (cell["n"] == 0) & (cell["digest"] == 0) & (cell["checksum"] == 0)

        return F.struct(
            F.forall(final_state["cells"], is_empty).alias("decoded"),
            get_width(final_state).alias("width"),
            F.sort_array(final_state["removed"]).alias("removed"),
            F.sort_array(final_state["added"]).alias("added"),
        )

    initial_state = make_state(diff_sketch, F.array(), F.array())
    return F.aggregate(
        _index_range(F.lit(MAX_PEEL_PASSES)), initial_state, peel_once, build_result
    )


def _parse_fingerprint(serialized: Column) -> Column:
    def parse_signed_hex(digits: Column, bits: int) -> Column:
        value = F.conv(digits, 16, 10).cast("decimal(20)")
        modulus = F.lit(str(2**bits))
        modulus = modulus.cast("decimal(20)")
        return F.when(2 * value >= modulus, value - modulus).otherwise(value)

    def parse_cell(parts: Column) -> Column:
        return _make_cell(
            parse_signed_hex(parts[0], 32),
            parse_signed_hex(parts[1], 64),
            parse_signed_hex(parts[2], 32),
        )

    return F.transform(
        F.split(serialized, ","), lambda c: _let(F.split(c, ":"), parse_cell)
    ).cast(_CELLS_TYPE)
