"""SQL fragment builders shared across the plan packages."""

from collections.abc import Iterable


def finite(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value} END"


def finite_or_zero(value: str) -> str:
    """Build SQL that replaces null, NaN and infinite values with 0."""
    return f"coalesce({finite(value)}, 0)"


def flag(condition: str) -> str:
    """Build SQL that casts a condition to a 0/1 flag, treating null as 0."""
    return f"coalesce({condition}, false)::INT"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns null when the denominator is zero."""
    return f"(({numerator}) / nullif({denominator}, 0))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build SQL for a division that returns 0 for a zero denominator or a null operand."""
    return f"coalesce({ratio(numerator, denominator)}, 0)"


def normalize_text(text: str) -> str:
    """Build SQL that lowercases text and replaces spaces with underscores."""
    return f"replace(lower({text}), ' ', '_')"


def is_free_mail(email: str) -> str:
    """Build SQL that returns 1 for an address at a free email provider, otherwise 0."""
    return flag(
        f"regexp_matches(lower(trim({email}, ' ')), '@(freemail|postbox)[.]example$')"
    )


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render `template` once per name, substituting every `{}`, and join with `separator`."""
    return separator.join(template.replace("{}", str(name)) for name in names)


def unpivot(
    table: str, columns: Iterable[str], data_type: str, id_columns: str = ""
) -> str:
    """Build SQL that unpivots `columns` into `feature` and `value` rows, retaining `id_columns`."""
    select_template = f"SELECT '{{}}' AS feature, {{}}::{data_type} AS value, {id_columns} FROM {table}"
    return format_each(select_template, columns, " UNION ALL ")


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of non-null pairs; null if either side is constant."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) END"


def correlation_matrix(source_sql: str, key: str, columns: list[str]) -> str:
    """Build SQL for the correlation and non-null row count of every ordered pair of columns."""
    return f"""
    WITH source AS MATERIALIZED ({source_sql}),
    cells AS (FROM ({unpivot("source", columns, "DOUBLE", key)}) WHERE value IS NOT NULL),
    pairs AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
            {correlation("a.value", "b.value")} AS correlation
        FROM cells a JOIN cells b USING ({key}) GROUP BY 1, 2)
    SELECT feature_a, feature_b, coalesce(n_rows, 0) AS n_rows, correlation
    FROM (SELECT feature_a, unnest({columns}) AS feature_b FROM (SELECT unnest({columns}) AS feature_a))
    LEFT JOIN pairs USING (feature_a, feature_b)"""


def mutual_information(source_sql: str, columns: Iterable[str], label: str) -> str:
    """Build SQL that ranks categorical columns by mutual information with the label."""
    return f"""
    WITH source AS MATERIALIZED ({source_sql}),
    cells AS (
        SELECT feature, count(*) AS n, sum(n) OVER (PARTITION BY feature) AS total,
            sum(n) OVER (PARTITION BY feature, value) AS of_value,
            sum(n) OVER (PARTITION BY feature, {label}) AS of_label
        FROM ({unpivot("source", columns, "VARCHAR", label)}) GROUP BY feature, value, {label})
    SELECT feature, sum(n / total * ln(n * total / (of_value * of_label))) AS mutual_information,
        row_number() OVER (ORDER BY round(mutual_information, 12) DESC, feature)::INT AS place
    FROM cells GROUP BY feature"""


def auc_by(group_by: str, scores_sql: str) -> str:
    """Build SQL for per-group class counts and rank-based AUC of score `value` against label `y`."""
    return f"""
    SELECT {group_by}, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
        (sum(mid_rank * y) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY value)
            + (count(*) OVER (PARTITION BY {group_by}, value) - 1) / 2 AS mid_rank
        FROM ({scores_sql}))
    GROUP BY {group_by}"""


def rate_over_time(source_sql: str, timestamp_col: str, label: str) -> str:
    """Build SQL for the row count, positive count and positive rate by day, month and weekday."""
    return f"""
    WITH source AS MATERIALIZED ({source_sql}),
    placed AS (
        SELECT 'day' AS grain, strftime({timestamp_col}, '%Y-%m-%d') AS period, 0 AS weekday, {label} AS y
        FROM source
        UNION ALL SELECT 'month', strftime({timestamp_col}, '%Y-%m'), 0, {label} FROM source
        UNION ALL SELECT 'weekday', dayname({timestamp_col}), isodow({timestamp_col}), {label} FROM source
        UNION ALL SELECT 'weekday', dayname(day), isodow(day), NULL
        FROM range(DATE '2024-01-01', DATE '2024-01-08', INTERVAL 1 DAY) days(day))
    SELECT grain, period,
        row_number() OVER (PARTITION BY grain ORDER BY weekday, period)::INT AS period_order,
        count(y) AS n_rows, count(*) FILTER (y = 1) AS n_positive, avg(y) AS rate
    FROM placed GROUP BY grain, period, weekday"""


def histogram(
    source_sql: str, bins: str, low: str = "min(value)", high: str = "max(value)"
) -> str:
    """Build SQL that counts each feature's `value` in `bins` equal-width bins from `low` to `high`."""
    return f"""
    WITH numbers AS MATERIALIZED ({source_sql}),
    layouts AS (
        SELECT feature, ({bins})::BIGINT AS k, if({low} = {high}, 0.5, 0) AS margin,
            {low} - margin AS lo, {high} + margin AS hi
        FROM numbers GROUP BY feature),
    counts AS (
        SELECT feature, least(floor((value - lo) * k / (hi - lo)), k - 1) AS bin, count(*) AS n
        FROM numbers JOIN layouts USING (feature) GROUP BY ALL)
    SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / k AS lower_edge,
        lo + (bin + 1) * (hi - lo) / k AS upper_edge, coalesce(n, 0) AS n_rows
    FROM (SELECT *, unnest(range(k)) AS bin FROM layouts) LEFT JOIN counts USING (feature, bin)"""


def with_split(source_sql: str, key: str, seed: int, rounding: str = "ceil") -> str:
    """Build SQL that adds a 60/20/20 train/val/test `split`, ordering by a seeded hash of `key`."""
    val_size = "ceil((n - n_test) / 4)" if rounding == "ceil" else "n_test"
    return f"""
    SELECT * EXCLUDE (n, n_test, from_end),
        CASE WHEN from_end <= n_test THEN 'test' WHEN from_end <= n_test + {val_size} THEN 'val'
            ELSE 'train' END AS split
    FROM (
        SELECT *, count(*) OVER () AS n, {rounding}(count(*) OVER () / 5) AS n_test,
            row_number() OVER (ORDER BY md5('{seed}:' || {key}) DESC) AS from_end
        FROM ({source_sql}))"""
