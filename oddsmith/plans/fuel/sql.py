"""Reference SQL for the fuel efficiency jobs."""

from oddsmith.plans import sql
from oddsmith.plans.fuel.features import LINEAR_FEATURES, NUMERIC_FEATURES

_LABELLED_CARS_SQL = "FROM cars WHERE isfinite(fuel_efficiency_mpg)"
_ZERO_FILLED_SQL = f"""
    SELECT 1 AS intercept, fuel_efficiency_mpg,
        {sql.format_each(sql.finite_or_zero("{}") + "::DOUBLE AS {}", NUMERIC_FEATURES)}
    {_LABELLED_CARS_SQL}"""

CAR_MODE_IMPUTATION_SQL = f"""
WITH numbers AS (
    SELECT feature, {sql.finite("value")} AS value
    FROM ({sql.unpivot("cars", ("horsepower", "acceleration"), "DOUBLE")})),
modes AS (
    SELECT feature, value AS fill_value FROM numbers GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(value) DESC, value) = 1)
SELECT feature, count(*) - count(value) AS n_filled, fill_value, median(value) AS median_before,
    median(coalesce(value, fill_value)) AS median_after
FROM numbers JOIN modes USING (feature) GROUP BY feature, fill_value"""

_FINITE_VALUE_SQL = sql.finite("{}")
_MEAN_FILLED_SQL = f"coalesce({_FINITE_VALUE_SQL}, avg({_FINITE_VALUE_SQL}) FILTER (split = 'train') OVER ()) AS {{}}"

CAR_MODEL_TABLE_SQL = f"""
SELECT car_id, split, {sql.format_each(_MEAN_FILLED_SQL, NUMERIC_FEATURES)},
    CASE WHEN fuel_efficiency_mpg > -1 THEN ln(1 + fuel_efficiency_mpg) END AS log_efficiency
FROM ({sql.with_split(_LABELLED_CARS_SQL, "car_id", 42, "floor")})"""

FUEL_TOP_CARS_SQL = f"""
SELECT origin, row_number() OVER (own ORDER BY fuel_efficiency_mpg DESC, car_id)::INT AS place,
    car_id, fuel_efficiency_mpg, count(*) OVER own AS origin_cars,
    avg(fuel_efficiency_mpg) OVER own AS origin_mean_mpg
{_LABELLED_CARS_SQL} AND origin IS NOT NULL WINDOW own AS (PARTITION BY origin) QUALIFY place <= 10"""

FUEL_ORIGIN_RECORD_SQL = f"""
SELECT max(fuel_efficiency_mpg) AS fuel_efficiency_mpg
{_LABELLED_CARS_SQL} AND lower(trim(origin, ' ')) = 'asia'"""

FUEL_DENSITY_CURVE_SQL = f"""
WITH numbers AS (
    SELECT unnest(['raw', 'log1p']) AS scale,
        unnest([fuel_efficiency_mpg, ln(1 + fuel_efficiency_mpg)]) AS value
    {_LABELLED_CARS_SQL} AND fuel_efficiency_mpg >= 0),
grid AS (
    SELECT scale, point::INT AS point, lo + point * (hi - lo) / 199 AS x, h
    FROM (
        SELECT scale, min(value) AS lo, max(value) AS hi, unnest(range(200)) AS point,
            stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM numbers GROUP BY scale HAVING lo < hi))
SELECT scale, point, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM grid JOIN numbers USING (scale) GROUP BY ALL"""

_TERMS = ("intercept", *LINEAR_FEATURES)

FUEL_GRAM_MATRIX_SQL = f"WITH filled AS MATERIALIZED ({_ZERO_FILLED_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{row}' AS row_term, '{column}' AS column_term,
        coalesce(sum({row} * {column}), 0)::DOUBLE AS product_sum FROM filled"""
    for row in _TERMS
    for column in (*_TERMS, "fuel_efficiency_mpg")
)

FUEL_ROOT_SPLIT_SQL = f"""
WITH filled AS MATERIALIZED ({_ZERO_FILLED_SQL}),
cuts AS (
    SELECT feature,
        var_pop(y) OVER own - (count(*) OVER below * var_pop(y) OVER below
            + count(*) OVER above * var_pop(y) OVER above) / count(*) OVER own AS variance_drop,
        (value + min(value) OVER above) / 2 AS threshold, count(*) OVER below AS left_rows,
        avg(y) OVER below AS left_mean, avg(y) OVER above AS right_mean
    FROM ({sql.unpivot("filled", NUMERIC_FEATURES, "DOUBLE", "fuel_efficiency_mpg AS y")})
    WINDOW own AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY value),
        above AS (
            PARTITION BY feature ORDER BY value
            RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP))
SELECT *, row_number() OVER (ORDER BY variance_drop DESC, feature) = 1 AS is_root
FROM (
    FROM cuts WHERE threshold IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feature ORDER BY variance_drop DESC, threshold DESC) = 1)"""
