"""SQL equivalents of the subscriber jobs."""

from oddsmith.plans import sql
from oddsmith.plans.subscribers.features import CATEGORICAL_COLUMNS
from oddsmith.plans.subscribers.reports import GROUPING_COLUMNS

_TOTAL_CHARGES = """CASE
    WHEN regexp_full_match(totalcharges, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    THEN try_cast(totalcharges AS DOUBLE) END"""

SUBSCRIBER_CLEANING_SQL = f"""
SELECT * REPLACE (
    {sql.format_each(sql.normalize_text("{}") + " AS {}", CATEGORICAL_COLUMNS)},
    {sql.format_each(sql.finite_or_zero("{}") + " AS {}", ("seniorcitizen", "tenure", "monthlycharges"))},
    {sql.finite_or_zero(_TOTAL_CHARGES)} AS totalcharges,
    {sql.flag("lower(churn) = 'yes'")} AS churn)
FROM subscribers"""

_CLEAN_CTE = f"WITH clean AS MATERIALIZED ({SUBSCRIBER_CLEANING_SQL})"

SUBSCRIBER_VALUE_COUNTS_SQL = f"""
SELECT feature AS column_name, value AS category, count(*) AS n_rows,
    n_rows / sum(n_rows) OVER own AS share, count(*) OVER own AS n_distinct,
    row_number() OVER (own ORDER BY n_rows DESC, value) = 1 AS is_mode
FROM ({sql.unpivot("subscribers", [*CATEGORICAL_COLUMNS, "churn"], "VARCHAR")})
WHERE value IS NOT NULL GROUP BY feature, value WINDOW own AS (PARTITION BY feature)"""

SUBSCRIBER_CATEGORY_SUMMARY_SQL = f"""{_CLEAN_CTE}
SELECT feature AS column_name, sum(n)::BIGINT AS n_values, count(value) AS n_distinct,
    first(value ORDER BY n DESC, value) AS top, nullif(max(n), 0) AS top_rows
FROM (
    SELECT feature, value, count(value) AS n
    FROM ({sql.unpivot("clean", CATEGORICAL_COLUMNS, "VARCHAR")}) GROUP BY ALL)
GROUP BY feature"""

SUBSCRIBER_GROUP_RISK_SQL = f"""{_CLEAN_CTE}
SELECT feature, value AS category, count(*) AS n_rows, avg(churn) AS churn_rate,
    avg(churn) - (SELECT avg(churn) FROM clean) AS difference,
    avg(churn) / nullif((SELECT avg(churn) FROM clean), 0) AS risk
FROM ({sql.unpivot("clean", GROUPING_COLUMNS, "VARCHAR", "churn")})
WHERE value IS NOT NULL GROUP BY feature, value"""

SUBSCRIBER_MUTUAL_INFORMATION_SQL = sql.mutual_information(
    SUBSCRIBER_CLEANING_SQL, GROUPING_COLUMNS, "churn"
)
