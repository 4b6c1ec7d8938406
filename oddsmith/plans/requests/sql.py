"""Reference SQL for the results of the request jobs."""

from oddsmith.plans.run_duration.serving import FEATURE_DEFAULTS as DURATION_DEFAULTS
from oddsmith.plans.user_churn.serving import DEFAULTS as CHURN_DEFAULTS


def json_entries(json_expr: str) -> str:
    """Build SQL for a JSON object's `keys` and `items` in reverse order; null for non-objects."""
    object_expr = f"CASE WHEN json_type(try_cast({json_expr} AS JSON)) = 'OBJECT' THEN {json_expr} END"
    return f"""list_reverse(json_keys({object_expr})) AS keys,
        list_reverse(json_extract({object_expr}, '$.*')) AS items"""


def last_value(key: str) -> str:
    """Build SQL for the JSON value of a key's last occurrence in `json_entries`."""
    return f"items[list_position(keys, {key})]"


def json_number(key: str) -> str:
    """Build SQL that extracts a key's finite number or boolean as a double; null otherwise."""
    value = last_value(key)
    return f"""CASE json_type({value}) WHEN 'BOOLEAN' THEN ({value}::VARCHAR = 'true')::DOUBLE
        ELSE CASE WHEN isfinite(try_cast({value}::VARCHAR AS DOUBLE))
            THEN try_cast({value}::VARCHAR AS DOUBLE) END END"""


def json_string(key: str) -> str:
    """Build SQL that extracts a key's value if it is a string; null otherwise."""
    return f"CASE WHEN json_type({last_value(key)}) = 'VARCHAR' THEN {last_value(key)} ->> '$' END"


def service_requests(service: str, body_expr: str = "body") -> str:
    """Build a query for a service's distinct requests with their `json_entries` columns."""
    return f"""SELECT *, {json_entries(body_expr)}
        FROM (SELECT DISTINCT * FROM score_requests WHERE service = '{service}')"""


def _with_defaults(requests_sql: str, defaults: dict) -> str:
    return f"""SELECT *, unnest({list(defaults)}) AS feature,
        unnest({list(defaults.values())}::DOUBLE[]) AS fallback FROM ({requests_sql})"""


_NULL_AS_EMPTY = r"if(regexp_full_match(body, '[ \t\r\n]*null[ \t\r\n]*'), '{}', body)"

REQUEST_FEATURE_DEFAULTS_SQL = f"""
SELECT request_id, service, feature,
    if(list_contains(keys, feature), coalesce({json_number("feature")}, 0), fallback)
        AS feature_value,
    CASE WHEN NOT list_contains(keys, feature) THEN 'default'
        WHEN {json_number("feature")} IS NULL THEN 'zeroed' ELSE 'sent' END AS origin
FROM (
    {_with_defaults(service_requests("churn"), CHURN_DEFAULTS)} WHERE len(keys) > 0
    UNION ALL
    {_with_defaults(service_requests("duration", _NULL_AS_EMPTY), DURATION_DEFAULTS)}
    WHERE keys IS NOT NULL)"""

_COURSES = last_value("'number_of_courses_viewed'")
_INCOME = last_value("'annual_income'")

LEAD_REQUEST_RECORDS_SQL = f"""
SELECT request_id, keys IS NULL AS malformed, {last_value("'lead_source'")} ->> '$' AS lead_source,
    CASE WHEN json_type({_COURSES}) LIKE '%INT' THEN try_cast({_COURSES} AS INT) END
        AS number_of_courses_viewed,
    try_cast({_INCOME}::VARCHAR AS DOUBLE) AS annual_income
FROM ({service_requests("lead")})"""
