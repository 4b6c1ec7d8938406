"""SQL equivalents of the user churn jobs."""

from oddsmith.plans import sql
from oddsmith.plans.user_churn.features import FEATURES
from oddsmith.plans.user_churn.reports import ENGAGEMENT_FEATURES, FLAG_FEATURES

_AS_OF = "epoch_us(TIMESTAMP '2026-01-01')"

USER_CHURN_FEATURES_SQL = f"""
WITH roles AS (
    SELECT user_id, count(DISTINCT workspace_id) AS workspaces,
        count(DISTINCT organization_id) AS organizations, count(DISTINCT role_name) AS n_roles,
        bool_or(role_name = 'admin') AS admin, bool_or(role_name = 'guest') AS guest
    FROM memberships GROUP BY user_id)
SELECT user_id, md5(email) AS user_hash,
    (last_login_at < TIMESTAMP '2026-01-01' - INTERVAL 30 DAYS)::INT AS churned,
    {sql.is_free_mail("email")} AS is_generic_email,
    {sql.flag("account_active = 1")} AS account_active,
    login_count, coalesce(fail_login_count, 0) AS fail_login_count,
    ({_AS_OF} - epoch_us(created_at)) / 8.64e10 AS days_since_signup,
    ({_AS_OF} - epoch_us(last_login_at)) / 8.64e10 AS days_since_last_login,
    hour(created_at)::INT AS signup_hour, dayofweek(created_at)::INT AS signup_day_of_week,
    month(created_at)::INT AS signup_month, hour(last_login_at)::INT AS last_login_hour,
    dayofweek(last_login_at)::INT AS last_login_day_of_week,
    {sql.flag("regexp_matches(first_name, '[^ ]')")} AS has_first_name,
    {sql.flag("regexp_matches(last_name, '[^ ]')")} AS has_last_name,
    has_first_name + has_last_name AS profile_completeness,
    coalesce(workspaces, 0)::INT AS workspace_count,
    coalesce(organizations, 0)::INT AS organization_count, coalesce(n_roles, 0)::INT AS role_count,
    {sql.flag("admin")} AS is_admin, {sql.flag("guest")} AS is_guest,
    {sql.flag("regexp_matches(avatar_url, '[^ ]')")} AS has_avatar,
    {sql.flag("mfa_enabled = 1")} AS mfa_enabled,
    login_count / days_since_signup AS login_frequency
FROM accounts LEFT JOIN roles USING (user_id)
WHERE days_since_signup >= 30 AND login_count > 0 AND last_login_at IS NOT NULL"""

_USERS_CTE = f"WITH users AS MATERIALIZED ({USER_CHURN_FEATURES_SQL})"

CHURN_BOX_STATS_SQL = f"""{_USERS_CTE},
numbers AS ({sql.unpivot("users", ENGAGEMENT_FEATURES, "DOUBLE", "churned")}),
boxes AS (
    SELECT feature, churned, count(*) AS n_users, quantile_cont(value, 0.25) AS q1,
        median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM numbers GROUP BY ALL)
SELECT feature, churned, n_users, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
    max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM numbers JOIN boxes USING (feature, churned))
GROUP BY ALL"""

CHURN_FEATURE_CONTRAST_SQL = f"""{_USERS_CTE}
SELECT feature, avg(value) FILTER (churned = 0) AS mean_active,
    avg(value) FILTER (churned = 1) AS mean_churned,
    if(mean_active = 0, 0 * mean_churned, 100 * (mean_churned - mean_active) / mean_active)
        AS gap_percent,
    {sql.correlation("value", "churned")} AS correlation,
    row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS place
FROM ({sql.unpivot("users", FEATURES, "DOUBLE", "churned")}) GROUP BY feature"""

CHURN_FLAG_RATES_SQL = f"""{_USERS_CTE}
SELECT feature, value AS flag, count(*) AS n_users, avg(churned) AS churn_rate,
    avg(churned) / nullif((SELECT avg(churned) FROM users), 0) AS risk
FROM ({sql.unpivot("users", FLAG_FEATURES, "INT", "churned")}) GROUP BY 1, 2"""
