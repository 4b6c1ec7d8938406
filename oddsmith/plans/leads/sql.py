"""Reference SQL for the results of the lead jobs."""

from oddsmith.plans import sql
from oddsmith.plans.leads.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from oddsmith.plans.requests.sql import json_number, json_string, service_requests
from oddsmith.plans.sql import ratio, ratio_or_zero

LEAD_CLEANING_SQL = f"""
SELECT * REPLACE (
    {sql.format_each("coalesce(" + sql.normalize_text("{}") + ", 'NA') AS {}", CATEGORICAL_FEATURES)},
    {sql.format_each(sql.finite_or_zero("{}") + " AS {}", NUMERIC_FEATURES)})
FROM leads WHERE converted IN (0, 1)"""

_SCORED_LEADS = f"""(
    SELECT coalesce({sql.normalize_text("lead_source")}, 'NA') AS source, lead_score AS value,
        converted AS y
    FROM leads WHERE converted IN (0, 1) AND isfinite(lead_score))"""
_AT_THRESHOLDS = f"""(
    SELECT *, step * 0.01::DOUBLE AS threshold
    FROM (SELECT *, unnest(range(101))::INT AS step FROM {_SCORED_LEADS}))"""
_CONFUSION_COUNTS = """
    count(*) FILTER (y = 0 AND value < threshold) AS tn,
    count(*) FILTER (y = 0 AND value >= threshold) AS fp,
    count(*) FILTER (y = 1 AND value < threshold) AS fn,
    count(*) FILTER (y = 1 AND value >= threshold) AS tp, count(*) AS n"""
_RATES = f"""
    {ratio_or_zero("tp", "tp + fp")} AS precision, {ratio_or_zero("tp", "tp + fn")} AS recall,
    {ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1, {ratio("fp", "fp + tn")} AS fpr"""

LEAD_FEATURE_AUC_SQL = f"""
WITH clean AS MATERIALIZED ({LEAD_CLEANING_SQL}),
areas AS ({sql.auc_by("feature", sql.unpivot("clean", NUMERIC_FEATURES, "DOUBLE", "converted AS y"))})
SELECT *, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, feature) = 1 AS is_best
FROM (SELECT feature, greatest(auc, 1 - auc) AS auc, areas.auc < 0.5 AS inverted FROM areas)"""

LEAD_CORRELATION_MATRIX_SQL = sql.correlation_matrix(
    LEAD_CLEANING_SQL, "lead_id", [*NUMERIC_FEATURES, "converted"]
)

LEAD_MUTUAL_INFORMATION_SQL = sql.mutual_information(
    LEAD_CLEANING_SQL, CATEGORICAL_FEATURES, "converted"
)

LEAD_CONFUSION_BY_SOURCE_SQL = f"""
SELECT source, tn, fp, fn, tp, [tn / n, fp / n, fn / n, tp / n] AS cell_shares,
    (tp + tn) / n AS accuracy, (tn + fp) / n AS baseline_accuracy, {_RATES}
FROM (SELECT source, {_CONFUSION_COUNTS} FROM (SELECT *, 0.5 AS threshold FROM {_SCORED_LEADS}) GROUP BY source)"""

LEAD_CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT class, count(*) FILTER (y = class) AS support,
        count(*) FILTER (predicted = class) AS claimed,
        count(*) FILTER (y = class AND predicted = class) AS found,
        {ratio_or_zero("found", "claimed")} AS p, {ratio_or_zero("found", "support")} AS r,
        {ratio_or_zero("2 * p * r", "p + r")} AS f, avg((y = predicted)::INT) AS accuracy
    FROM (SELECT y, (value >= 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {_SCORED_LEADS})
    GROUP BY class)
SELECT 'class_' || class AS line, p AS precision, r AS recall, f AS f1, support, accuracy
FROM classes
UNION ALL
SELECT line, {sql.format_each("sum({} * weight) / sum(weight)", "prf")}, sum(support)::BIGINT, accuracy
FROM (
    SELECT *, unnest(['macro_avg', 'weighted_avg']) AS line, unnest([1, support]) AS weight
    FROM classes)
GROUP BY line, accuracy"""

LEAD_THRESHOLD_SWEEP_SQL = f"""
SELECT *, row_number() OVER (ORDER BY f1 DESC, step) = 1 AS is_best_f1,
    tp > 0 AND row_number() OVER (ORDER BY tp = 0, abs("precision" - recall), step) = 1
        AS is_crossing
FROM (
    SELECT step, threshold, tp, fp, fn, tn, (tp + tn) / n AS accuracy, {_RATES}
    FROM (SELECT step, threshold, {_CONFUSION_COUNTS} FROM {_AT_THRESHOLDS} GROUP BY step, threshold))"""

LEAD_SWEEP_AUC_SQL = f"""
WITH points AS (
    SELECT source, threshold, {_RATES}
    FROM (SELECT source, threshold, {_CONFUSION_COUNTS} FROM {_AT_THRESHOLDS} GROUP BY source, threshold)
    WHERE tp + fn > 0 AND fp + tn > 0),
closed AS (
    SELECT source, fpr, recall FROM points
    UNION SELECT source, unnest([0, 1]), unnest([0, 1]) FROM points)
SELECT source, sum(strip) AS area
FROM (
    SELECT source, (fpr - lag(fpr) OVER curve) * (recall + lag(recall) OVER curve) / 2 AS strip
    FROM closed WINDOW curve AS (PARTITION BY source ORDER BY fpr, recall))
GROUP BY source"""

LEAD_ROC_CURVE_SQL = f"""
WITH steps AS (
    SELECT value AS threshold, count(*) FILTER (y = 1) AS up, count(*) FILTER (y = 0) AS across
    FROM {_SCORED_LEADS} GROUP BY value),
kept AS (
    SELECT threshold, sum(up) OVER falling AS tp, sum(across) OVER falling AS fp
    FROM steps WINDOW falling AS (ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1 OR up IS DISTINCT FROM lead(up) OVER falling
        OR across <> lead(across) OVER falling
    UNION ALL SELECT NULL, 0, 0),
points AS (
    SELECT row_number() OVER (ORDER BY tp + fp) - 1 AS point, threshold,
        tp::BIGINT AS tp, fp::BIGINT AS fp, tp / max(tp) OVER () AS tpr, fp / max(fp) OVER () AS fpr
    FROM kept QUALIFY max(tp) OVER () > 0 AND max(fp) OVER () > 0)
SELECT * EXCLUDE (strip), coalesce(sum(strip) OVER (ORDER BY point), 0) AS area
FROM (
    SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS strip
    FROM points WINDOW curve AS (ORDER BY point))"""

LEAD_AUC_BY_SOURCE_SQL = sql.auc_by(
    "source",
    f"FROM {_SCORED_LEADS} UNION ALL SELECT 'ALL', value, y FROM {_SCORED_LEADS}",
)

LEAD_LOG_LOSS_SQL = f"""
SELECT lead_source AS source, count(*) AS n_leads,
    avg(greatest(z, 0) - z * converted + ln(1 + exp(-abs(z)))) AS log_loss,
    avg(((z > 0)::INT = converted)::INT) AS accuracy
FROM (SELECT *, 4 * lead_score + 0.5 * interaction_count - 3 AS z FROM ({LEAD_CLEANING_SQL}))
GROUP BY lead_source"""

LEAD_FEATURE_ENCODING_SQL = f"""
WITH clean AS MATERIALIZED ({sql.with_split(LEAD_CLEANING_SQL, "lead_id", 42)}),
indicators AS (
    SELECT feature || '=' || value AS feature, 1 AS value, lead_id, split
    FROM ({sql.unpivot("clean", CATEGORICAL_FEATURES, "VARCHAR", "lead_id, split")})),
layout AS (
    SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_index
    FROM (
        SELECT feature FROM indicators WHERE split = 'train' UNION SELECT unnest({list(NUMERIC_FEATURES)})))
SELECT lead_id, split, feature_index, feature, value AS feature_value
FROM ({sql.unpivot("clean", NUMERIC_FEATURES, "DOUBLE", "lead_id, split")} UNION ALL FROM indicators)
JOIN layout USING (feature) WHERE value <> 0"""

LEAD_SCORING_BY_VERSION_SQL = f"""
WITH records AS (
    SELECT request_id, coalesce(model_version, 'v1') AS version, keys,
        coalesce({json_number("'number_of_courses_viewed'")}, 0) AS courses,
        coalesce({json_number("'annual_income'")}, 0) AS income,
        {json_string("'lead_source'")} AS source
    FROM ({service_requests("lead")}))
SELECT request_id, version AS model_version,
    CASE WHEN keys IS NULL THEN 'malformed' WHEN version IN ('v1', 'v2') THEN 'ok'
        ELSE 'unknown_version' END AS status,
    CASE WHEN status = 'ok' THEN 1 / (1 + exp(-CASE version
        WHEN 'v1' THEN -1.2 + 0.4 * courses + 0.000008 * income
            + CASE source WHEN 'paid_ads' THEN -0.6 WHEN 'word_of_mouth' THEN 0.9 ELSE 0 END
        ELSE -1 + 0.45 * courses + 0.000005 * income
            + CASE source WHEN 'paid_ads' THEN -0.7 WHEN 'word_of_mouth' THEN 0.8
                WHEN 'newsletter' THEN 0.1 ELSE 0 END
        END)) END AS conversion_probability
FROM records"""
