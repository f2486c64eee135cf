"""DuckDB SQL versions of the segment reports."""

from wardcast.plans import datasets_sql as shared

_LAG_COLUMNS = ", ".join(
    f"(lag({name}, {days}) OVER w)::DOUBLE AS {name}_lag_{days}"
    for name in ("vl_total", "qt_atendimentos")
    for days in (1, 7, 14)
)
_FEATURE_SCREEN_CTES = f"""{shared.PANEL_CTE},
candidates AS (
    SELECT site_id, segment, vl_total, COLUMNS(* EXCLUDE (site_id, segment, day, vl_total))::DOUBLE, {_LAG_COLUMNS}
    FROM panel WINDOW w AS (PARTITION BY site_id, segment ORDER BY day)),
links AS (
    SELECT site_id, segment, feature, {shared.correlation("reading", "vl_total")} AS r
    FROM (UNPIVOT candidates ON COLUMNS(* EXCLUDE (site_id, segment, vl_total)) INTO NAME feature VALUE reading)
    GROUP BY site_id, segment, feature),
screened AS (
    SELECT *,
        (row_number() OVER (PARTITION BY site_id, segment ORDER BY round(abs(r), 9) DESC, feature))::INT
            AS feature_rank,
        contains(feature, '_lag_') AS is_lagged
    FROM links WHERE r IS NOT NULL QUALIFY feature_rank <= 15)"""

SEGMENT_TRENDS = f"""
WITH {shared.PANEL_CTE}
SELECT site_id, segment, day, vl_total, {shared.rolling_aggregate("avg", "vl_total", 13, 0)} AS total_14d,
    {shared.rolling_aggregate("avg", "vl_total", 29, 0)} AS total_30d
FROM panel WINDOW w AS (PARTITION BY site_id, segment ORDER BY day)"""

SEGMENT_WEEKDAY_INDEX = f"""
WITH {shared.PANEL_CTE},
means AS (
    SELECT site_id, segment, weekday, coalesce(avg(vl_total) FILTER (isodow(day) - 1 = weekday), 0) AS mean_total
    FROM (SELECT *, unnest(range(7))::INT AS weekday FROM panel) GROUP BY site_id, segment, weekday)
SELECT * EXCLUDE (usual), 100 * mean_total / nullif({shared.zero_out_float_noise("usual")}, 0) AS index_pct
FROM (SELECT *, avg(mean_total) OVER (PARTITION BY site_id, segment) AS usual FROM means)"""

SEGMENT_HISTOGRAMS = f"""
WITH {shared.PANEL_CTE},
scaled AS (
    SELECT site_id, segment, 'raw' AS value_scale, (100 * vl_total)::DOUBLE AS x, 100 AS unit FROM panel
    UNION ALL
    SELECT site_id, segment, 'log', ln(1 + vl_total), 1 FROM panel WHERE vl_total > -1),
ranges AS (
    SELECT site_id, segment, value_scale, unit, min(x) AS low, max(x) AS high
    FROM scaled GROUP BY ALL HAVING low < high),
binned AS (
    SELECT site_id, segment, value_scale, least(floor(50 * (x - low) / (high - low)) + 1, 50)::INT AS bin,
        count(*) AS days
    FROM scaled JOIN ranges USING (site_id, segment, value_scale) GROUP BY ALL)
SELECT site_id, segment, value_scale, bin, (low + (bin - 1) * (high - low) / 50) / unit AS bin_low,
    (low + bin * (high - low) / 50) / unit AS bin_high, coalesce(days, 0) AS days
FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM ranges)
    LEFT JOIN binned USING (site_id, segment, value_scale, bin)"""

CLINIC_REMOVAL_IMPACT = f"""
WITH {shared.PANEL_CTE},
sides AS (
    SELECT *, day BETWEEN DATE '2025-11-22' AND DATE '2026-01-20' AS is_before,
        day BETWEEN DATE '2026-01-22' AND DATE '2026-03-22' AS is_after
    FROM panel)
SELECT site_id, segment, count(*) FILTER (is_before) AS days_before, count(*) FILTER (is_after) AS days_after,
    avg(vl_total) FILTER (is_before) AS mean_before, avg(vl_total) FILTER (is_after) AS mean_after,
    mean_after - mean_before AS delta, 100 * delta / nullif(mean_before, 0) AS delta_pct,
    coalesce(round(abs(delta_pct), 9) > 10, false) AS material
FROM sides GROUP BY site_id, segment"""

INTENSIVE_CARE_CORRELATION = f"""
WITH {shared.PANEL_CTE}
SELECT site_id, count(*) AS days, {shared.correlation("vl_uti", "vl_total")} AS revenue_r,
    {shared.correlation("qt_atend_uti", "vl_total")} AS encounters_r,
    coalesce(revenue_r > 0.5 OR encounters_r > 0.5, false) AS strong
FROM panel WHERE segment = 'internado' GROUP BY site_id"""

SEGMENT_FEATURE_SCREEN = f"WITH {_FEATURE_SCREEN_CTES} SELECT * FROM screened"

SEGMENT_AUTOCORRELATION = f"""
WITH {shared.PANEL_CTE}, {shared.acf_cte("panel", "site_id, segment", "vl_total")}
{shared.acf_with_bands_query("site_id, segment")}"""


def _skewness_sql(column: str) -> str:
    return f"CASE WHEN count({column}) < 3 THEN NULL WHEN count(DISTINCT {column}) = 1 THEN 0 ELSE skewness({column}) END"


SEGMENT_FINDINGS = f"""
WITH {_FEATURE_SCREEN_CTES},
shapes AS (
    SELECT site_id, segment, count(*) AS days, avg(vl_total) AS mean_total,
        count(*) FILTER (vl_total = 0) AS zero_days, {_skewness_sql("vl_total")} AS skew, {_skewness_sql("logged")} AS log_skew,
        coalesce(skew > 0.8, false) AS use_log
    FROM (SELECT *, CASE WHEN vl_total > -1 THEN ln(1 + vl_total) END AS logged FROM panel)
    GROUP BY site_id, segment),
leaders AS (
    SELECT site_id, segment, string_agg(feature, ',' ORDER BY feature_rank) AS features
    FROM screened WHERE feature_rank <= 3 GROUP BY ALL)
SELECT shapes.*, coalesce(features, '') AS top_features FROM shapes LEFT JOIN leaders USING (site_id, segment)"""

SEGMENT_NAIVE_BACKTEST = f"""
WITH {shared.PANEL_CTE},
tail AS (SELECT * FROM panel QUALIFY day > max(day) OVER (PARTITION BY site_id, segment) - 60)
SELECT a.site_id, a.segment, count(*) AS days, avg(a.vl_total) AS mean_actual,
    avg(abs(a.vl_total - b.vl_total)) AS mae,
    CASE WHEN mean_actual > 0 THEN 100 * mae / mean_actual ELSE 0 END AS mae_pct
FROM tail a JOIN tail b ON a.site_id = b.site_id AND a.segment = b.segment AND a.day = b.day + 7
GROUP BY a.site_id, a.segment"""

SEGMENT_MEAN_BASELINE = f"""
WITH {shared.PANEL_CTE},
open_days AS (SELECT * FROM panel WHERE segment <> 'ambulatorial' OR vl_total > 0),
baselines AS (
    SELECT site_id, segment, avg(vl_total) AS baseline
    FROM (
        SELECT * FROM open_days WHERE day <= DATE '2026-01-20'
        QUALIFY row_number() OVER (PARTITION BY site_id, segment ORDER BY day DESC) <= 7)
    GROUP BY ALL)
SELECT site_id, segment, baseline, count(*) AS test_days, avg(vl_total) AS mean_actual,
    avg(abs(vl_total - baseline)) AS mae
FROM open_days JOIN baselines USING (site_id, segment) WHERE day > DATE '2026-02-20' GROUP BY ALL"""
