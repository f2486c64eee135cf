"""DuckDB SQL queries for the calendars and feature tables."""

from wardcast.plans import datasets_sql as shared

_VOLUME_HISTORY = f"""
    (lag(chegadas, 1) OVER w)::DOUBLE AS lag_1d, (lag(chegadas, 2) OVER w)::DOUBLE AS lag_2d,
    (lag(chegadas, 7) OVER w)::DOUBLE AS lag_7d, (lag(chegadas, 14) OVER w)::DOUBLE AS lag_14d,
    {shared.rolling_aggregate("avg", "chegadas", 7, 1)} AS media_movel_7d,
    {shared.rolling_aggregate("avg", "chegadas", 28, 1)} AS media_movel_28d,
    {shared.rolling_aggregate("stddev_samp", "chegadas", 7, 1)} AS std_movel_7d"""

HOLIDAY_CALENDAR = f"""
WITH {shared.HOLIDAYS_CTE},
spans AS (
    SELECT site_id, region_code, year(min(dt_entrada)) AS first_year, year(max(dt_entrada)) AS last_year
    FROM arrivals LEFT JOIN sites USING (site_id) GROUP BY ALL)
SELECT site_id, holiday AS day, string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) AS holiday_names,
    bool_or(h.region_code IS NULL) AS is_national
FROM spans s JOIN holidays h
    ON year(holiday) BETWEEN first_year AND last_year AND (h.region_code IS NULL OR h.region_code = s.region_code)
GROUP BY site_id, holiday"""

CALENDAR_FEATURES = f"""
WITH {shared.COUNTS_CTE}, {shared.dated(shared.date_spine("counts"))}
SELECT site_id, day, {shared.DATE_COLUMNS} FROM dated"""

VOLUME_FEATURE_MATRIX = f"""
WITH {shared.counts(shared.IS_IN_SCOPE)}, {shared.COMPLETE_DAYS_CTE},
series AS (SELECT * FROM {shared.date_spine("whole_days")} LEFT JOIN whole_days USING (site_id, day)),
{shared.dated("series")}, {shared.filled_weather_cte("dated")},
matrix AS (
    SELECT site_id, day, chegadas, {shared.DATE_COLUMNS}, {shared.WEATHER_COLUMNS}, {_VOLUME_HISTORY}
    FROM filled_in WINDOW w AS (PARTITION BY site_id ORDER BY day))
SELECT *, list_count([chegadas, {shared.WEATHER_COLUMNS}, lag_1d, lag_2d, lag_7d, lag_14d,
    media_movel_7d, media_movel_28d, std_movel_7d]) = 16 AS complete
FROM matrix"""

VOLUME_SPLIT_REPORT = f"""
SELECT site_id,
    CASE WHEN day <= DATE '2026-03-20' THEN 'train' WHEN day <= DATE '2026-04-03' THEN 'validation' ELSE 'test' END
        AS split,
    count(*) AS days, min(day) AS first_day, max(day) AS last_day, avg(chegadas) AS mean_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share_pct
FROM ({VOLUME_FEATURE_MATRIX}) WHERE complete GROUP BY site_id, split"""

SERVING_FEATURES = f"""
WITH {shared.DAILY_HISTORY_CTE}, {shared.FETCHED_WEATHER_CTE},
extended AS (
    SELECT * FROM history
    UNION ALL
    SELECT site_id, max(day) + unnest(range(1, 8))::INT, NULL FROM history GROUP BY site_id),
{shared.dated("extended")}
SELECT site_id, day AS dt_alvo, (count(*) FILTER (day >= DATE '2026-04-14') OVER w)::INT AS horizonte_dias,
    {shared.DATE_COLUMNS}, {shared.WEATHER_COLUMNS}, {_VOLUME_HISTORY}
FROM dated LEFT JOIN fetched USING (location_id, day)
WINDOW w AS (PARTITION BY site_id ORDER BY day) QUALIFY horizonte_dias > 0"""

# Each measure has a (lags, rolling means) pair; both map a number of days to the segments that use the feature.
_ALL_SEGMENTS = ("internado", "ps", "ambulatorial", "externo")
_INPATIENT, _EMERGENCY = ("internado",), ("ps",)
_SEGMENT_HISTORY = {
    "vl_total": (
        {
            1: ("internado", "ps", "externo"),
            2: _EMERGENCY,
            7: _ALL_SEGMENTS,
            14: ("ps", "ambulatorial", "externo"),
            21: _EMERGENCY,
        },
        {7: _ALL_SEGMENTS, 14: _EMERGENCY, 28: _EMERGENCY},
    ),
    "qt_atendimentos": ({1: _EMERGENCY, 7: ("ps", "ambulatorial")}, {7: _EMERGENCY}),
    "vl_uti": (
        {1: _INPATIENT, 7: _INPATIENT, 14: _INPATIENT},
        {7: _INPATIENT, 14: _INPATIENT},
    ),
    "qt_atend_uti": ({1: _INPATIENT, 7: _INPATIENT}, {7: _INPATIENT}),
    "vl_centro_cirurgico": ({1: _INPATIENT, 7: _INPATIENT}, {7: _INPATIENT}),
    "vl_hemodinamica": ({7: _INPATIENT}, {7: _INPATIENT}),
}


def _segment_feature_columns() -> str:
    columns = []
    for measure, (lags, rolling_means) in _SEGMENT_HISTORY.items():
        for days, segments in lags.items():
            lag_expr = f"(lag({measure}, {days}) OVER w)::DOUBLE"
            columns.append(
                f"CASE WHEN segment IN {list(segments)} THEN {lag_expr} END AS {measure}_lag_{days}d"
            )
        for days, segments in rolling_means.items():
            mean_expr = shared.rolling_aggregate("avg", measure, days, 1)
            columns.append(
                f"CASE WHEN segment IN {list(segments)} THEN {mean_expr} END AS {measure}_mm_{days}d"
            )
    return ",\n    ".join(columns)


SEGMENT_FEATURE_MATRIX = f"""
WITH {shared.PANEL_CTE}, {shared.dated("panel")}, {shared.CACHED_WEATHER_CTE}
SELECT site_id, segment, day, vl_total, {shared.CALENDAR_COLUMNS},
    flag_clinica_removida AS flag_cardiologia_removida, {shared.WEATHER_COLUMNS},
    {_segment_feature_columns()},
    list_count([{shared.WEATHER_COLUMNS}]) = 8
        AND row_number() OVER w > CASE segment WHEN 'ps' THEN 28 ELSE 14 END
        AND (segment <> 'ambulatorial' OR vl_total > 0) AS usable
FROM dated LEFT JOIN cached USING (location_id, day) WINDOW w AS (PARTITION BY site_id, segment ORDER BY day)"""
