"""Feature definitions for all models, shared by training and serving.

The builders expect gap-free daily rows that already include holiday flags and weather. History features use
only earlier days, and are null if their lookback includes an unknown day or extends before the series starts.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, row_number, struct, when

from wardcast.functions.dates import (
    calendar_flags,
    calendar_parts,
    cyclical_encoding,
    interval_flag,
    step_flag,
)
from wardcast.functions.documents import feature_hash, feature_snapshot
from wardcast.functions.labels import map_to_label
from wardcast.functions.numbers import snap_to_zero
from wardcast.operators.holidays import HOLIDAY_FLAGS
from wardcast.operators.windows import (
    forward_fill,
    day_ordered_window,
    lagged,
    trailing_mean,
    trailing_std,
)
from wardcast.settings import (
    CLINIC_REMOVED_ON,
    HORIZON_DAYS,
    OUTBREAK,
    WEATHER_MEASURES,
)


class HistoryFeature(NamedTuple):
    """A lag or rolling feature: ``statistic`` applied to ``measure`` with a lookback of ``days`` days."""

    statistic: Callable[[str, Sequence[str], int], Column]
    measure: str
    days: int


def _lag_and_rolling_features(
    measure: str, lags: Sequence[int], means: Sequence[int] = ()
) -> dict[str, HistoryFeature]:
    return {
        **{
            f"{measure}_lag_{days}d": HistoryFeature(lagged, measure, days)
            for days in lags
        },
        **{
            f"{measure}_mm_{days}d": HistoryFeature(trailing_mean, measure, days)
            for days in means
        },
    }


# Feature names, in model input order.
CALENDAR_FEATURES = (
    "ano",
    "mes",
    "dia_mes",
    "dia_semana",
    "dia_ano",
    "semana_ano",
    "trimestre",
    "is_segunda",
    "is_fim_semana",
    "is_primeira_quinzena",
    "dia_semana_sin",
    "dia_semana_cos",
    "mes_sin",
    "mes_cos",
    *HOLIDAY_FLAGS,
)
OUTBREAK_FLAG = "flag_surto_dengue_2024"
CLINIC_FLAG = "flag_clinica_removida"
DATE_FEATURES = (*CALENDAR_FEATURES, OUTBREAK_FLAG, CLINIC_FLAG)

VOLUME_HISTORY = {
    **{
        f"lag_{days}d": HistoryFeature(lagged, "chegadas", days)
        for days in (1, 2, 7, 14)
    },
    **{
        f"media_movel_{days}d": HistoryFeature(trailing_mean, "chegadas", days)
        for days in (7, 28)
    },
    "std_movel_7d": HistoryFeature(trailing_std, "chegadas", 7),
}
VOLUME_FEATURES = (*DATE_FEATURES, *WEATHER_MEASURES, *VOLUME_HISTORY)

# The revenue models use a different column name for the clinic removal flag.
SEGMENT_CLINIC_FLAG = "flag_cardiologia_removida"
SEGMENT_SHARED_FEATURES = (*CALENDAR_FEATURES, SEGMENT_CLINIC_FLAG, *WEATHER_MEASURES)

# All history features of the revenue models, and the subset used by each segment.
_TOTALS = {
    **_lag_and_rolling_features("vl_total", lags=(1, 2, 7, 14, 21), means=(7, 14, 28)),
    **_lag_and_rolling_features("qt_atendimentos", lags=(1, 7), means=(7,)),
}
_SECTORS = {
    **_lag_and_rolling_features("vl_uti", lags=(1, 7, 14), means=(7, 14)),
    **_lag_and_rolling_features("qt_atend_uti", lags=(1, 7), means=(7,)),
    **_lag_and_rolling_features("vl_centro_cirurgico", lags=(1, 7), means=(7,)),
    **_lag_and_rolling_features("vl_hemodinamica", lags=(7,), means=(7,)),
}
REVENUE_HISTORY = {**_TOTALS, **_SECTORS}
SEGMENT_HISTORY = {
    "internado": (
        *_SECTORS,
        *_lag_and_rolling_features("vl_total", lags=(1, 7), means=(7,)),
    ),
    "ps": (*_TOTALS,),
    "ambulatorial": (
        *_lag_and_rolling_features("vl_total", lags=(7, 14), means=(7,)),
        "qt_atendimentos_lag_7d",
    ),
    "externo": (*_lag_and_rolling_features("vl_total", lags=(1, 7, 14), means=(7,)),),
}

# Maximum lookback across all features.
LOOKBACK_DAYS = max(
    feature.days for feature in (*VOLUME_HISTORY.values(), *REVENUE_HISTORY.values())
)
# Scoring also needs the last known features of a series, whose history may end up to one horizon before today.
SCORING_DAYS = LOOKBACK_DAYS + HORIZON_DAYS


def _calendar_columns() -> dict[str, Column]:
    date_parts = calendar_parts("day")
    return {
        **date_parts,
        **calendar_flags("day"),
        **cyclical_encoding("dia_semana", date_parts["dia_semana"], 7),
        **cyclical_encoding("mes", date_parts["mes"], 12),
    }


def _with_history_features(
    daily: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, HistoryFeature],
    **extra_cols: Column,
) -> DataFrame:
    """Add the history features and any ``extra_cols`` over the same window in a single pass."""
    double_cols = {
        f"_{measure}": col(measure).cast("double")
        for _, measure, _ in features.values()
    }
    history_cols = {
        name: statistic(f"_{measure}", keys, days)
        for name, (statistic, measure, days) in features.items()
    }
    snapped_cols = {
        name: snap_to_zero(name)
        for name, feature in features.items()
        if feature.statistic is not lagged
    }
    return (
        daily.withColumns(double_cols)
        .withColumns(history_cols | extra_cols)
        .withColumns(snapped_cols)
        .drop(*double_cols)
    )


def with_event_flags(daily: DataFrame) -> DataFrame:
    """Add 0/1 flags for the outbreak period and the period since the clinic was removed."""
    return daily.withColumns(
        {
            OUTBREAK_FLAG: interval_flag("day", OUTBREAK),
            CLINIC_FLAG: step_flag("day", CLINIC_REMOVED_ON),
        }
    )


def with_date_features(daily: DataFrame) -> DataFrame:
    """Add the date parts, their cyclical encodings and the event flags."""
    return with_event_flags(daily.withColumns(_calendar_columns()))


def with_volume_features(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the history and date features in ``VOLUME_FEATURES`` to daily arrival counts (``chegadas``)."""
    return with_date_features(_with_history_features(daily, keys, VOLUME_HISTORY))


def with_segment_features(panel_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the shared and segment-specific features. History features that a segment does not use are null.

    All segments are computed in a single window pass. ``warmed_up`` is true once the series has enough history
    to cover the longest lookback of the row's segment.
    """
    masked_cols = {}
    for name in REVENUE_HISTORY:
        segments = [
            segment for segment, features in SEGMENT_HISTORY.items() if name in features
        ]
        if len(segments) < len(SEGMENT_HISTORY):
            masked_cols[name] = when(col("segment").isin(segments), col(name))
    lookbacks = {
        segment: max(REVENUE_HISTORY[name].days for name in names)
        for segment, names in SEGMENT_HISTORY.items()
    }
    shared_cols = {
        **_calendar_columns(),
        SEGMENT_CLINIC_FLAG: step_flag("day", CLINIC_REMOVED_ON),
    }
    enriched_df = panel_df.withColumns(
        {**shared_cols, "_reach": map_to_label("segment", lookbacks)}
    )
    has_full_lookback = row_number().over(day_ordered_window(keys)) > col("_reach")
    features_df = _with_history_features(
        enriched_df, keys, REVENUE_HISTORY, warmed_up=has_full_lookback
    )
    return features_df.withColumns(masked_cols).drop("_reach")


def with_feature_snapshot(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a JSON snapshot of each row's features (``features_usadas``) and its hash (``hash_features``)."""
    snapshot_df = rows.withColumn("features_usadas", feature_snapshot(features))
    return snapshot_df.withColumn("hash_features", feature_hash("features_usadas"))


def with_last_known(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add a ``last_known`` struct with the forward-filled value of each given feature."""
    return df.withColumn(
        "last_known",
        struct(*[forward_fill(name, keys).alias(name) for name in features]),
    )


def impute_last_known(rows: DataFrame) -> DataFrame:
    """Replace features with their ``last_known`` values, since later forecast days have no previous-day actuals."""
    feature_names = rows.schema["last_known"].dataType.names
    return rows.withColumns(
        {name: col("last_known")[name] for name in feature_names}
    ).drop("last_known")
