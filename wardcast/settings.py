"""Care network settings shared by reports, features and jobs."""

from dataclasses import dataclass
from datetime import date, time


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date


@dataclass(frozen=True)
class Cutoffs:
    """Inclusive end dates of the training and validation sets. Later dates form the test set."""

    train_end: date
    validation_end: date

    def __post_init__(self) -> None:
        if self.validation_end < self.train_end:
            raise ValueError(
                f"validation ends on {self.validation_end}, before training ({self.train_end})"
            )


# Key columns of the arrivals and revenue series, respectively.
SITE = ("site_id",)
SITE_SEGMENT = ("site_id", "segment")

# Default business date for jobs, and the time of day used to timestamp the daily run.
TODAY = date(2026, 4, 14)
RUN_TIME = time(4, 30)
HORIZON_DAYS = 7

# This clinic was removed from the emergency room, permanently lowering ER volume.
REMOVED_CLINIC = "Cardiologia"
CLINIC_REMOVED_ON = date(2026, 1, 21)

# The dengue outbreak period flagged in models, and the wider season used to measure its excess volume.
OUTBREAK = Period(date(2023, 12, 15), date(2024, 4, 15))
OUTBREAK_SEASON = Period(date(2023, 12, 1), date(2024, 5, 31))

# Registry name of the arrivals model, and its first, currently served and next versions.
VOLUME_MODEL = "ps_volume"
FIRST_VERSION = "v1.0"
SERVED_VERSION = "v2.0"
NEXT_VERSION = "v3.0"

# Chronological splits of the first arrivals model, its retrained version and the revenue models.
VOLUME_CUTOFFS = Cutoffs(date(2025, 12, 31), date(2026, 2, 28))
RETRAINING_CUTOFFS = Cutoffs(date(2026, 3, 20), date(2026, 4, 3))
REVENUE_CUTOFFS = Cutoffs(date(2026, 1, 20), date(2026, 2, 20))

# Maps care types, as spelled in the billing data, to segment codes.
SEGMENT_OF_CARE_TYPE = {
    "Internado": "internado",
    "Pronto socorro": "ps",
    "Atendimento Ambulatorial": "ambulatorial",
    "Externo": "externo",
}
SEGMENTS = tuple(SEGMENT_OF_CARE_TYPE.values())

# Segments that close on some days. They are modelled and evaluated only on days with revenue.
PART_TIME_SEGMENTS = ("ambulatorial",)

# Revenue groups and hospital sectors with dedicated columns in the daily revenue tables.
REVENUE_GROUPS = (
    "materiais",
    "medicamentos",
    "procedimentos",
    "diarias",
    "taxas",
    "honorarios",
    "laboratorio",
    "radiologia",
    "sadt",
    "opme",
    "gases",
    "dietas",
    "pacotes",
    "extras",
)
SECTORS = ("uti", "centro_cirurgico", "hemodinamica")

# Maps each daily weather measure to its weather API field names, with the current name first.
WEATHER_FIELDS = {
    "temp_max": ("temperature_2m_max",),
    "temp_min": ("temperature_2m_min",),
    "temp_media": ("temperature_2m_mean",),
    "precipitacao_mm": ("precipitation_sum",),
    "chuva_mm": ("rain_sum",),
    "horas_chuva": ("precipitation_hours",),
    "umidade_media": ("relative_humidity_2m_mean",),
    "vento_max": ("wind_speed_10m_max", "windspeed_10m_max"),
}
WEATHER_MEASURES = tuple(WEATHER_FIELDS)
