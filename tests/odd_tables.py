"""Small synthetic input tables that deliberately cover edge cases.

Site 1 is typical, with one discontinued clinic. Site 2 has sparse data that lags by several days. Site 3 has
constant values. Site 4 was open for one day. Site 5 has nine days of history. Site 6 closed before the others
opened. Site 99 is missing from the sites table.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count

from wardcast.settings import (
    REVENUE_GROUPS,
    SEGMENT_OF_CARE_TYPE,
    TODAY,
    WEATHER_FIELDS,
    WEATHER_MEASURES,
)

NAN = float("nan")
CLINICS = [
    "Geral",
    "Geral",
    "Pediatria",
    None,
    "",
    "cardiologia",
    "Cardiologia ",
    "Clínica",
    "Clínica",
]
CARE_TYPES = list(SEGMENT_OF_CARE_TYPE)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def at(day: date, hour: int = 0, minute: int = 0) -> datetime:
    return datetime.combine(day, time(hour, minute))


def sites() -> list[dict]:
    site_locations = {
        1: (10, "north"),
        2: (20, "south"),
        3: (None, None),
        4: (30, "nowhere"),
        5: (10, "North"),
        6: (20, ""),
    }
    return [
        {
            "site_id": site_id,
            "site_name": f"site {site_id}",
            "location_id": location_id,
            "region_code": region,
        }
        for site_id, (location_id, region) in site_locations.items()
    ]


def holiday_rules() -> list[dict]:
    columns = (
        "region_code",
        "holiday_name",
        "rule_month",
        "rule_day",
        "easter_offset",
        "first_year",
        "last_year",
    )
    rules = [
        (None, "New Year", 1, 1, None, None, None),
        (None, "New Year", 1, 1, None, None, None),
        ("north", "Ábaco Day", 1, 1, None, None, None),
        (None, "Second Day", 1, 2, None, 2026, None),
        (None, "Good Friday", None, None, -2, None, None),
        ("north", "Offset wins", 6, 1, -47, None, None),
        ("north", "Long before Easter", None, None, -120, 2026, 2026),
        ("south", "Long after Easter", None, None, 700, None, 2024),
        ("south", "Leap Day", 2, 29, None, None, None),
        ("", "Blank region", 12, 1, None, None, None),
        (None, "No such month", 13, 1, None, None, None),
        (None, "No date", None, None, None, None, None),
        (None, "Years reversed", 3, 3, None, 2026, 2024),
    ]
    return [
        {"rule_id": rule_id, **dict(zip(columns, rule, strict=True))}
        for rule_id, rule in enumerate(rules)
    ]


def arrivals(rng: random.Random) -> list[dict]:
    visits = []
    for days_back in range(260):
        visits += [
            (1, days_ago(days_back), rng.choice(CLINICS))
            for _ in range(90 if days_back == 100 else rng.randint(8, 14))
        ]
        visits += [(1, days_ago(days_back), "Cardiologia")] * (
            3 if days_back > 83 else 0
        )
    visits += [
        (2, days_ago(days_back), rng.choice(CLINICS))
        for days_back in [3, 3, *rng.choices(range(4, 900), k=500)]
    ]
    visits += [(3, days_ago(days_back), "Geral") for days_back in range(1, 80)] * 2
    visits += [(4, days_ago(50), "Cardiologia")] * 3
    visits += [
        (5, days_ago(days_back), None)
        for days_back in range(9)
        for _ in range(days_back + 1)
    ]
    visits += [
        (6, date(2023, 12, 31) - timedelta(days=days_back), "Geral")
        for days_back in rng.choices(range(16), k=70)
    ]
    visits += [
        (99, days_ago(days_back), rng.choice(CLINICS))
        for days_back in [-2, *rng.choices(range(1, 120), k=400)]
    ]
    return [
        {
            "nr_atendimento": visit_id,
            "site_id": site_id,
            "dt_entrada": at(day, rng.choice([0, 0, 9, 23]), rng.choice([0, 59])),
            "ds_clinica": clinic,
            "hora_entrada": rng.choice([None, -1, 0, 9, 9, 23, 24]),
            "dia_semana": rng.choice([None, 0, 1, 2, 7, 8]),
            "triage": rng.choice([None, "", " ", "red"]),
            "notes": 'said "no"\nand left' if visit_id % 500 == 0 else None,
            "loaded_at": at(
                min(day + timedelta(days=rng.choice([1, 1, 1, 4])), TODAY), 3
            ),
        }
        for visit_id, (site_id, day, clinic) in enumerate(visits)
    ]


def arrival_feed(rng: random.Random) -> list[dict]:
    rows, row_ids = [], count()
    for extract_date in (days_ago(1), TODAY, days_ago(-2)):
        extracted_at, window_start = at(extract_date, 3), at(
            extract_date - timedelta(days=7)
        )
        microsecond = timedelta(microseconds=1)
        arrival_times = [
            extracted_at,
            extracted_at + microsecond,
            window_start,
            window_start - microsecond,
            None,
        ]
        arrival_times += [
            extracted_at - timedelta(hours=rng.randrange(70)) for _ in range(60)
        ]
        for arrival_time in arrival_times:
            rows.append(
                {
                    "row_id": next(row_ids),
                    "nr_atendimento": rng.choice([None, 5, *range(900_000, 900_090)]),
                    "site_id": rng.choice([1, 1, 2, 3, 5, 7]),
                    "dt_entrada": arrival_time,
                    "ds_clinica": rng.choice([*CLINICS, "Cardiologia"]),
                    "stay_minutes": rng.choice([None, 30]),
                    "extracted_at": extracted_at,
                }
            )
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows


def billing_items(rng: random.Random) -> list[dict]:
    def make_item(
        site_id: int, days_back: int, amount: Decimal | None, care_type: str | None
    ) -> dict:
        return {
            "nr_atendimento": rng.choice(
                [-65, -64, -1, 0, 1, 2, 31, 32, 63, 64, 127, 2**63 - 1]
            ),
            "site_id": site_id,
            "dt_entrada": days_ago(days_back),
            "tipo_atendimento": care_type,
            "ds_clinica": rng.choice([*CLINICS, "Cardiologia", "A", "B", "C", "D"]),
            "revenue_group": rng.choice([*REVENUE_GROUPS, None, "Taxas"]),
            "sector": rng.choice(
                ["uti", "UTI", "centro_cirurgico", "hemodinamica", None]
            ),
            "vl_produzido": amount,
        }

    def random_amount() -> Decimal | None:
        return rng.choice(
            [None, Decimal(0), *[Decimal(rng.randint(-50_000, 400_000)) / 100] * 10]
        )

    care_type_choices = [*CARE_TYPES * 3, None, "internado"]
    items = [
        make_item(1, rng.randrange(200), random_amount(), rng.choice(care_type_choices))
        for _ in range(3000)
    ]
    # Use integer amounts so that totals tie and fall exactly on bin edges and outlier thresholds.
    items += [
        make_item(
            2,
            rng.randrange(3, 150),
            Decimal(rng.randint(-1, 3)),
            rng.choice(care_type_choices),
        )
        for _ in range(300)
    ]
    items += [make_item(2, 170, Decimal(1), None)]
    items += [
        make_item(3, days_back, Decimal("10.10"), "Externo")
        for days_back in range(1, 100)
    ]
    items += [make_item(4, 50, None, "Internado")] * 2
    items += [
        make_item(5, 1, Decimal("0.05"), "Externo"),
        make_item(5, 2, Decimal("-0.05"), "Externo"),
    ]
    items += [
        make_item(6, days_back, random_amount(), "Pronto socorro")
        for days_back in range(835, 850)
    ]
    items += [
        make_item(99, 9, Decimal("-0.01"), "Externo"),
        make_item(99, 1, Decimal(0), "Externo"),
    ]
    return items


def make_weather_response(rng: random.Random, days: list) -> dict:
    daily = {
        rng.choice(aliases): [rng.randint(0, 300) / 10 for _ in days]
        for aliases in WEATHER_FIELDS.values()
    }
    return {
        "daily": {
            "time": [str(day) if isinstance(day, date) else day for day in days],
            **daily,
        }
    }


def weather_payloads(rng: random.Random) -> list[dict]:
    forecast_days = [days_ago(-days_ahead) for days_ahead in range(13)]
    malformed = make_weather_response(
        rng,
        [
            days_ago(2),
            days_ago(2),
            None,
            "2026-02-30",
            "2026-4-1",
            "2026-04-11T00:00",
            7,
            days_ago(1),
        ],
    )
    malformed["daily"] |= {
        "rain_sum": [1, None],
        "wind_speed_10m_max": [None, 2],
        "windspeed_10m_max": [3, 4, 5],
    }
    malformed["daily"] |= {
        "precipitation_sum": "none",
        "temperature_2m_min": ["cold", *range(12)],
    }
    del malformed["daily"]["temperature_2m_max"]
    responses = [
        (
            10,
            "archive",
            8,
            200,
            json.dumps(
                make_weather_response(
                    rng, [days_ago(days_back) for days_back in range(9, 260)]
                )
            ),
        ),
        (10, "archive", 1, 200, json.dumps(malformed, indent=1)),
        (
            10,
            "forecast",
            0,
            200,
            json.dumps(make_weather_response(rng, [days_ago(1), *forecast_days])),
        ),
        (
            10,
            "forecast",
            0,
            200,
            json.dumps(make_weather_response(rng, forecast_days[:3])),
        ),
        (
            20,
            "archive",
            0,
            200,
            json.dumps(
                make_weather_response(
                    rng, [days_ago(days_back) for days_back in range(1, 40)]
                )
            ),
        ),
        (20, "forecast", 2, 200, json.dumps(make_weather_response(rng, forecast_days))),
        (
            20,
            "Forecast",
            0,
            200,
            json.dumps(make_weather_response(rng, forecast_days[:2])),
        ),
        (40, "forecast", 0, 200, json.dumps(make_weather_response(rng, forecast_days))),
        (20, "forecast", 0, 200, json.dumps({"daily": {"time": []}})),
        # Synthetic failed responses and deliberately corrupted bodies.
        (20, "forecast", 0, 500, json.dumps(make_weather_response(rng, forecast_days))),
        (20, "forecast", 0, None, None),
        (
            20,
            "forecast",
            0,
            200,
            json.dumps(make_weather_response(rng, forecast_days))[:-1],
        ),
        (
            20,
            "forecast",
            0,
            200,
            json.dumps(make_weather_response(rng, forecast_days)) + " trailing",
        ),
        (
            20,
            "forecast",
            0,
            200,
            json.dumps(make_weather_response(rng, forecast_days)).replace('"', "'"),
        ),
        (20, "forecast", 0, 200, ""),
        (20, "forecast", 0, 200, '{"daily": {"time": "2026-04-14"}}'),
    ]
    rows = [
        {
            "payload_id": payload_id,
            "location_id": location_id,
            "endpoint": endpoint,
            "fetched_at": at(days_ago(days_back), 4),
            "http_status": status,
            "body": body,
        }
        for payload_id, (location_id, endpoint, days_back, status, body) in enumerate(
            responses
        )
    ]
    return [*rows, rows[1], rows[-1]]


def weather_cache(rng: random.Random) -> list[dict]:
    def random_reading() -> float | None:
        return (
            rng.choice([None, NAN]) if rng.random() < 0.01 else rng.randint(0, 300) / 10
        )

    location_days = [
        (10, days_back) for days_back in range(-3, 240) if days_back % 50
    ] + [(20, days_back) for days_back in range(20, 950, 2)]
    rows = [
        {
            "location_id": location_id,
            "weather_date": days_ago(days_back),
            **{name: random_reading() for name in WEATHER_MEASURES},
        }
        for location_id, days_back in location_days
    ]
    adjusted_rows = [
        {**row, "chuva_mm": 0.0, "vento_max": NAN} if row["location_id"] == 20 else row
        for row in rows
    ]
    return [
        *adjusted_rows,
        {"location_id": 30, "weather_date": days_ago(1)},
        {"location_id": 50, "weather_date": days_ago(2)},
    ]


def model_registry() -> list[dict]:
    models = [
        (11, 1, "ps_volume", "v2.0", 2.675),
        (12, 1, "ps_volume", "v2.0", 9.0),
        (13, 1, "ps_volume", "v1.0", 0.5),
        (21, 2, "ps_volume", "v2.0", NAN),
        (31, 3, "ps_volume", "v2.0", None),
        (51, 5, "ps_volume", "v2.0", 30.0),
        (71, 7, "ps_volume", "v2.0", 1.0),
        (91, 99, "ps_volume", "V2.0", 1.0),
        (14, 1, "fat_ps", "v1.0", 100.0),
    ]
    return [
        dict(
            zip(
                ("id", "site_id", "nome_modelo", "versao", "mae_teste"),
                row,
                strict=True,
            )
        )
        for row in models
    ]


def model_files() -> list[dict]:
    volume_v1 = {
        "nome": "ps_volume_v1",
        "versao": "v1.0",
        "data_treino": "2026-02-01 10:00",
        "num_features": 2,
        "num_arvores": 85,
        "features": ["ano", "mes"],
        "periodo_treino": "2025-01-01 a 2025-12-31",
        "periodo_teste": "2026-03-01 a unknown",
        "metricas": {
            "mae_teste": 3,
            "rmse_teste": 4.5,
            "mae_baseline_teste": 4,
            "melhoria_sobre_baseline": "+7.5%",
        },
    }
    volume_v2 = {
        **volume_v1,
        "nome": "ps_volume_v22",
        "versao": "v2.0",
        "features": ["ano"],
    }
    revenue = {
        "nome": "fat_ps",
        "versao": "v1.1",
        "num_arvores": "many",
        "periodo_treino_inicio": "2025-01-29",
        "periodo_treino_fim": "2026-02-30",
        "metricas": {
            "mae_teste": "n/a",
            "mae_baseline": 9.5,
            "ganho_sobre_baseline_pct": -3.1,
        },
    }
    bodies = [
        (1, json.dumps(volume_v1, indent=2)),
        (
            1,
            json.dumps({**volume_v2, "metricas": {"mae_teste": 2.5, "mape_teste": 20}}),
        ),
        (1, json.dumps({**volume_v2, "data_treino": "no date"})),
        (1, json.dumps(revenue)),
        (1, json.dumps({**revenue, "num_features": 37})),
        (2, json.dumps({**volume_v1, "metricas": "lost"})),
        # Synthetic, deliberately corrupted JSON documents.
        (2, json.dumps(volume_v2)[:-30]),
        (2, json.dumps({**volume_v2, "versao": None})),
        (3, json.dumps([volume_v1])),
        (3, None),
    ]
    return [
        {
            "file_id": file_id,
            "site_id": site_id,
            "file_path": f"models/{file_id}.json",
            "body": body,
        }
        for file_id, (site_id, body) in enumerate(bodies)
    ]


def forecast_ledger(rng: random.Random) -> list[dict]:
    # Synthetic feature snapshots, some deliberately nested or truncated.
    snapshots = [
        None,
        '{"a": 1, "b": null}',
        '{"b":2,"A":null}',
        '{"a": "null"}',
        '{"a": {"b": 1}}',
        '{"a": 1',
        "[1]",
    ]
    return [
        {
            "modelo_id": model_id,
            "site_id": site_id,
            "modelo_nome": "ps_volume",
            "modelo_versao": "as first stored",
            "dt_alvo": days_ago(days_back),
            "horizonte_dias": horizon,
            "valor_previsto": rng.choice(
                [Decimal(2), Decimal(2), Decimal("11.25"), Decimal(-3), Decimal(50_000)]
            ),
            "features_usadas": rng.choice(snapshots),
            "dt_geracao": at(days_ago(days_back + horizon - 1), 4),
            "valor_realizado": Decimal(7) if days_back > 12 else None,
        }
        for model_id, site_id in ((11, 1), (21, 2), (31, 3), (404, 99))
        for days_back in range(-2, 16)
        for horizon in (1, 2)
    ]


def forecast_batches(rng: random.Random) -> list[dict]:
    rows = [
        {
            "row_id": row_id,
            "site_id": rng.choice([1, 1, 2, 99]),
            "modelo_nome": "ps_volume",
            "modelo_versao": rng.choice(["v2.0"] * 5 + ["v9.0"]),
            "dt_alvo": rng.choice(
                [
                    None,
                    days_ago(14),
                    days_ago(14),
                    TODAY,
                    TODAY,
                    days_ago(-30),
                    days_ago(-30),
                ]
            ),
            "horizonte_dias": rng.choice([None, 1, 1, 1, 2, 2]),
            "valor_previsto": None if row_id % 9 == 0 else Decimal(row_id),
            "intervalo_inferior": rng.choice([None, Decimal(1)]),
            "dt_geracao": at(days_ago(rng.choice([0, 40])), 4),
        }
        for row_id in range(80)
    ]
    return [*rows, *rng.sample(rows, 10)]


def revenue_forecasts(rng: random.Random) -> list[dict]:
    return [
        {
            "site_id": site_id,
            "tipo_atendimento": care_type,
            "dt_alvo": days_ago(days_back),
            "valor_previsto": (
                None if rng.random() < 0.05 else Decimal(rng.randint(0, 500_000)) / 100
            ),
        }
        for site_id in (1, 2, 3, 5, 6, 7)
        for care_type in (*CARE_TYPES, "Other")
        for days_back in range(-1, 70)
    ]


def build(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    static_tables = {
        builder.__name__: builder()
        for builder in (sites, holiday_rules, model_registry, model_files)
    }
    random_builders = (
        arrivals,
        arrival_feed,
        billing_items,
        weather_payloads,
        weather_cache,
        forecast_ledger,
        forecast_batches,
        revenue_forecasts,
    )
    return {
        **static_tables,
        **{builder.__name__: builder(rng) for builder in random_builders},
    }
