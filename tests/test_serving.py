"""Test model serving, from a trained model to its forecasts in the ledger, on synthetic arrivals and billing data."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.odd_tables import CARE_TYPES, days_ago, at
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    stop_at_publication,
    write_tables,
)
from wardcast.jobs.release import release_volume_model
from wardcast.models import features
from wardcast.plans import datasets, features_sql
from wardcast.settings import TODAY
from wardcast.sources.tables import Tables

NUM_TEST_TREES = 3
# Site n's export lags by n days.
SITE_DAYS = [
    (site, days_back)
    for site in range(7)
    for days_back in range(site + 1, 300)
    if site % 2 or days_back % 9 != 8
]


@pytest.fixture(scope="module")
def lagging(tmp_path_factory, odd_data) -> list[str]:
    visits = [
        (site, days_back)
        for site, days_back in SITE_DAYS
        for _ in range(2 + days_back % 3)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("lagging"),
        arrivals=[
            {
                "nr_atendimento": encounter_id,
                "site_id": site,
                "dt_entrada": at(days_ago(days_back)),
                "loaded_at": at(days_ago(days_back - 1)),
            }
            for encounter_id, (site, days_back) in enumerate(visits)
        ],
        billing_items=[
            {
                "nr_atendimento": encounter_id,
                "site_id": site,
                "dt_entrada": days_ago(days_back),
                "tipo_atendimento": CARE_TYPES[encounter_id % 4],
                "vl_produzido": Decimal(100 + days_back % 7),
            }
            for encounter_id, (site, days_back) in enumerate(visits)
        ],
        model_registry=[
            {"id": site, "site_id": site, "nome_modelo": "ps_volume", "versao": "v2.0"}
            for site in range(7)
        ],
        forecast_ledger=[],
    )
    return [data_dir, odd_data]


def test_revenue_serving_features_match_full_history_features(
    spark, lagging, monkeypatch
):
    tables = Tables(spark, lagging)

    def build_features():
        return features.impute_last_known(
            datasets.segment_serving_rows(
                tables, datasets.read_cached_weather(tables), TODAY
            )
        )

    serving_rows = build_features().collect()
    monkeypatch.setattr(features, "SCORING_DAYS", 1000)
    assert_same_rows(serving_rows, build_features().collect())
    assert len(serving_rows) == 4 * 28 and all(
        0 < row.vl_total_mm_28d < 110 for row in serving_rows if row.segment == "ps"
    )


def test_release_resumes_after_crashes_and_registers_sites_once(
    spark, odd_data, tmp_path
):
    def run_release() -> list:
        return release_volume_model(
            spark, odd_data, tmp_path, max_rounds=NUM_TEST_TREES
        ).collect()

    for commit_number, table in (
        (1, "trained_model_files"),
        (2, "model_registry"),
        (2, "forecast_ledger"),
    ):
        with pytest.raises(SimulatedCrash), stop_at_publication(
            commit_number, of=f"/{table}/"
        ):
            run_release()
    forecasts = run_release()
    outputs = Tables(spark, tmp_path)
    assert_same_rows(run_release(), forecasts)
    assert sorted(row.dt_alvo for row in forecasts) == [
        TODAY + timedelta(days=days_ahead) for days_ahead in range(7)
    ]

    train_period_sql = f"SELECT first_day, last_day, days FROM ({features_sql.VOLUME_SPLIT_REPORT}) WHERE split = 'train'"
    [train_period] = (
        connect_duckdb(odd_data).sql(f"{train_period_sql} AND site_id = 1").fetchall()
    )
    mae = round(outputs.read("volume_model_comparison").first().mae, 2)
    assert {(row.site_id, row.modelo_versao, *row[9:]) for row in forecasts} == {
        (1, "v3.0", "producao", *train_period, mae)
    }
    assert {row.intervalo_superior - row.valor_previsto for row in forecasts} == {
        Decimal(str(mae))
    }
    registry_ids = [row.id for row in outputs.read("model_registry").collect()]
    assert (
        len(set(registry_ids))
        == len(registry_ids)
        == len(read_rows(odd_data, "model_registry")) + 1
    )
    assert {row.site_id for row in outputs.read("unregistered_sites").collect()} == {
        2,
        3,
        5,
        6,
        99,
    }
