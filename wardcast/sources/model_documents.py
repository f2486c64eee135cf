"""Parse the JSON metadata documents saved alongside trained models.

Arrivals models store each period as a single string ('START a END') and the gain as a string ('+7.5%'). Revenue
models store two dates and a number. Both formats are normalized to the same columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode_outer,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from wardcast.functions.dates import parse_day, parse_minute
from wardcast.functions.documents import parse_json_strict
from wardcast.functions.numbers import to_number

# Values are read as strings and cast afterwards, so that 33.5 or true is not coerced to a count.
DOCUMENT_SCHEMA = """struct<
    nome: string, versao: string, descricao: string, observacoes: string,
    algoritmo: string, modelo: string, data_treino: string,
    num_features: string, num_arvores: string, num_amostras_treino: string, features: array<string>,
    periodo_treino: string, periodo_treino_inicio: string, periodo_treino_fim: string,
    periodo_teste: string, periodo_teste_inicio: string, periodo_teste_fim: string,
    metricas: struct<
        mae_teste: string, mape_teste: string, rmse_teste: string,
        mae_baseline: string, mae_baseline_teste: string,
        ganho_sobre_baseline_pct: string, melhoria_sobre_baseline: string>>"""


def _parse_period(field: str) -> tuple[Column, Column]:
    """Return a period's start and end dates from its two date fields, falling back to the combined string."""
    start, end = (
        regexp_extract(f"doc.{field}", "^(.*) a (.*)$", group) for group in (1, 2)
    )
    return (
        parse_day(coalesce(f"doc.{field}_inicio", start)),
        parse_day(coalesce(f"doc.{field}_fim", end)),
    )


def _parse_metric(name: str) -> Column:
    return to_number(f"doc.metricas.{name}")


def parse_metadata(files_df: DataFrame) -> DataFrame:
    """Parse each file's JSON ``body`` and replace it with typed columns.

    ``is_valid`` is true when the body is a complete JSON object with a name and a version. For an invalid document,
    all other parsed columns are null; for a valid one, only missing or unparseable values are null.
    """
    train_start, train_end = _parse_period("periodo_treino")
    test_start, test_end = _parse_period("periodo_teste")
    num_features = col("doc.num_features").try_cast("int")
    gain_text = regexp_extract(
        "doc.metricas.melhoria_sobre_baseline", r"^\s*(.*?)\s*%?\s*$", 1
    )
    columns = {
        "is_valid": col("doc").isNotNull(),
        "nome_modelo": regexp_replace("doc.nome", r"_v\d+\z", ""),
        "versao": col("doc.versao"),
        "num_features": num_features,
        "num_arvores": col("doc.num_arvores").try_cast("int"),
        "trained_at": parse_minute(col("doc.data_treino")),
        "train_start": train_start,
        "train_end": train_end,
        "test_start": test_start,
        "test_end": test_end,
        "features_ok": when(
            col("doc").isNotNull(),
            coalesce(array_size("doc.features") == num_features, lit(False)),
        ),
        "mae_teste": _parse_metric("mae_teste"),
        "mape_teste": _parse_metric("mape_teste"),
        "rmse_teste": _parse_metric("rmse_teste"),
        "baseline_mae": coalesce(
            _parse_metric("mae_baseline"), _parse_metric("mae_baseline_teste")
        ),
        "gain_pct": coalesce(
            _parse_metric("ganho_sobre_baseline_pct"), to_number(gain_text)
        ),
        "descricao": col("doc.descricao"),
        "algoritmo": coalesce("doc.algoritmo", "doc.modelo"),
        "num_amostras_treino": col("doc.num_amostras_treino").try_cast("int"),
        "observacoes": col("doc.observacoes"),
    }
    # Using a generator (explode) ensures the JSON is parsed only once, regardless of downstream filters.
    parsed_docs = array(parse_json_strict("body", DOCUMENT_SCHEMA))
    valid_docs = F.filter(
        parsed_docs, lambda doc: doc["nome"].isNotNull() & doc["versao"].isNotNull()
    )
    return (
        files_df.withColumn("doc", explode_outer(valid_docs))
        .withColumns(columns)
        .drop("body", "doc")
    )
