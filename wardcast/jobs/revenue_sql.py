"""DuckDB SQL equivalents of the revenue jobs."""

from wardcast.plans import datasets_sql as shared
from wardcast.settings import REVENUE_GROUPS

_GROUP_SUMS = ",\n    ".join(
    f"coalesce(sum(vl_produzido) FILTER (revenue_group = '{group}'), 0)::DECIMAL(18, 2) AS vl_{group}"
    for group in REVENUE_GROUPS
)
REVENUE_DAILY_VIEW = f"""
SELECT site_id, dt_entrada AS day, coalesce(sum(vl_produzido), 0)::DECIMAL(18, 2) AS vl_total,
    count(DISTINCT nr_atendimento) AS qt_atendimentos, count(*) AS qt_itens,
    vl_total::DOUBLE / qt_atendimentos AS ticket_medio,
    {_GROUP_SUMS}
FROM billing_items GROUP BY site_id, dt_entrada"""

SEGMENT_DAILY_PANEL = f"WITH {shared.PANEL_CTE} SELECT * FROM panel"

REVENUE_BOTTOM_UP = f"""
WITH {shared.SCORED_REVENUE_CTE},
totals AS (
    SELECT site_id, split, day, sum(actual) AS actual, sum(forecast) AS forecast
    FROM scored GROUP BY ALL HAVING count(DISTINCT segment) = 4),
{shared.robust_metrics_cte("totals", "site_id, split")}
SELECT * EXCLUDE (median_error) FROM robust"""
