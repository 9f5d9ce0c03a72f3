"""Reusable SQL text (DuckDB dialect) that states the feature and score rules.

The reports keep SQL statements of what they compute beside their code; the
tests run those statements with DuckDB over the same tables and compare. These
fragments are the shared common table expressions of those statements.
"""

from __future__ import annotations

from digiscore.config import Calendar, shift_date
from digiscore.functions.columns import NUMBER_PATTERN, SPECIAL_NUMBER_PATTERN, TIMESTAMP_PATTERN

CAL = Calendar()
RUN_DATE = CAL.run_date
PREV_DATE = CAL.previous_date
WINDOW_START = shift_date(RUN_DATE, -89)


def number_sql(expr: str) -> str:
    """Trimmed decimal text to DOUBLE, NULL when not a number."""
    t = f"trim({expr})"
    return (
        f"CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') OR regexp_matches({t}, '{SPECIAL_NUMBER_PATTERN}') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def timestamp_sql(expr: str) -> str:
    """UTC text yyyy-MM-ddTHH:mm:ssZ to TIMESTAMP, NULL unless it names a real instant."""
    return f"CASE WHEN regexp_matches({expr}, '{TIMESTAMP_PATTERN}') THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ') END"


BLANK_SQL = r"(customer_id IS NULL OR regexp_matches(customer_id, '^\s*$'))"


def dates_cte(first: str, last: str) -> str:
    """dates(dt): every date from ``first`` to ``last`` as yyyy-MM-dd text."""
    return (
        f"dates AS (SELECT strftime(d, '%Y-%m-%d') AS dt FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 DAY, "
        "INTERVAL 1 DAY) t(d))"
    )


_TIE_BREAK = (
    "c.ingest_date DESC, c.has_robo_advice DESC NULLS LAST, c.kyc_completed_digital DESC NULLS LAST, "
    "c.onboard_date DESC NULLS LAST, c.primary_branch_id DESC NULLS LAST"
)


def snapshot_cte(run_date: str) -> str:
    return f"""snapshot AS (
  SELECT customer_id, kyc_completed_digital, onboard_date, primary_branch_id, has_robo_advice, ingest_date
  FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.customer_id ORDER BY {_TIE_BREAK}) AS rn
    FROM customers c
    WHERE c.ingest_date <= '{run_date}' AND NOT {BLANK_SQL}
  ) WHERE rn = 1
)"""


def _window_join(alias: str) -> str:
    return (
        f"{alias}.ingest_date BETWEEN strftime(CAST(d.dt AS DATE) - INTERVAL 89 DAY, '%Y-%m-%d') AND d.dt "
        f"AND {alias}.customer_id IS NOT NULL"
    )


def features_multi_ctes(first: str, last: str) -> str:
    """dates, snapshots and features CTEs for every run date from ``first`` to ``last``.

    features_m has the feature columns plus dt (one row per customer and date).
    """
    return f"""{dates_cte(first, last)},
snap_m AS (
  SELECT dt, customer_id, has_robo_advice FROM (
    SELECT d.dt, c.*, row_number() OVER (PARTITION BY d.dt, c.customer_id ORDER BY {_TIE_BREAK}) AS rn
    FROM dates d JOIN customers c ON c.ingest_date <= d.dt
    WHERE NOT {BLANK_SQL}
  ) WHERE rn = 1
),
tr_m AS (
  SELECT d.dt, t.customer_id, count(*)::BIGINT AS trades_total_90d,
         sum(CASE WHEN t.channel IN ('web', 'app') THEN 1 ELSE 0 END)::BIGINT AS trades_digital_90d,
         avg({number_sql('t.notional')}) AS avg_notional_90d
  FROM dates d JOIN trades t ON {_window_join('t')} GROUP BY ALL
),
lg_m AS (
  SELECT d.dt, t.customer_id, count(*)::BIGINT AS app_logins_30d
  FROM dates d JOIN channel_events t ON {_window_join('t')} AND t.event = 'login' GROUP BY ALL
),
wb_m AS (
  SELECT d.dt, t.customer_id, count(*)::BIGINT AS webinars_90d
  FROM dates d JOIN marketing t ON {_window_join('t')} AND t.event = 'webinar_attended' GROUP BY ALL
),
st_m AS (
  SELECT d.dt, t.customer_id, max(CASE WHEN t.delivery_mode = 'electronic' THEN 1.0 ELSE 0.0 END)::DOUBLE AS e_statement_flag
  FROM dates d JOIN statements t ON t.ingest_date <= d.dt AND t.customer_id IS NOT NULL GROUP BY ALL
),
tk_m AS (
  SELECT d.dt, t.customer_id, count(*)::BIGINT AS tickets_total_90d,
         sum(CASE WHEN t.resolved_via IN ('app', 'web', 'chat') THEN 1 ELSE 0 END)::BIGINT AS tickets_resolved_digital_90d
  FROM dates d JOIN tickets t ON {_window_join('t')} GROUP BY ALL
),
features_m AS (
  SELECT s.customer_id, s.has_robo_advice,
         coalesce(CASE WHEN isnan({number_sql('s.has_robo_advice')}) THEN 0.0 ELSE {number_sql('s.has_robo_advice')} END, 0.0) AS robo_advice_flag,
         tr.trades_total_90d, tr.trades_digital_90d, tr.avg_notional_90d,
         CASE WHEN tr.trades_total_90d > 0 THEN tr.trades_digital_90d / tr.trades_total_90d ELSE 0.0 END AS pct_trades_digital_90d,
         coalesce(lg.app_logins_30d, 0)::BIGINT AS app_logins_30d,
         coalesce(wb.webinars_90d, 0)::BIGINT AS webinars_90d,
         coalesce(st.e_statement_flag, 0.0) AS e_statement_flag,
         tk.tickets_resolved_digital_90d, tk.tickets_total_90d,
         CASE WHEN tk.tickets_total_90d > 0 THEN tk.tickets_resolved_digital_90d / tk.tickets_total_90d ELSE 0.0 END
           AS pct_tickets_resolved_digital_90d,
         s.dt AS asof_date, s.dt
  FROM snap_m s
  LEFT JOIN tr_m tr USING (dt, customer_id) LEFT JOIN lg_m lg USING (dt, customer_id)
  LEFT JOIN wb_m wb USING (dt, customer_id) LEFT JOIN st_m st USING (dt, customer_id)
  LEFT JOIN tk_m tk USING (dt, customer_id)
)"""


def features_ctes(run_date: str) -> str:
    """features CTE (the feature table) for one run date."""
    return f"""{features_multi_ctes(run_date, run_date)},
features AS (SELECT * EXCLUDE (dt) FROM features_m)"""


def _s(x: str, hi: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR isnan({x}::DOUBLE) THEN 0.0e0 ELSE greatest(0.0e0, least(1.0e0, {x}::DOUBLE / {hi})) END)"


PARTS_SQL = f"""0.5e0 * {_s('pct_trades_digital_90d', '1.0e0')} + 0.5e0 * {_s('app_logins_30d', '30.0e0')} AS chan,
       0.6e0 * e_statement_flag + 0.4e0 * robo_advice_flag AS prod,
       0.5e0 * {_s('webinars_90d', '4.0e0')} + 0.5e0 * 0.0e0 AS eng,
       {_s('pct_tickets_resolved_digital_90d', '1.0e0')} AS svc"""

CDI_FROM_PARTS_SQL = "round_even(100.0e0 * (0.4e0 * chan + 0.3e0 * prod + 0.2e0 * eng + 0.1e0 * svc), 0)::INTEGER"


def scores_ctes(run_date: str) -> str:
    """features, parts and scores CTEs (scores: customer_id, asof_date, cdi)."""
    return f"""{features_ctes(run_date)},
parts AS (SELECT customer_id, asof_date, {PARTS_SQL} FROM features),
scores AS (SELECT customer_id, asof_date, {CDI_FROM_PARTS_SQL} AS cdi FROM parts)"""


def scores_multi_ctes(first: str, last: str) -> str:
    """scores_m(customer_id, dt, cdi) for every run date from ``first`` to ``last``."""
    return f"""{features_multi_ctes(first, last)},
parts_m AS (SELECT customer_id, dt, {PARTS_SQL} FROM features_m),
scores_m AS (SELECT customer_id, dt, {CDI_FROM_PARTS_SQL} AS cdi FROM parts_m)"""
