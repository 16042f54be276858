"""Reference SQL (DuckDB) stating what the jobs on adjusted prices return."""

from barlytics.plans.bars_sql import PLAN_STEPS, SIGNAL_STEPS, ledger_select

# Each bar is joined with every later action of its symbol.
ADJUSTED_CTE = """
versions AS (
  SELECT symbol, session_date, volume,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open, CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low, CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close
  FROM raw_bars QUALIFY row_number() OVER (PARTITION BY symbol, session_date ORDER BY received_at DESC) = 1),
actions AS (
  SELECT * FROM corporate_actions QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY announced_at DESC) = 1),
priced AS (
  SELECT a.symbol, a.ex_date, a.ratio, a.amount, a.action_type,
         CASE a.action_type WHEN 'split' THEN 1 / nullif(a.ratio, 0) WHEN 'dividend' THEN 1 - a.amount / nullif(
           (SELECT arg_max(b.close, b.session_date) FROM versions b
            WHERE b.symbol = a.symbol AND b.session_date < a.ex_date AND b.close IS NOT NULL), 0) END AS f
  FROM actions a WHERE a.status <> 'cancelled'
    AND a.ex_date <= (SELECT max(session_date) FROM versions b WHERE b.symbol = a.symbol)),
usable AS (SELECT * FROM priced WHERE isfinite(f) AND f > 0 AND coalesce(amount, 0) >= 0),
adjusted AS (
  SELECT b.symbol, b.session_date, any_value(b.open) AS o, any_value(b.high) AS h, any_value(b.low) AS l,
         any_value(b.close) AS c, any_value(b.volume) AS v, coalesce(product(a.f), 1) AS factor,
         coalesce(product(a.ratio) FILTER (WHERE a.action_type = 'split'), 1) AS shares
  FROM versions b LEFT JOIN usable a ON a.symbol = b.symbol AND a.ex_date > b.session_date GROUP BY ALL)"""

ADJUSTED_BARS_SQL = "WITH" + ADJUSTED_CTE + """
SELECT symbol, session_date, o * factor AS open, h * factor AS high, l * factor AS low, c * factor AS close,
       v * shares AS volume, factor FROM adjusted"""

ADJUSTED_BACKTEST_SQL = "WITH" + ADJUSTED_CTE + """,
bars AS (SELECT symbol, session_date AS ts, round(o * factor, 6) AS open, round(h * factor, 6) AS high,
                round(l * factor, 6) AS low, round(c * factor, 6) AS close FROM adjusted)""" \
    + SIGNAL_STEPS + PLAN_STEPS + ledger_select("e.rnk <= 3")
