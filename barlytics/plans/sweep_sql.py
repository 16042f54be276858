"""Reference SQL (DuckDB) stating what the parameter-run jobs return.

Every run is evaluated on every symbol with its own thresholds, lookback
(a frame of ``lookback`` rows), cap (NULL = none), dates (when honoured) and
point value (the run's, else the instrument's, else 20).
"""

from barlytics.plans.bars_sql import CURRENT_BARS_CTE
from barlytics.plans.reports_sql import ratio


def run_ledgers_cte(honor_dates: bool = True, run_filter: str = "true") -> str:
    dates = ("(r.start_date IS NULL OR CAST(b.ts AS DATE) >= r.start_date) "
             "AND (r.end_date IS NULL OR CAST(b.ts AS DATE) < r.end_date)") if honor_dates else "true"
    return CURRENT_BARS_CTE + f""",
inst AS (
  SELECT symbol, point_value FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, instrument_id DESC) = 1),
rb AS (
  SELECT r.run_id, r.entry_threshold AS et, r.exit_threshold AS xt, r.lookback AS n, r.max_open AS cap,
         coalesce(r.point_value, i.point_value, 20.0) AS pv, b.symbol, b.ts, b.open, b.high, b.low, b.close
  FROM strategy_params r JOIN bars b ON {dates}
  LEFT JOIN inst i ON i.symbol = b.symbol
  WHERE {run_filter}),
num AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, symbol ORDER BY ts) - 1 AS bar_index,
         coalesce(CASE WHEN high - low <> 0 THEN (close - low) / (high - low) END, 0.0) AS strength,
         CASE WHEN count(low) OVER (PARTITION BY run_id, symbol ORDER BY ts
                                    ROWS BETWEEN n - 1 PRECEDING AND CURRENT ROW) = n
              THEN min(low) OVER (PARTITION BY run_id, symbol ORDER BY ts
                                  ROWS BETWEEN n - 1 PRECEDING AND CURRENT ROW) END AS low_n
  FROM rb),
sig AS (
  SELECT *, coalesce(strength < et AND low <= low_n, false) AS se, coalesce(strength > xt, false) AS sx FROM num),
plan AS (
  SELECT *, lead(bar_index) OVER s AS fill_index, lead(ts) OVER s AS fill_ts, lead(open) OVER s AS fill_open,
         sum(CASE WHEN sx THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, symbol ORDER BY ts
                                                  ROWS UNBOUNDED PRECEDING) AS episode
  FROM sig WINDOW s AS (PARTITION BY run_id, symbol ORDER BY ts)),
entries AS (
  SELECT run_id, symbol, cap, pv, episode, fill_index, fill_ts, fill_open,
         row_number() OVER (PARTITION BY run_id, symbol, episode ORDER BY bar_index) AS rnk
  FROM plan WHERE se AND fill_index IS NOT NULL),
exits AS (
  SELECT run_id, symbol, episode, fill_index AS exit_index, fill_ts AS exit_ts, fill_open AS exit_open
  FROM plan WHERE sx AND fill_index IS NOT NULL),
ledger AS (
  SELECT e.run_id, e.symbol, e.fill_ts AS entry_date, e.fill_index AS entry_index, x.exit_index,
         CAST(printf('%.2f', x.exit_open - e.fill_open) AS DECIMAL(18,2)) AS pnl_points,
         CAST(printf('%.2f', (x.exit_open - e.fill_open) * e.pv) AS DECIMAL(18,2)) AS pnl_dollars
  FROM entries e JOIN exits x ON x.run_id = e.run_id AND x.symbol = e.symbol AND x.episode = e.episode + 1
  WHERE e.cap IS NULL OR e.rnk <= e.cap),
eq AS (
  SELECT *, coalesce(sum(pnl_dollars) OVER (PARTITION BY run_id, symbol ORDER BY exit_index, entry_index
                                            ROWS UNBOUNDED PRECEDING), 0) AS equity FROM ledger),
dd AS (
  SELECT *, equity - max(equity) OVER (PARTITION BY run_id, symbol ORDER BY exit_index, entry_index
                                       ROWS UNBOUNDED PRECEDING) AS drawdown FROM eq)"""


PF = ("CASE WHEN coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0) = 0 THEN 'Infinity'::DOUBLE "
      "ELSE abs(CAST(coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0) AS DOUBLE) "
      "/ CAST(sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0) AS DOUBLE)) END")
WR = "100.0 * count(*) FILTER (WHERE pnl_dollars > 0) / count(*)"

PARAMETER_SWEEP_SQL = "WITH" + run_ledgers_cte() + f"""
SELECT run_id, symbol, count(*) AS trades, CAST(sum(pnl_points) AS DOUBLE) AS total_points,
       CAST(sum(pnl_dollars) AS DOUBLE) AS total_dollars, {WR} AS win_rate, {PF} AS profit_factor,
       CAST(min(drawdown) AS DOUBLE) AS max_drawdown
FROM dd GROUP BY run_id, symbol"""

SWEEP_YEARLY_SQL = "WITH" + run_ledgers_cte() + f"""
SELECT run_id, CAST(year(entry_date) AS INTEGER) AS year, count(*) AS trades, count(DISTINCT symbol) AS symbols,
       CAST(sum(pnl_points) AS DOUBLE) AS total_points, CAST(sum(pnl_dollars) AS DOUBLE) AS total_dollars,
       {WR} AS win_rate
FROM ledger GROUP BY run_id, year(entry_date)"""

WALK_FORWARD_SELECTION_SQL = "WITH" + run_ledgers_cte(honor_dates=False) + """,
yearly AS (SELECT run_id, symbol, year(entry_date) AS yr, count(*) AS trades, sum(pnl_points) AS pts
           FROM ledger GROUP BY ALL),
bar_years AS (SELECT DISTINCT symbol, year(ts) AS y FROM bars),
scores AS (
  SELECT b.symbol, b.y, t.run_id, sum(t.pts) AS score FROM bar_years b
  JOIN yearly t ON t.symbol = b.symbol AND t.yr BETWEEN b.y - 5 AND b.y - 1 GROUP BY ALL),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY symbol, y ORDER BY score DESC, run_id) = 1)
SELECT best.symbol, CAST(best.y AS INTEGER) AS year, best.run_id AS chosen_run,
       CAST(best.score AS DOUBLE) AS train_points, coalesce(t.trades, 0) AS test_trades,
       coalesce(CAST(t.pts AS DOUBLE), 0.0) AS test_points
FROM best LEFT JOIN yearly t ON t.run_id = best.run_id AND t.symbol = best.symbol AND t.yr = best.y"""

BACKTEST_WORKFLOW_SQL = "WITH" + run_ledgers_cte(run_filter="r.run_id = 1") + f"""
SELECT run_id, symbol, count(*) AS trades, {WR} AS win_rate, CAST(sum(pnl_dollars) AS DOUBLE) AS total_pnl,
       {PF} AS profit_factor, CAST(min(drawdown) AS DOUBLE) AS max_drawdown,
       {ratio("avg(CAST(pnl_dollars AS DOUBLE))", "CAST(pnl_dollars AS DOUBLE)")} AS sharpe,
       {ratio("avg(CAST(pnl_dollars AS DOUBLE))", "CAST(CASE WHEN pnl_dollars <= 0 THEN pnl_dollars END AS DOUBLE)")}
         AS sortino
FROM dd GROUP BY run_id, symbol"""
