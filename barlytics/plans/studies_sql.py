"""Reference SQL (DuckDB) stating what the studies of the rule and the daily valuation return."""

from barlytics.plans.bars_sql import CURRENT_BARS_CTE, PLAN_CTE, SIGNALS_CTE, TRADE_LEDGER_SQL

SIGNAL_FORWARD_RETURNS_SQL = "WITH" + SIGNALS_CTE + """,
moves AS (
  SELECT b.ts, b.signal_entry, b.signal_exit, h AS horizon, later.close / bought.open - 1 AS r
  FROM signals b CROSS JOIN (VALUES (1), (5), (10)) AS horizons(h)
  JOIN signals bought ON bought.symbol = b.symbol AND bought.bar_index = b.bar_index + 1 AND bought.open > 0
  JOIN signals later ON later.symbol = b.symbol AND later.bar_index = b.bar_index + h AND later.close IS NOT NULL),
grouped AS (
  SELECT 'all' AS signal, * FROM moves UNION ALL SELECT 'entry', * FROM moves WHERE signal_entry
  UNION ALL SELECT 'exit', * FROM moves WHERE signal_exit)
SELECT CAST(year(ts) AS INTEGER) AS year, signal, horizon, count(*) AS returns, avg(r) AS mean_return,
       stddev_samp(r) AS std_return, avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS up_share
FROM grouped GROUP BY ALL"""

FIRST_LEDGER_SQL = TRADE_LEDGER_SQL.replace("ORDER BY ingested_at DESC, batch_id DESC", "ORDER BY ingested_at, batch_id")

LEDGER_REVISION_IMPACT_SQL = f"""
SELECT symbol, entry_index, coalesce(f.entry_date, c.entry_date) AS entry_date,
       CASE WHEN c.result IS NULL THEN 'only_first' WHEN f.result IS NULL THEN 'only_current' ELSE 'changed' END AS status,
       f.exit_date AS first_exit_date, f.pnl_dollars AS first_pnl_dollars,
       c.exit_date AS current_exit_date, c.pnl_dollars AS current_pnl_dollars
FROM ({FIRST_LEDGER_SQL}) f FULL JOIN ({TRADE_LEDGER_SQL}) c USING (symbol, entry_index)
WHERE (f.entry_price, f.exit_date, f.exit_price, f.exit_index, f.pnl_points, f.pnl_dollars, f.result)
      IS DISTINCT FROM (c.entry_price, c.exit_date, c.exit_price, c.exit_index, c.pnl_points, c.pnl_dollars, c.result)"""

MARK_TO_MARKET_DAILY_SQL = "WITH" + PLAN_CTE + """,
positions AS (
  SELECT e.symbol, e.fill_index, e.fill_open, x.exit_index,
         CAST(printf('%.2f', (x.exit_open - e.fill_open) * 20) AS DECIMAL(18,2)) AS pnl
  FROM entries e LEFT JOIN exits x ON x.symbol = e.symbol AND x.episode = e.episode + 1 WHERE e.rnk <= 3),
marked AS (
  SELECT symbol, ts, bar_index, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                                                                      ROWS UNBOUNDED PRECEDING) AS mark FROM signals),
valued AS (
  SELECT m.symbol, m.ts, m.bar_index,
         CAST(count(p.symbol) FILTER (WHERE p.exit_index IS NULL OR p.exit_index > m.bar_index) AS INTEGER) AS positions,
         coalesce(sum(p.pnl) FILTER (WHERE p.exit_index <= m.bar_index), 0) AS realised_pnl,
         coalesce(sum(CAST(printf('%.2f', (m.mark - p.fill_open) * 20) AS DECIMAL(18,2)))
                  FILTER (WHERE p.exit_index IS NULL OR p.exit_index > m.bar_index), 0) AS open_pnl
  FROM marked m LEFT JOIN positions p ON p.symbol = m.symbol AND p.fill_index <= m.bar_index GROUP BY ALL)
SELECT *, realised_pnl + open_pnl AS equity, max(realised_pnl + open_pnl) OVER s AS peak,
       realised_pnl + open_pnl - max(realised_pnl + open_pnl) OVER s AS drawdown
FROM valued WINDOW s AS (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING)"""

# Every trade against every bar it was held for.
TRADE_EXCURSIONS_SQL = "WITH" + PLAN_CTE + """,
trades AS (SELECT e.symbol, e.fill_index, e.fill_open, x.exit_index, x.exit_open
           FROM entries e JOIN exits x ON x.symbol = e.symbol AND x.episode = e.episode + 1 WHERE e.rnk <= 3),
held AS (
  SELECT t.*, min(least(b.low, b.high)) AS lowest, max(greatest(b.low, b.high)) AS highest
  FROM trades t JOIN signals b ON b.symbol = t.symbol AND b.bar_index >= t.fill_index AND b.bar_index < t.exit_index GROUP BY ALL),
seen AS (SELECT *, least(fill_open, exit_open, lowest) AS least, greatest(fill_open, exit_open, highest) AS most FROM held)
SELECT symbol, fill_index AS entry_index, exit_index, exit_index - fill_index AS bars_held,
       CAST(printf('%.2f', (exit_open - fill_open) * 20) AS DECIMAL(18,2)) AS pnl_dollars,
       CAST(printf('%.2f', (least - fill_open) * 20) AS DECIMAL(18,2)) AS worst_pnl,
       CAST(printf('%.2f', (most - fill_open) * 20) AS DECIMAL(18,2)) AS best_pnl FROM seen"""


RULE_AGAINST_HOLDING_SQL = "WITH" + SIGNALS_CTE + """,
daily AS (""" + MARK_TO_MARKET_DAILY_SQL + """),
closes AS (
  SELECT symbol, ts, 20 * coalesce(last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING),
                                   arg_min(close, ts) FILTER (WHERE close IS NOT NULL) OVER (PARTITION BY symbol)) AS hold
  FROM signals),
valued AS (
  SELECT d.symbol, d.ts, year(d.ts) AS year, positions, equity, hold, coalesce(lag(equity) OVER s, 0) AS equity_before,
         coalesce(lag(hold) OVER s, hold) AS hold_before
  FROM daily d JOIN closes c ON c.symbol = d.symbol AND c.ts = d.ts WINDOW s AS (PARTITION BY d.symbol ORDER BY d.ts)),
starts AS (SELECT symbol, year, arg_min(equity_before, ts) AS equity_start, arg_min(hold_before, ts) AS hold_start
           FROM valued GROUP BY ALL),
falls AS (
  SELECT v.*, equity_start, hold_start, equity - greatest(equity_start, max(equity) OVER y) AS equity_fall,
         hold - greatest(hold_start, max(hold) OVER y) AS hold_fall
  FROM valued v JOIN starts s ON s.symbol = v.symbol AND s.year = v.year
  WINDOW y AS (PARTITION BY v.symbol, v.year ORDER BY v.ts ROWS UNBOUNDED PRECEDING))
SELECT symbol, CAST(year AS INTEGER) AS year, count(*) AS bars, count(*) FILTER (WHERE positions > 0) AS invested_bars,
       arg_max(equity, ts) - any_value(equity_start) AS rule_pnl, arg_max(hold, ts) - any_value(hold_start) AS hold_pnl,
       min(equity_fall) AS rule_drawdown, min(hold_fall) AS hold_drawdown
FROM falls GROUP BY symbol, year"""

CORRELATED_PEERS_SQL = "WITH" + CURRENT_BARS_CTE + """,
moves AS (SELECT symbol, ts, close / lag(close) OVER s - 1 AS r, lag(close) OVER s AS before
          FROM bars WINDOW s AS (PARTITION BY symbol ORDER BY ts)),
days AS (SELECT symbol, CAST(ts AS DATE) AS day, arg_max(r, ts) AS r FROM moves WHERE before > 0 AND isfinite(r) GROUP BY ALL),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, round(corr(a.r, b.r), 6) AS correlation, count(*) AS common_days
  FROM days a JOIN days b ON a.day = b.day AND a.symbol <> b.symbol GROUP BY ALL
  HAVING count(*) >= 250 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS peer_rank,
       peer, correlation, common_days FROM pairs QUALIFY peer_rank <= 10"""
