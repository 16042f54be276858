"""Reference SQL (DuckDB) stating what the saved-ledger reports return.

Saved trades repeating (run_id, symbol, entry_index) are copies and count
once.  ``p`` is pnl_dollars; winners have p > 0 and losers p <= 0.  Ratios
are NULL with fewer than two values and 0 when their values are all equal.
"""

# Saved trades, one row per (run_id, symbol, entry_index), times in UTC.
TRADES_CTE = """
trades AS (
  SELECT run_id, symbol, entry_date AT TIME ZONE 'UTC' AS entry_date, entry_price, entry_index,
         exit_date AT TIME ZONE 'UTC' AS exit_date, exit_price, exit_index, pnl_points, pnl_dollars, result,
         written_at AT TIME ZONE 'UTC' AS written_at
  FROM trade_records
  QUALIFY row_number() OVER (PARTITION BY run_id, symbol, entry_index ORDER BY written_at) = 1)"""

# Equity in closing order, running peak from the first trade, drawdown.
EQUITY_CTE = TRADES_CTE + """,
equity AS (
  SELECT *, row_number() OVER c - 1 AS trade_no,
         coalesce(sum(pnl_dollars) OVER (c ROWS UNBOUNDED PRECEDING), 0.0) AS equity
  FROM trades WINDOW c AS (PARTITION BY run_id, symbol ORDER BY exit_index, entry_index)),
drawdown AS (
  SELECT *, max(equity) OVER (PARTITION BY run_id, symbol ORDER BY exit_index, entry_index
                              ROWS UNBOUNDED PRECEDING) AS peak
  FROM equity)"""


def ratio(mean: str, values: str) -> str:
    return (f"CASE WHEN count({values}) < 2 THEN NULL WHEN min({values}) = max({values}) THEN 0.0 "
            f"ELSE {mean} / stddev_samp({values}) END")


SHARPE = ratio("avg(pnl_dollars)", "pnl_dollars")
SORTINO = ratio("avg(pnl_dollars)", "CASE WHEN pnl_dollars <= 0 THEN pnl_dollars END")
PROFIT_FACTOR = ("CASE WHEN coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0) = 0 THEN 'Infinity'::DOUBLE "
                 "ELSE abs(coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0) "
                 "/ sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0)) END")
WIN_RATE = "100.0 * count(*) FILTER (WHERE pnl_dollars > 0) / count(*)"

SUMMARY_REPORT_SQL = "WITH" + EQUITY_CTE + f"""
SELECT run_id, symbol, count(*) AS trades, count(*) FILTER (WHERE pnl_dollars > 0) AS winners,
       count(*) FILTER (WHERE pnl_dollars <= 0) AS losers, {WIN_RATE} AS win_rate,
       coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0.0) AS gross_profit,
       coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0.0) AS gross_loss,
       coalesce(sum(pnl_dollars), 0.0) AS total_pnl, avg(pnl_dollars) AS avg_pnl,
       {PROFIT_FACTOR} AS profit_factor,
       coalesce(avg(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0.0) AS avg_winner,
       coalesce(avg(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0.0) AS avg_loser,
       coalesce(max(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0.0) AS largest_winner,
       coalesce(min(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0.0) AS largest_loser,
       min(equity - peak) AS max_drawdown, {SHARPE} AS sharpe, {SORTINO} AS sortino,
       coalesce(sum(pnl_dollars), 0.0) AS long_pnl, 0.0 AS short_pnl
FROM drawdown GROUP BY run_id, symbol"""

YEARLY_REPORT_SQL = "WITH" + TRADES_CTE + f"""
SELECT run_id, symbol, CAST(year(entry_date) AS INTEGER) AS year, count(*) AS trades, {WIN_RATE} AS win_rate,
       coalesce(sum(pnl_dollars), 0.0) AS total_pnl, avg(pnl_dollars) AS avg_pnl,
       {PROFIT_FACTOR} AS profit_factor, {SHARPE} AS sharpe, {SORTINO} AS sortino
FROM trades GROUP BY run_id, symbol, year(entry_date)"""

PORTFOLIO_YEARLY_SQL = "WITH" + TRADES_CTE + f"""
SELECT run_id, CAST(year(entry_date) AS INTEGER) AS year, count(*) AS trades, {WIN_RATE} AS win_rate,
       coalesce(sum(pnl_dollars), 0.0) AS total_pnl, avg(pnl_dollars) AS avg_pnl,
       {PROFIT_FACTOR} AS profit_factor, {SHARPE} AS sharpe, {SORTINO} AS sortino
FROM trades GROUP BY run_id, year(entry_date)"""

LEDGER_TOTALS_SQL = "WITH" + TRADES_CTE + """
SELECT run_id, symbol, count(*) AS trades, coalesce(sum(pnl_points), 0.0) AS total_points,
       coalesce(sum(pnl_dollars), 0.0) AS total_dollars, count(*) FILTER (WHERE result = 'win') AS wins,
       count(*) FILTER (WHERE result = 'loss') AS losses
FROM trades GROUP BY run_id, symbol"""

WIN_STATS_SQL = "WITH" + TRADES_CTE + f"""
SELECT run_id, symbol, count(*) AS trades, count(*) FILTER (WHERE pnl_dollars > 0) AS winners,
       count(*) FILTER (WHERE pnl_dollars <= 0) AS losers, {WIN_RATE} AS win_rate
FROM trades GROUP BY run_id, symbol"""

PNL_STATS_SQL = "WITH" + TRADES_CTE + """
SELECT run_id, symbol, coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0.0) AS gross_profit,
       coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0.0) AS gross_loss,
       coalesce(sum(pnl_dollars), 0.0) AS total_pnl, avg(pnl_dollars) AS avg_pnl
FROM trades GROUP BY run_id, symbol"""

PROFIT_FACTOR_SQL = "WITH" + TRADES_CTE + f"""
SELECT run_id, symbol, {PROFIT_FACTOR} AS profit_factor FROM trades GROUP BY run_id, symbol"""

EXTREME_TRADES_SQL = "WITH" + TRADES_CTE + """
SELECT run_id, symbol,
       coalesce(avg(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0.0) AS avg_winner,
       coalesce(max(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0.0) AS largest_winner,
       coalesce(avg(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0.0) AS avg_loser,
       coalesce(min(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0.0) AS largest_loser
FROM trades GROUP BY run_id, symbol"""

EQUITY_CURVE_SQL = "WITH" + EQUITY_CTE + """
SELECT run_id, symbol, trade_no, entry_index, exit_index, pnl_dollars, equity FROM equity"""

EQUITY_CHART_SQL = "WITH" + TRADES_CTE + """
SELECT run_id, symbol, row_number() OVER c - 1 AS trade_no,
       CAST(coalesce(sum(CAST(pnl_dollars AS DECIMAL(18,2))) OVER (c ROWS UNBOUNDED PRECEDING), 0) AS DOUBLE) AS equity,
       CASE WHEN result IN ('win', 'loss') THEN result END AS marker
FROM trades WINDOW c AS (PARTITION BY run_id, symbol ORDER BY exit_index, entry_index)"""

DRAWDOWN_CURVE_SQL = "WITH" + EQUITY_CTE + """
SELECT run_id, symbol, trade_no, equity, peak, equity - peak AS drawdown FROM drawdown"""

MAX_DRAWDOWN_SQL = "WITH" + EQUITY_CTE + """
SELECT run_id, symbol, min(equity - peak) AS max_drawdown FROM drawdown GROUP BY run_id, symbol"""

SHARPE_RATIO_SQL = "WITH" + TRADES_CTE + f"""
SELECT run_id, symbol, {SHARPE} AS sharpe FROM trades GROUP BY run_id, symbol"""

SORTINO_RATIO_SQL = "WITH" + TRADES_CTE + f"""
SELECT run_id, symbol, {SORTINO} AS sortino FROM trades GROUP BY run_id, symbol"""

DIRECTION_PNL_SQL = "WITH" + TRADES_CTE + """
SELECT run_id, symbol, count(*) AS long_trades, coalesce(sum(pnl_dollars), 0.0) AS long_pnl,
       CAST(0 AS BIGINT) AS short_trades, 0.0 AS short_pnl
FROM trades GROUP BY run_id, symbol"""

READ_TRADE_RECORDS_SQL = "WITH" + TRADES_CTE + """
SELECT *, NOT coalesce(exit_price IS NULL OR pnl_points IS NULL OR pnl_dollars IS NULL
                       OR exit_index <= entry_index OR exit_date < entry_date
                       OR NOT coalesce(result IN ('win', 'loss'), false), false) AS valid
FROM trades"""

TRADE_REPORT_FORMATTED_SQL = "WITH" + TRADES_CTE + """
SELECT run_id, symbol, entry_index, strftime(entry_date, '%Y-%m-%d') AS entry_day,
       strftime(exit_date, '%Y-%m-%d') AS exit_day,
       printf('%.2f', entry_price) AS entry_price_text, printf('%.2f', exit_price) AS exit_price_text,
       printf('%.2f', pnl_points) AS pnl_points_text,
       CASE WHEN pnl_dollars IS NOT NULL THEN '$' || format('{:,.2f}', pnl_dollars) END AS pnl_dollars_text,
       upper(result) AS result_text, CASE WHEN pnl_dollars > 0 THEN 'profit' ELSE 'loss' END AS css_class
FROM trades"""

TRADE_PNL_CHECK_SQL = "WITH" + TRADES_CTE + """,
inst AS (
  SELECT symbol, point_value FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, instrument_id DESC) = 1),
priced AS (
  SELECT t.*, coalesce(r.point_value, i.point_value, 20.0) AS pv FROM trades t
  LEFT JOIN strategy_params r ON r.run_id = t.run_id LEFT JOIN inst i ON i.symbol = t.symbol)
SELECT run_id, symbol, entry_index, pv AS point_value, (exit_price - entry_price) * pv AS expected_dollars,
       pnl_dollars
FROM priced
WHERE pnl_dollars IS NULL OR pnl_points IS NULL
   OR coalesce(abs(pnl_points - (exit_price - entry_price)) > 0.011, false)
   OR coalesce(abs(pnl_dollars - (exit_price - entry_price) * pv) > 0.011 * pv + 0.006, false)"""

SYMBOL_LEADERBOARD_SQL = "WITH" + TRADES_CTE + f""",
per_symbol AS (
  SELECT run_id, symbol, count(*) AS trades, coalesce(sum(pnl_dollars), 0.0) AS total_pnl, {WIN_RATE} AS win_rate
  FROM trades GROUP BY run_id, symbol),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY total_pnl DESC, symbol ASC)
                 AS INTEGER) AS rank
  FROM per_symbol)
SELECT run_id, rank, symbol, trades, total_pnl, win_rate FROM ranked WHERE rank <= 10"""

PORTFOLIO_EQUITY_CURVE_SQL = "WITH" + TRADES_CTE + """,
days AS (
  SELECT run_id, CAST(exit_date AS DATE) AS day, count(*) AS exits, coalesce(sum(pnl_dollars), 0.0) AS day_pnl
  FROM trades GROUP BY ALL),
eq AS (SELECT *, sum(day_pnl) OVER (PARTITION BY run_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS equity FROM days)
SELECT *, max(equity) OVER (PARTITION BY run_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS peak,
       equity - max(equity) OVER (PARTITION BY run_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS drawdown
FROM eq"""

# Brute force: every run day against every trade of the run.
OPEN_POSITIONS_DAILY_SQL = "WITH" + TRADES_CTE + """,
t AS (SELECT run_id, symbol, CAST(entry_date AS DATE) AS ed, CAST(exit_date AS DATE) AS xd FROM trades),
days AS (SELECT run_id, ed AS day FROM t UNION SELECT run_id, xd FROM t)
SELECT d.run_id, d.day,
       count(*) FILTER (WHERE t.ed <= d.day AND d.day < t.xd) AS positions,
       count(DISTINCT t.symbol) FILTER (WHERE t.ed <= d.day AND d.day < t.xd) AS symbols,
       count(*) FILTER (WHERE t.ed = d.day) AS entries, count(*) FILTER (WHERE t.xd = d.day) AS exits
FROM days d JOIN t ON t.run_id = d.run_id GROUP BY d.run_id, d.day"""

ASSET_CLASS_SUMMARY_SQL = "WITH" + TRADES_CTE + f""",
classes AS (
  SELECT symbol, asset_class FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, instrument_id DESC) = 1)
SELECT run_id, c.asset_class, count(DISTINCT t.symbol) AS symbols, count(*) AS trades,
       coalesce(sum(pnl_dollars), 0.0) AS total_pnl, {WIN_RATE} AS win_rate, {PROFIT_FACTOR} AS profit_factor
FROM trades t LEFT JOIN classes c ON c.symbol = t.symbol GROUP BY run_id, c.asset_class"""


# One query for each of the eight groupings.
RESULTS_CUBE_SQL = "WITH" + TRADES_CTE + """,
classes AS (SELECT symbol, arg_min(asset_class, instrument_id) AS asset_class FROM instruments GROUP BY symbol),
t AS (SELECT run_id, coalesce(c.asset_class, 'unknown') AS asset_class, CAST(year(entry_date) AS INTEGER) AS year, trades.symbol, pnl_dollars
      FROM trades LEFT JOIN classes c ON c.symbol = trades.symbol)
""" + " UNION ALL ".join(f"""
SELECT {a} AS run_id, {b} AS asset_class, {c} AS year, count(*) AS trades, count(DISTINCT symbol) AS symbols,
       coalesce(sum(pnl_dollars), 0.0) AS total_pnl, {WIN_RATE} AS win_rate, {PROFIT_FACTOR} AS profit_factor
FROM t GROUP BY {a}, {b}, {c} HAVING count(*) > 0""" for a in ("run_id", "NULL") for b in ("asset_class", "NULL") for c in ("year", "NULL"))
