"""Reference SQL (DuckDB) stating what the print jobs return."""

from barlytics.plans.bars_sql import SIGNAL_STEPS, PLAN_STEPS, ledger_select
from barlytics.plans.reports_sql import ratio

# Latest version of every print; cancelled prints removed.
LIVE_PRINTS_CTE = """
prints AS (
  SELECT trade_id, symbol, ts AT TIME ZONE 'UTC' AS ts, price, size, venue, trade_condition,
         received_at AT TIME ZONE 'UTC' AS received_at
  FROM ticks QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC) = 1),
live AS (SELECT * FROM prints WHERE trade_condition IS NULL OR trade_condition <> 'X')"""


def print_bars(bucket: str, name: str) -> str:
    return f"""
SELECT symbol, {bucket} AS {name}, first(price ORDER BY ts, trade_id) AS open, max(price) AS high,
       min(price) AS low, last(price ORDER BY ts, trade_id) AS close,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume, count(*) AS prints
FROM live GROUP BY symbol, {bucket}"""


TICKS_CURRENT_SQL = "WITH" + LIVE_PRINTS_CTE + """
SELECT trade_id, symbol, ts, price, size, venue, trade_condition, received_at FROM live"""

SUSPECT_PRINTS_SQL = "WITH" + LIVE_PRINTS_CTE + """,
near AS (SELECT trade_id, symbol, ts, price, lag(price) OVER s AS previous_price, lead(price) OVER s AS next_price
         FROM live WINDOW s AS (PARTITION BY symbol ORDER BY ts, trade_id)),
judged AS (SELECT *, CASE WHEN price > 5 * greatest(previous_price, next_price) THEN 'high'
                          WHEN 5 * price < least(previous_price, next_price) THEN 'low' END AS direction
           FROM near WHERE previous_price >= 0 AND next_price >= 0 AND price >= 0
             AND NOT isnan(price) AND NOT isnan(previous_price) AND NOT isnan(next_price))
SELECT * FROM judged WHERE direction IS NOT NULL"""

TICKS_TO_DAILY_BARS_SQL = "WITH" + LIVE_PRINTS_CTE + print_bars("CAST(ts AS DATE)", "day")

TICKS_TO_MINUTE_BARS_SQL = "WITH" + LIVE_PRINTS_CTE + print_bars("date_trunc('minute', ts)", "minute")

INTRADAY_LEDGER_SQL = ("WITH" + LIVE_PRINTS_CTE + """,
bars AS (SELECT symbol, minute AS ts, open, high, low, close FROM (""" + print_bars("date_trunc('minute', ts)", "minute")
                       + "))" + SIGNAL_STEPS + PLAN_STEPS + ledger_select("e.rnk <= 3"))

TICK_BAR_BACKTEST_SQL = ("WITH" + LIVE_PRINTS_CTE + """,
bars AS (SELECT symbol, CAST(day AS TIMESTAMP) AS ts, open, high, low, close FROM (""" + print_bars("CAST(ts AS DATE)", "day")
                         + "))" + SIGNAL_STEPS + PLAN_STEPS + """,
pv AS (
  SELECT symbol, point_value FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, instrument_id DESC) = 1),
ledger AS (
  SELECT e.symbol, e.fill_index AS entry_index, x.exit_index,
         CAST(printf('%.2f', (x.exit_open - e.fill_open) * coalesce(pv.point_value, 20.0)) AS DECIMAL(18,2))
           AS pnl_dollars
  FROM entries e JOIN exits x ON x.symbol = e.symbol AND x.episode = e.episode + 1
  LEFT JOIN pv ON pv.symbol = e.symbol WHERE e.rnk <= 3),
eq AS (
  SELECT *, coalesce(sum(pnl_dollars) OVER (PARTITION BY symbol ORDER BY exit_index, entry_index
                                            ROWS UNBOUNDED PRECEDING), 0) AS equity FROM ledger),
dd AS (
  SELECT *, equity - max(equity) OVER (PARTITION BY symbol ORDER BY exit_index, entry_index
                                       ROWS UNBOUNDED PRECEDING) AS drawdown FROM eq)
SELECT symbol, count(*) AS trades, 100.0 * count(*) FILTER (WHERE pnl_dollars > 0) / count(*) AS win_rate,
       CAST(coalesce(sum(pnl_dollars), 0) AS DOUBLE) AS total_pnl,
       CASE WHEN coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0), 0) = 0 THEN 'Infinity'::DOUBLE
            ELSE abs(CAST(coalesce(sum(pnl_dollars) FILTER (WHERE pnl_dollars > 0), 0) AS DOUBLE)
                     / CAST(sum(pnl_dollars) FILTER (WHERE pnl_dollars <= 0) AS DOUBLE)) END AS profit_factor,
       CAST(min(drawdown) AS DOUBLE) AS max_drawdown, """
                         + ratio("avg(CAST(pnl_dollars AS DOUBLE))", "CAST(pnl_dollars AS DOUBLE)") + """ AS sharpe, """
                         + ratio("avg(CAST(pnl_dollars AS DOUBLE))",
                                 "CAST(CASE WHEN pnl_dollars <= 0 THEN pnl_dollars END AS DOUBLE)") + """ AS sortino
FROM dd GROUP BY symbol""")

TICKS_TO_INTERVAL_BARS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC) AS rn FROM ticks
), prints AS (
  SELECT * FROM latest WHERE rn = 1 AND coalesce(trade_condition, '') <> 'X'
), sized AS (
  SELECT *, time_bucket(to_minutes(i.minutes), ts, TIMESTAMP '2000-01-01') AS bar_start
  FROM prints, (VALUES ('5m', 5), ('15m', 15), ('30m', 30), ('1h', 60)) AS i(bar_interval, minutes)
)
SELECT symbol, bar_interval, bar_start, arg_min(price, (ts, trade_id)) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, (ts, trade_id)) AS close, coalesce(sum(size), 0)::BIGINT AS volume, count(*) AS prints
FROM sized GROUP BY ALL
"""
