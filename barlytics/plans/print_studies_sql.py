"""Reference SQL (DuckDB) stating what the studies of the print feed return."""

from barlytics.plans.bars_sql import PLAN_STEPS, SIGNAL_STEPS
from barlytics.plans.prints_sql import LIVE_PRINTS_CTE, print_bars

TRADING_SESSIONS_SQL = "WITH" + LIVE_PRINTS_CTE + """,
gaps AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY symbol ORDER BY ts, trade_id)) AS gap FROM live),
marked AS (SELECT *, sum(CASE WHEN gap > 1800000000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY symbol ORDER BY ts, trade_id ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT symbol, min(ts) AS session_start, max(ts) AS session_end, count(*) AS prints,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume, max(gap) FILTER (WHERE gap > 1800000000) / 1e6 AS silent_seconds
FROM marked GROUP BY symbol, session"""

# Every order against every print of its symbol from its day on.
FILL_SLIPPAGE_SQL = ("WITH" + LIVE_PRINTS_CTE + """,
bars AS (SELECT symbol, CAST(day AS TIMESTAMP) AS ts, open, high, low, close FROM (""" + print_bars("CAST(ts AS DATE)", "day")
                     + "))" + SIGNAL_STEPS + PLAN_STEPS + """,
trades AS (SELECT e.symbol, e.fill_index, e.fill_ts, e.fill_open, x.exit_ts, x.exit_open
           FROM entries e JOIN exits x ON x.symbol = e.symbol AND x.episode = e.episode + 1 WHERE e.rnk <= 3),
orders AS (SELECT symbol, fill_index AS entry_index, 'entry' AS side, fill_ts AS placed, fill_open AS bar_open, 1 AS sign FROM trades
           UNION ALL SELECT symbol, fill_index, 'exit', exit_ts, exit_open, -1 FROM trades),
offered AS (
  SELECT o.symbol, o.entry_index, o.side, p.ts, p.price, p.size,
         coalesce(sum(p.size) OVER (PARTITION BY o.symbol, o.entry_index, o.side ORDER BY p.ts, p.trade_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM orders o JOIN live p ON p.symbol = o.symbol AND p.ts >= o.placed AND p.size > 0),
fills AS (
  SELECT symbol, entry_index, side, sum(least(size, 100 - before)) AS units,
         sum(price * least(size, 100 - before)) / sum(least(size, 100 - before)) AS fill_price, max(ts) AS filled_at
  FROM offered WHERE before < 100 GROUP BY ALL)
SELECT o.symbol, o.entry_index, o.side, o.bar_open, CAST(coalesce(f.units, 0) AS BIGINT) AS filled_units, f.fill_price, f.filled_at,
       round(o.sign * (f.fill_price - o.bar_open), 6) AS slippage
FROM orders o LEFT JOIN fills f USING (symbol, entry_index, side)""")
