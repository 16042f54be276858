"""Reference SQL (DuckDB) stating what the bar, indicator and backtest jobs return.

Each constant is a complete query over the input tables registered as views
under their table names.  Times are converted to UTC explicitly, so the
queries do not depend on the SQL session's time zone.  The ledger here uses
the join form of the rule: entries admitted in episode e are closed by the
exit bar that opens episode e + 1.
"""

# Current version of each bar (latest ingested_at), NaN prices as NULL.  A
# value that is neither finite nor infinite is NaN, whatever its bit pattern.
CURRENT_BARS_CTE = """
raw_bars AS (
  SELECT symbol, ts AT TIME ZONE 'UTC' AS ts,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
         volume, dividends, stock_splits, batch_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM daily_bars),
bars AS (
  SELECT * FROM raw_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC, batch_id DESC) = 1)"""

# Default-rule signals: ordinal, strength (0 on a zero range or null input),
# 10-bar rolling low (full frame of non-null lows), entry and exit flags.
SIGNAL_STEPS = """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_index,
         coalesce(CASE WHEN high - low <> 0 THEN (close - low) / (high - low) END, 0.0) AS strength,
         CASE WHEN count(low) OVER lw = 10 THEN min(low) OVER lw END AS rolling_low
  FROM bars
  WINDOW lw AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
signals AS (
  SELECT *, coalesce(strength < 0.2 AND low <= rolling_low, false) AS signal_entry,
            coalesce(strength > 0.6, false) AS signal_exit
  FROM numbered)"""
SIGNALS_CTE = CURRENT_BARS_CTE + SIGNAL_STEPS

# Fills, episodes, ranked fillable entries and exit fills of the default rule.
PLAN_STEPS = """,
plan AS (
  SELECT *, lead(bar_index) OVER s AS fill_index, lead(ts) OVER s AS fill_ts, lead(open) OVER s AS fill_open,
         sum(CASE WHEN signal_exit THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY ts
                                                           ROWS UNBOUNDED PRECEDING) AS episode
  FROM signals WINDOW s AS (PARTITION BY symbol ORDER BY ts)),
entries AS (
  SELECT symbol, bar_index AS signal_index, episode, fill_index, fill_ts, fill_open,
         row_number() OVER (PARTITION BY symbol, episode ORDER BY bar_index) AS rnk
  FROM plan WHERE signal_entry AND fill_index IS NOT NULL),
exits AS (
  SELECT symbol, episode, fill_index AS exit_index, fill_ts AS exit_ts, fill_open AS exit_open
  FROM plan WHERE signal_exit AND fill_index IS NOT NULL)"""
PLAN_CTE = SIGNALS_CTE + PLAN_STEPS


def ledger_select(cap_filter: str, point_value: str = "20") -> str:
    return f"""
SELECT e.symbol, e.fill_ts AS entry_date, CAST(printf('%.2f', e.fill_open) AS DECIMAL(18,2)) AS entry_price,
       e.fill_index AS entry_index, x.exit_ts AS exit_date,
       CAST(printf('%.2f', x.exit_open) AS DECIMAL(18,2)) AS exit_price, x.exit_index,
       CAST(printf('%.2f', x.exit_open - e.fill_open) AS DECIMAL(18,2)) AS pnl_points,
       CAST(printf('%.2f', (x.exit_open - e.fill_open) * {point_value}) AS DECIMAL(18,2)) AS pnl_dollars,
       CASE WHEN x.exit_open - e.fill_open > 0 THEN 'win' ELSE 'loss' END AS result
FROM entries e JOIN exits x ON x.symbol = e.symbol AND x.episode = e.episode + 1
WHERE {cap_filter}"""


TRADE_LEDGER_SQL = "WITH" + PLAN_CTE + ledger_select("e.rnk <= 3")

UNCAPPED_LEDGER_SQL = "WITH" + PLAN_CTE + ledger_select("true")

LEDGER_INSTRUMENT_POINT_VALUE_SQL = "WITH" + PLAN_CTE + """,
pv AS (
  SELECT symbol, point_value FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, instrument_id DESC) = 1),
led AS (
  SELECT e.*, x.exit_index, x.exit_ts, x.exit_open, coalesce(pv.point_value, 20.0) AS point_value
  FROM entries e JOIN exits x ON x.symbol = e.symbol AND x.episode = e.episode + 1
  LEFT JOIN pv ON pv.symbol = e.symbol
  WHERE e.rnk <= 3)
SELECT symbol, fill_ts AS entry_date, CAST(printf('%.2f', fill_open) AS DECIMAL(18,2)) AS entry_price,
       fill_index AS entry_index, exit_ts AS exit_date, CAST(printf('%.2f', exit_open) AS DECIMAL(18,2)) AS exit_price,
       exit_index, CAST(printf('%.2f', exit_open - fill_open) AS DECIMAL(18,2)) AS pnl_points, point_value,
       CAST(printf('%.2f', (exit_open - fill_open) * point_value) AS DECIMAL(18,2)) AS pnl_dollars,
       CASE WHEN exit_open - fill_open > 0 THEN 'win' ELSE 'loss' END AS result
FROM led"""

ADMITTED_ENTRIES_SQL = "WITH" + PLAN_CTE + """
SELECT symbol, signal_index, episode, CAST(rnk AS INTEGER) AS rank, fill_index, fill_ts, fill_open
FROM entries WHERE rnk <= 3"""

OPEN_POSITIONS_AT_END_SQL = "WITH" + PLAN_CTE + """,
last_bar AS (
  SELECT symbol, max(ts) AS last_ts, arg_max_null(close, ts) AS last_close FROM bars GROUP BY symbol)
SELECT e.symbol, e.fill_ts AS entry_date, CAST(printf('%.2f', e.fill_open) AS DECIMAL(18,2)) AS entry_price,
       e.fill_index AS entry_index, l.last_ts, l.last_close,
       CAST(printf('%.2f', l.last_close - e.fill_open) AS DECIMAL(18,2)) AS open_points
FROM entries e JOIN last_bar l ON l.symbol = e.symbol
WHERE e.rnk <= 3 AND NOT EXISTS (SELECT 1 FROM exits x WHERE x.symbol = e.symbol AND x.episode = e.episode + 1)"""

ANNOTATED_BARS_SQL = "WITH" + PLAN_CTE + """,
ledger AS (""" + ledger_select("e.rnk <= 3") + """),
ins AS (SELECT symbol, entry_index AS bar_index, count(*) AS n FROM ledger GROUP BY ALL),
outs AS (SELECT symbol, exit_index AS bar_index, count(*) AS n, count(*) FILTER (WHERE result = 'win') AS w,
                count(*) FILTER (WHERE result = 'loss') AS l FROM ledger GROUP BY ALL)
SELECT s.symbol, s.ts, s.bar_index, s.open, s.high, s.low, s.close, s.signal_entry, s.signal_exit,
       CAST(coalesce(i.n, 0) AS INTEGER) AS entries, CAST(coalesce(o.n, 0) AS INTEGER) AS exits,
       CAST(coalesce(o.w, 0) AS INTEGER) AS winning_exits, CAST(coalesce(o.l, 0) AS INTEGER) AS losing_exits
FROM signals s LEFT JOIN ins i USING (symbol, bar_index) LEFT JOIN outs o USING (symbol, bar_index)"""

ENTRY_EXIT_SIGNALS_SQL = "WITH" + SIGNALS_CTE + """
SELECT symbol, ts, bar_index, strength, rolling_low, signal_entry, signal_exit FROM signals"""

SIGNAL_COUNTS_SQL = "WITH" + SIGNALS_CTE + """
SELECT symbol, count(*) AS bars, count(*) FILTER (WHERE signal_entry) AS entry_signals,
       count(*) FILTER (WHERE signal_exit) AS exit_signals
FROM signals GROUP BY symbol"""

NEXT_BAR_FILLS_SQL = "WITH" + PLAN_CTE + """
SELECT symbol, ts, bar_index, signal_entry, signal_exit, fill_index, fill_ts, fill_open
FROM plan WHERE signal_entry OR signal_exit"""

EXIT_EPISODES_SQL = "WITH" + PLAN_CTE + """
SELECT symbol, ts, bar_index, episode FROM plan"""

SIGNAL_BREADTH_DAILY_SQL = "WITH" + SIGNALS_CTE + """
SELECT CAST(ts AS DATE) AS day, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE signal_entry) AS entry_signals, count(*) FILTER (WHERE signal_exit) AS exit_signals,
       count(*) FILTER (WHERE signal_entry) / count(DISTINCT symbol) AS entry_share
FROM signals GROUP BY 1"""

LATEST_ENTRY_CANDIDATES_SQL = "WITH" + PLAN_CTE + """,
last_bar AS (SELECT * FROM signals QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1),
held AS (
  SELECT e.symbol, count(*) AS n FROM entries e
  WHERE e.rnk <= 3 AND NOT EXISTS (SELECT 1 FROM exits x WHERE x.symbol = e.symbol AND x.episode = e.episode + 1)
  GROUP BY e.symbol),
classes AS (
  SELECT symbol, asset_class FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, instrument_id DESC) = 1)
SELECT b.symbol, b.ts, b.strength, b.low, b.rolling_low, c.asset_class,
       CAST(coalesce(h.n, 0) AS INTEGER) AS open_positions
FROM last_bar b LEFT JOIN held h USING (symbol) LEFT JOIN classes c USING (symbol)
WHERE b.signal_entry"""

ROLLING_LOW_TABLE_SQL = "WITH" + SIGNALS_CTE + """
SELECT symbol, ts, low, rolling_low FROM signals"""

BAR_NUMBERING_SQL = "WITH" + SIGNALS_CTE + """
SELECT symbol, ts, bar_index FROM signals"""

STRENGTH_INDICATOR_TABLE_SQL = "WITH" + CURRENT_BARS_CTE + """
, ind AS (
  SELECT symbol, ts, open, close, high, low,
         CASE WHEN close IS NULL OR high IS NULL OR low IS NULL THEN 0.0
              WHEN high - low <> 0 THEN (close - low) / (high - low)
              WHEN close > low THEN 'Infinity'::DOUBLE
              WHEN close < low THEN '-Infinity'::DOUBLE
              ELSE 0.0 END AS strength
  FROM bars)
SELECT *, CASE WHEN strength < 0.2 THEN 'entry' WHEN strength > 0.6 THEN 'exit' END AS tag FROM ind"""

STRENGTH_POLICIES_SQL = "WITH" + CURRENT_BARS_CTE + """
SELECT symbol, ts,
       coalesce(CASE WHEN high - low <> 0 THEN (close - low) / (high - low) END, 0.0) AS strength_trading,
       CASE WHEN close IS NULL OR high IS NULL OR low IS NULL THEN 0.0
            WHEN high - low <> 0 THEN (close - low) / (high - low)
            WHEN close > low THEN 'Infinity'::DOUBLE
            WHEN close < low THEN '-Infinity'::DOUBLE
            ELSE 0.0 END AS strength_indicator,
       CASE WHEN high - low = 0 THEN 0.0 ELSE (close - low) / (high - low) END AS strength_signal_log
FROM bars"""

SIGNAL_LOG_EXPORT_SQL = "WITH" + CURRENT_BARS_CTE + """,
logged AS (
  SELECT symbol, ts, open, high, low, close,
         CASE WHEN high - low = 0 THEN 0.0 ELSE (close - low) / (high - low) END AS strength,
         CASE WHEN count(low) OVER lw = 10 THEN min(low) OVER lw END AS low10
  FROM bars WINDOW lw AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, open, high, low, close, strength, 'entry' AS tag FROM logged WHERE strength < 0.2 AND low <= low10
UNION ALL
SELECT symbol, ts, open, high, low, close, strength, 'exit' AS tag FROM logged WHERE strength > 0.6"""

EDGE_BARS_SQL = "WITH" + CURRENT_BARS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS f,
            row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS l FROM bars)
SELECT symbol, 'first' AS side, CAST(f AS INTEGER) AS position, ts, open, high, low, close FROM ranked WHERE f <= 5
UNION ALL
SELECT symbol, 'last' AS side, CAST(l AS INTEGER) AS position, ts, open, high, low, close FROM ranked WHERE l <= 5"""

PERIOD_BARS_SQL = "WITH" + CURRENT_BARS_CTE + """,
periods AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', ts) AS DATE) AS period_start FROM bars
  UNION ALL
  SELECT *, 'month' AS period, CAST(date_trunc('month', ts) AS DATE) AS period_start FROM bars)
SELECT symbol, period, period_start, arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, ts) AS close, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS bars
FROM periods GROUP BY symbol, period, period_start"""

SELECT_HISTORY_SQL = "WITH" + CURRENT_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, volume FROM bars
WHERE ts >= TIMESTAMP '2010-01-04 00:00:00' AND ts < TIMESTAMP '2020-01-02 00:00:00'"""

HISTORY_PERIOD_SQL = "WITH" + CURRENT_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, volume FROM bars
WHERE ts >= TIMESTAMP '2026-02-15 00:00:00' - INTERVAL 1 YEAR AND ts < TIMESTAMP '2026-02-15 00:00:00'"""

HISTORY_AS_OF_SQL = "WITH" + CURRENT_BARS_CTE.replace(
    "FROM daily_bars)", "FROM daily_bars WHERE ingested_at <= TIMESTAMPTZ '2015-01-01 00:00:00+00')") + """
SELECT symbol, ts, open, high, low, close, volume, batch_id FROM bars"""

BAR_HISTORY_UPSERT_SQL = "WITH" + CURRENT_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits, batch_id, ingested_at FROM bars"""

BAR_REVISION_LOG_SQL = """
WITH raw AS (
  SELECT symbol, ts AT TIME ZONE 'UTC' AS ts, open, high, low, close, volume,
         ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM daily_bars),
per_bar AS (
  SELECT symbol, ts, count(DISTINCT (open, high, low, close, volume)) AS versions,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         arg_min_null(CASE WHEN isfinite(close) OR isinf(close) THEN close END, ingested_at) AS first_close,
         arg_max_null(CASE WHEN isfinite(close) OR isinf(close) THEN close END, ingested_at) AS last_close
  FROM raw GROUP BY symbol, ts)
SELECT * FROM per_bar WHERE versions >= 2"""

BAR_QUALITY_AUDIT_SQL = "WITH" + CURRENT_BARS_CTE + """,
rawd AS (SELECT * FROM daily_bars),
reps AS (
  SELECT symbol, count(*) - count(DISTINCT (ts, open, high, low, close, volume, dividends, stock_splits,
                                             batch_id, ingested_at)) AS repeated_rows
  FROM rawd GROUP BY symbol),
revs AS (
  SELECT symbol, count(*) AS revised_bars FROM (
    SELECT symbol, ts FROM rawd GROUP BY symbol, ts
    HAVING count(DISTINCT (open, high, low, close, volume)) > 1) GROUP BY symbol),
q AS (
  SELECT symbol, count(*) AS bars,
         count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price_bars,
         count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND high = low) AS flat_bars,
         count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND high < low) AS inverted_bars,
         count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND (close < low OR close > high)) AS close_outside
  FROM bars GROUP BY symbol)
SELECT q.*, coalesce(r.repeated_rows, 0) AS repeated_rows, coalesce(v.revised_bars, 0) AS revised_bars
FROM q LEFT JOIN reps r USING (symbol) LEFT JOIN revs v USING (symbol)"""

ROLLING_LOW_BY_LOOKBACK_SQL = "WITH" + CURRENT_BARS_CTE + """,
lbs AS (SELECT DISTINCT lookback FROM strategy_params),
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn FROM bars)
SELECT b.symbol, b.ts, CAST(l.lookback AS INTEGER) AS lookback,
       CASE WHEN b.rn >= l.lookback AND count(p.low) = l.lookback THEN min(p.low) END AS rolling_low
FROM numbered b CROSS JOIN lbs l
JOIN numbered p ON p.symbol = b.symbol AND p.rn BETWEEN b.rn - l.lookback + 1 AND b.rn
GROUP BY b.symbol, b.ts, b.rn, l.lookback"""

UNKNOWN_SYMBOL_ROWS_SQL = """
WITH known AS (SELECT DISTINCT symbol FROM instruments WHERE symbol IS NOT NULL),
src AS (
  SELECT 'daily_bars' AS source, symbol FROM daily_bars
  UNION ALL SELECT 'ticks', symbol FROM ticks
  UNION ALL SELECT 'trade_records', symbol FROM trade_records
  UNION ALL SELECT 'bar_files', regexp_replace(split_part(path, '/', -1), '\\.csv$', '', 'i') FROM bar_files)
SELECT source, symbol, count(*) AS rows FROM src
WHERE symbol NOT IN (SELECT symbol FROM known) GROUP BY source, symbol"""
