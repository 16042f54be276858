"""Reference SQL (DuckDB) stating what the CSV file jobs return.

Bodies are split into lines, blank lines are dropped, the first line is the
header; names are trimmed and compared in lower case.  A time with an
offset is converted to UTC; a time without one (a bare date) is UTC.
"""

from barlytics.plans.bars_sql import SIGNAL_STEPS, PLAN_STEPS, ledger_select
from barlytics.plans.reports_sql import SUMMARY_REPORT_SQL

FILES_CTE = r"""
files AS (
  SELECT file_id, path, downloaded_at AT TIME ZONE 'UTC' AS downloaded_at,
         regexp_replace(split_part(path, '/', -1), '\.csv$', '', 'i') AS symbol,
         list_filter(string_split(body, chr(10)), lambda x: trim(x) <> '') AS lines
  FROM bar_files),
layouts AS (
  SELECT *, list_transform(string_split(lines[1], ','), lambda x: lower(trim(x))) AS hdr,
         list_transform(string_split(lines[1], ','), lambda x: trim(x)) AS raw_hdr,
         downloaded_at < max(downloaded_at) OVER (PARTITION BY path) AS superseded
  FROM files),
positions AS (
  SELECT *, coalesce(list_position(hdr, 'open'), 0) AS p_open, coalesce(list_position(hdr, 'high'), 0) AS p_high,
         coalesce(list_position(hdr, 'low'), 0) AS p_low, coalesce(list_position(hdr, 'close'), 0) AS p_close,
         coalesce(list_position(hdr, 'volume'), 0) AS p_volume,
         CASE WHEN coalesce(list_position(hdr, 'date'), 0) > 0 THEN list_position(hdr, 'date')
              WHEN coalesce(list_position(hdr, 'datetime'), 0) > 0 THEN list_position(hdr, 'datetime')
              ELSE 1 END AS p_time
  FROM layouts),
checked AS (
  SELECT *, nullif(concat_ws(',', CASE WHEN p_open = 0 THEN 'open' END, CASE WHEN p_high = 0 THEN 'high' END,
                                  CASE WHEN p_low = 0 THEN 'low' END, CASE WHEN p_close = 0 THEN 'close' END), '')
              AS missing
  FROM positions)"""

BAR_FILE_AUDIT_SQL = "WITH" + FILES_CTE + """
SELECT file_id, path, symbol, coalesce(raw_hdr[p_time], '') AS time_column, missing,
       CAST(len(lines) - 1 AS BIGINT) AS data_lines,
       CASE WHEN superseded THEN 'superseded' WHEN missing IS NOT NULL THEN 'rejected' ELSE 'ok' END AS status
FROM checked"""

FILE_BARS_CTE = FILES_CTE + r""",
lines AS (
  SELECT c.*, i AS line_no, list_transform(string_split(c.lines[i], ','), lambda x: trim(x)) AS f
  FROM checked c, unnest(range(2, len(c.lines) + 1)) AS u(i)
  WHERE NOT superseded AND missing IS NULL),
typed AS (
  SELECT symbol, downloaded_at, file_id, line_no,
         CASE WHEN regexp_matches(f[p_time], '([+-][0-9]{2}:?[0-9]{2}|Z)$')
              THEN TRY_CAST(f[p_time] AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
              ELSE TRY_CAST(f[p_time] AS TIMESTAMP) END AS ts,
         TRY_CAST(f[p_open] AS DOUBLE) AS open, TRY_CAST(f[p_high] AS DOUBLE) AS high,
         TRY_CAST(f[p_low] AS DOUBLE) AS low, TRY_CAST(f[p_close] AS DOUBLE) AS close,
         CASE WHEN p_volume > 0 THEN coalesce(TRY_CAST(f[p_volume] AS BIGINT),
                                             TRY_CAST(TRY_CAST(f[p_volume] AS DOUBLE) AS BIGINT)) END AS volume
  FROM lines),
bars AS (
  SELECT symbol, ts, open, high, low, close, volume FROM typed WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY downloaded_at DESC, file_id DESC, line_no DESC) = 1)"""

INGEST_BAR_FILES_SQL = "WITH" + FILE_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, volume FROM bars"""

CSV_FOLDER_BACKTEST_SQL = "WITH" + FILE_BARS_CTE + SIGNAL_STEPS + PLAN_STEPS + ledger_select("e.rnk <= 3")

# The report of the saved ledgers, over the ledger of the CSV files.
CSV_WORKFLOW_REPORT_SQL = (
    f"WITH trade_records AS (SELECT 0 AS run_id, * REPLACE (CAST(pnl_dollars AS DOUBLE) AS pnl_dollars), "
    f"ts_now AS written_at FROM ({CSV_FOLDER_BACKTEST_SQL}), (SELECT TIMESTAMP '2000-01-01' AS ts_now)) "
    f"SELECT * FROM ({SUMMARY_REPORT_SQL})")
