"""DuckDB SQL stating what the feed, catalog, store, tick and run jobs return, used to test them."""

from __future__ import annotations

from barline.plans.backtest_sql import (BACKTEST_MA_CROSS_SQL, INDICATORS_CTE, MA_LENGTHS, STORE_BARS_CTE, drawdown_cte, ledger_cte,
                                        nan_as_null, report_cte)

PRICES = ("open", "high", "low", "close", "volume")
BAR_COLS = "trade_date, exchange, name, symbol, open, high, low, close, volume"


def _nan_cols(cols) -> str:
    return ", ".join(f"{nan_as_null(c)} AS {c}" for c in cols)


def _local_date(col: str = "datetime") -> str:
    return f"(DATE '1970-01-01' + CAST(({col} + 28800000000000) // 86400000000000 AS INTEGER))"


# Catalog: every (document, exchange, name, code), only from bodies that are objects of objects.
CATALOG_CTE = """
valid_docs AS (
  SELECT * FROM catalog_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
doc_exchanges AS (
  SELECT d.doc_id, d.published_at, e.key AS exchange, e.value AS contracts
  FROM valid_docs d, json_each(d.body) e
),
object_docs AS (
  SELECT * FROM doc_exchanges
  WHERE doc_id NOT IN (SELECT doc_id FROM doc_exchanges WHERE json_type(contracts) <> 'OBJECT')
),
entries AS (
  SELECT doc_id, published_at, exchange, c.key AS name, c.value ->> '$' AS symbol
  FROM object_docs, json_each(contracts) c
  WHERE c.value ->> '$' IS NOT NULL
),
cat AS (
  SELECT symbol, exchange, name, doc_id FROM entries
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY published_at DESC, doc_id DESC) = 1
)"""

# Cleaned batches of every pull.
CLEANED_CTE = CATALOG_CTE + f""",
pull_rows AS (
  SELECT DISTINCT pull_id, datetime, symbol, open, high, low, close, volume FROM kline_pulls
  WHERE symbol IN (SELECT symbol FROM cat)
),
newest AS (
  SELECT * FROM pull_rows
  QUALIFY row_number() OVER (PARTITION BY pull_id, symbol ORDER BY datetime DESC) <= 20
),
cleaned AS (
  SELECT n.pull_id, {_local_date('n.datetime')} AS trade_date, c.exchange, c.name, n.symbol,
         {', '.join(f'{nan_as_null("n." + p)} AS {p}' for p in PRICES)}
  FROM newest n JOIN cat c USING (symbol)
  WHERE n.volume IS DISTINCT FROM 0
),
pull_order AS (SELECT pull_id, max(fetched_at) AS fetched_at FROM kline_pulls GROUP BY pull_id),
latest_pull AS (SELECT pull_id FROM pull_order ORDER BY fetched_at DESC, pull_id DESC LIMIT 1),
batch AS (SELECT {BAR_COLS} FROM cleaned WHERE pull_id = (SELECT pull_id FROM latest_pull))"""

HISTORY_CTE = f"""
history AS (SELECT trade_date, exchange, name, symbol, {_nan_cols(PRICES)} FROM bar_store)"""

_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in ("exchange", "name", *PRICES))


def merge_cte(batch: str, name: str = "merged") -> str:
    """History plus one batch: the batch row wins a key; else the largest history row."""
    return f""",
{name} AS (
  SELECT {BAR_COLS} FROM (
    SELECT {BAR_COLS}, 1 AS prio FROM {batch} UNION ALL SELECT {BAR_COLS}, 0 AS prio FROM history
  )
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY prio DESC, {_TIE}) = 1
)"""


FLATTEN_CONTRACT_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT symbol, exchange, name, doc_id FROM cat"

CATALOG_RENAMES_SQL = "WITH " + CATALOG_CTE + """,
per_doc AS (
  SELECT symbol, doc_id, any_value(published_at) AS published_at, min(exchange) AS exchange,
         arg_min(name, exchange) AS name
  FROM entries GROUP BY symbol, doc_id
)
SELECT symbol,
  arg_min(name, (published_at, doc_id)) AS first_name, arg_max(name, (published_at, doc_id)) AS last_name,
  arg_min(exchange, (published_at, doc_id)) AS first_exchange,
  arg_max(exchange, (published_at, doc_id)) AS last_exchange,
  count(DISTINCT doc_id) AS documents
FROM per_doc GROUP BY symbol HAVING count(DISTINCT (exchange, name)) > 1"""

CLEAN_KLINE_BATCHES_SQL = "WITH " + CLEANED_CTE + f"\nSELECT pull_id, {BAR_COLS} FROM cleaned"

DROP_ZERO_VOLUME_SQL = "SELECT * FROM kline_pulls WHERE volume IS DISTINCT FROM 0"

FEED_LOCAL_TIMES_SQL = """
SELECT pull_id, symbol, datetime, make_timestamp(datetime // 1000 + 28800000000) AS local_time,
       strftime(make_timestamp(datetime // 1000 + 28800000000), '%H:%M:%S') AS time_of_day,
       CAST(make_timestamp(datetime // 1000 + 28800000000) AS DATE) AS trade_date
FROM kline_pulls"""

LATEST_BAR_VERSIONS_SQL = f"""
SELECT symbol, datetime, pull_id, {_nan_cols(('open', 'high', 'low', 'close', 'volume', 'open_oi', 'close_oi'))}
FROM kline_pulls
QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY fetched_at DESC, pull_id DESC) = 1"""

PULL_REVISION_REPORT_SQL = f"""
WITH per_pull AS (
  SELECT DISTINCT symbol, datetime, pull_id, CAST(open AS VARCHAR) AS o, CAST(high AS VARCHAR) AS h,
         CAST(low AS VARCHAR) AS l, CAST(close AS VARCHAR) AS c, CAST(volume AS VARCHAR) AS v,
         {nan_as_null('volume')} AS volume
  FROM kline_pulls
),
spans AS (
  SELECT *, min(pull_id) OVER k AS first_pull_id, max(pull_id) OVER k AS last_pull_id
  FROM per_pull WINDOW k AS (PARTITION BY symbol, datetime)
)
SELECT symbol, datetime, count(DISTINCT pull_id) AS pulls, count(DISTINCT (o, h, l, c, v)) AS versions,
       any_value(first_pull_id) AS first_pull_id, any_value(last_pull_id) AS last_pull_id,
       max(volume) FILTER (WHERE pull_id = first_pull_id) AS first_volume,
       max(volume) FILTER (WHERE pull_id = last_pull_id) AS last_volume
FROM spans GROUP BY symbol, datetime HAVING count(DISTINCT (o, h, l, c, v)) >= 2"""

LIST_CONTRACTS_SQL = "WITH " + CATALOG_CTE + """,
offered AS (SELECT symbol, count(DISTINCT pull_id) AS pulls FROM kline_pulls GROUP BY symbol)
SELECT o.symbol, c.exchange, c.name, c.exchange IS NOT NULL AS in_catalog,
       row_number() OVER (ORDER BY o.symbol) AS ordinal, o.pulls
FROM offered o LEFT JOIN cat c USING (symbol)"""

SCAN_BARS_SQL = f"SELECT trade_date, exchange, name, symbol, {_nan_cols(PRICES)} FROM bar_store"

DEDUP_BAR_STORE_SQL = "WITH " + STORE_BARS_CTE + f"\nSELECT {BAR_COLS} FROM store_bars"

DROP_INCOMPLETE_BARS_SQL = f"""
WITH s AS (SELECT trade_date, exchange, name, symbol, {_nan_cols(PRICES)} FROM bar_store)
SELECT * FROM s WHERE {' AND '.join(f'{c} IS NOT NULL' for c in BAR_COLS.split(', '))}"""

NUMBER_BARS_SQL = "WITH " + STORE_BARS_CTE + """
SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS bar_index, close
FROM store_bars"""

LATEST_N_BARS_SQL = "WITH " + STORE_BARS_CTE + """
SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rank,
       open, high, low, close, volume
FROM store_bars QUALIFY rank <= 20"""

_MISSING = " OR ".join([f"{c} IS NULL" for c in ("trade_date", "exchange", "name", "symbol")]
                       + [f"{nan_as_null(c)} IS NULL" for c in PRICES])

STORE_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT trade_date, exchange, name, symbol, {', '.join(f'CAST({p} AS VARCHAR) AS {p}_text' for p in PRICES)},
         volume, {nan_as_null('volume')} AS volume_n, ({_MISSING}) AS incomplete
  FROM bar_store
),
distinct_rows AS (
  SELECT symbol, count(*) AS n FROM (SELECT DISTINCT trade_date, exchange, name, symbol,
         {', '.join(f'{p}_text' for p in PRICES)} FROM t) GROUP BY symbol
),
keys AS (
  SELECT symbol, count(*) FILTER (WHERE c > 1) AS repeated_keys
  FROM (SELECT symbol, trade_date, count(*) AS c FROM t WHERE trade_date IS NOT NULL GROUP BY ALL)
  GROUP BY symbol
)
SELECT t.symbol, count(*) AS rows, count(*) - any_value(d.n) AS repeated_rows,
       coalesce(any_value(k.repeated_keys), 0) AS repeated_keys,
       count(*) FILTER (WHERE trade_date IS NULL) AS null_dates,
       count(*) FILTER (WHERE volume_n = 0) AS zero_volume,
       count(*) FILTER (WHERE volume_n IS NULL) AS missing_volume,
       count(*) FILTER (WHERE incomplete) AS incomplete,
       min(trade_date) AS first_date, max(trade_date) AS last_date, count(DISTINCT name) AS names
FROM t JOIN distinct_rows d USING (symbol) LEFT JOIN keys k USING (symbol)
GROUP BY t.symbol"""

STALE_STORE_LABELS_SQL = "WITH " + CATALOG_CTE + """,
stored AS (SELECT symbol, exchange, name, count(*) AS rows FROM bar_store GROUP BY ALL)
SELECT s.symbol, s.exchange AS stored_exchange, s.name AS stored_name, c.exchange AS catalog_exchange,
       c.name AS catalog_name, s.rows
FROM stored s JOIN cat c USING (symbol)
WHERE s.exchange IS DISTINCT FROM c.exchange OR s.name IS DISTINCT FROM c.name"""

REFRESH_BAR_STORE_SQL = "WITH " + CLEANED_CTE + "," + HISTORY_CTE + merge_cte("batch") + \
    f"\nSELECT {BAR_COLS} FROM merged"

NEW_INSTRUMENTS_SQL = "WITH " + CLEANED_CTE + """
SELECT symbol, any_value(exchange) AS exchange, any_value(name) AS name, min(trade_date) AS first_trade_date,
       count(*) AS bars
FROM batch WHERE symbol NOT IN (SELECT DISTINCT symbol FROM bar_store) GROUP BY symbol"""

ABSENT_FROM_BATCH_SQL = "WITH " + CLEANED_CTE + """
SELECT b.symbol, max(b.trade_date) AS last_trade_date, b.symbol IN (SELECT symbol FROM cat) AS in_catalog
FROM bar_store b WHERE b.symbol NOT IN (SELECT symbol FROM batch) GROUP BY b.symbol"""

REFRESH_COUNTS_SQL = "WITH " + CLEANED_CTE + """,
staged AS (SELECT DISTINCT symbol FROM batch),
stored AS (SELECT DISTINCT symbol FROM bar_store)
SELECT (SELECT count(*) FROM staged) AS staged,
       (SELECT count(*) FROM (SELECT symbol FROM staged UNION SELECT symbol FROM stored)) AS updated,
       (SELECT count(*) FROM staged WHERE symbol NOT IN (SELECT symbol FROM stored)) AS new_instruments,
       (SELECT count(*) FROM stored WHERE symbol NOT IN (SELECT symbol FROM staged)) AS kept_only_history,
       (SELECT count(*) FROM batch) AS batch_rows"""

STORE_CHANGES_SQL = "WITH " + CLEANED_CTE + "," + HISTORY_CTE + """,
before AS (
  SELECT * FROM history WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY exchange NULLS FIRST, name NULLS FIRST,
          open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST) = 1
)
SELECT n.symbol, n.trade_date,
       CASE WHEN o.symbol IS NULL THEN 'added' ELSE 'revised' END AS change,
       o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM batch n LEFT JOIN before o ON n.symbol = o.symbol AND n.trade_date = o.trade_date
WHERE o.symbol IS NULL OR n.exchange IS DISTINCT FROM o.exchange OR n.name IS DISTINCT FROM o.name
   OR n.open IS DISTINCT FROM o.open OR n.high IS DISTINCT FROM o.high OR n.low IS DISTINCT FROM o.low
   OR n.close IS DISTINCT FROM o.close OR n.volume IS DISTINCT FROM o.volume"""

REPLAY_BAR_STORE_SQL = "WITH " + CLEANED_CTE + "," + HISTORY_CTE + f""",
all_rows AS (
  SELECT {BAR_COLS}, c.pull_id, o.fetched_at, 1 AS from_pull FROM cleaned c JOIN pull_order o USING (pull_id)
  UNION ALL
  SELECT {BAR_COLS}, NULL AS pull_id, NULL AS fetched_at, 0 AS from_pull FROM history
)
SELECT {BAR_COLS}, pull_id FROM all_rows
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                           ORDER BY from_pull DESC, fetched_at DESC, pull_id DESC, {_TIE}) = 1"""

# Ticks.
_PRICED_TICKS = "SELECT DISTINCT tick_id, symbol, datetime, last_price, qty FROM ticks WHERE last_price IS NOT NULL"


def _tick_bars(bucket: str, name: str) -> str:
    return f"""
WITH t AS ({_PRICED_TICKS})
SELECT symbol, {bucket} AS {name},
       first(last_price ORDER BY datetime, tick_id) AS open, max(last_price) AS high, min(last_price) AS low,
       first(last_price ORDER BY datetime DESC, tick_id DESC) AS close,
       CAST(sum(qty) AS DOUBLE) AS volume, count(*) AS ticks
FROM t GROUP BY ALL"""


DAILY_BARS_FROM_TICKS_SQL = _tick_bars(_local_date(), "trade_date")

MINUTE_BARS_FROM_TICKS_SQL = _tick_bars(
    "make_timestamp(((datetime + 28800000000000) // 60000000000) * 60000000)", "bar_start")

DEDUP_TICKS_SQL = "SELECT DISTINCT * FROM ticks WHERE last_price IS NOT NULL"

TICK_QUALITY_REPORT_SQL = f"""
SELECT symbol, {_local_date()} AS trade_date, count(*) AS rows, count(DISTINCT tick_id) AS ticks,
       count(*) - count(DISTINCT tick_id) AS repeated,
       count(DISTINCT tick_id) FILTER (WHERE last_price IS NULL) AS null_price,
       count(DISTINCT tick_id) FILTER (WHERE qty = 0) AS zero_qty,
       count(DISTINCT tick_id) FILTER (WHERE epoch_us(recv_time) * 1000 - datetime > 60000000000) AS late,
       max(epoch_us(recv_time) * 1000 - datetime) / 1e9 AS max_delay_seconds
FROM ticks GROUP BY ALL"""

REFRESH_FROM_TICKS_SQL = "WITH " + CATALOG_CTE + "," + HISTORY_CTE + f""",
tick_bars AS ({DAILY_BARS_FROM_TICKS_SQL}),
batch AS (
  SELECT b.trade_date, c.exchange, c.name, b.symbol, b.open, b.high, b.low, b.close, b.volume
  FROM tick_bars b JOIN cat c USING (symbol) WHERE b.volume IS DISTINCT FROM 0
)""" + merge_cte("batch") + f"\nSELECT {BAR_COLS} FROM merged"

# Backtest parameter sets.
_ISO = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def _parse(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_ISO}) THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


PARSED_RUNS_CTE = f"""
parsed_runs AS (
  SELECT *, {_parse('date_start')} AS start_d, {_parse('date_end')} AS end_d,
         (date_start IS NULL OR {_parse('date_start')} IS NOT NULL) AS start_valid,
         (date_end IS NULL OR {_parse('date_end')} IS NOT NULL) AS end_valid
  FROM backtest_runs
)"""

PARSE_RUN_DATES_SQL = "WITH " + PARSED_RUNS_CTE + """
SELECT run_id, start_d AS date_start, end_d AS date_end, start_valid, end_valid FROM parsed_runs"""

CHECKED_RUNS_CTE = STORE_BARS_CTE + "," + PARSED_RUNS_CTE + f""",
checked AS (
  SELECT *, CASE WHEN trade_mode IS DISTINCT FROM 'NEXT' THEN 'trade_mode'
                 WHEN ma_n IS NULL OR ma_n NOT IN ({', '.join(str(n) for n in MA_LENGTHS)}) THEN 'ma_n'
                 WHEN NOT start_valid THEN 'date_start'
                 WHEN NOT end_valid THEN 'date_end'
                 WHEN symbol NOT IN (SELECT symbol FROM store_bars) THEN 'symbol' END AS reason
  FROM parsed_runs
)"""

VALIDATE_BACKTEST_RUNS_SQL = "WITH " + CHECKED_RUNS_CTE + """
SELECT run_id, symbol, reason FROM checked WHERE reason IS NOT NULL"""

_CHOSEN_MA = "CASE " + " ".join(f"WHEN r.ma_n = {n} THEN i.ma{n}" for n in MA_LENGTHS) + " END"

RUN_LEDGER_CTE = INDICATORS_CTE + "," + PARSED_RUNS_CTE + f""",
checked AS (
  SELECT *, CASE WHEN trade_mode IS DISTINCT FROM 'NEXT' THEN 'trade_mode'
                 WHEN ma_n IS NULL OR ma_n NOT IN ({', '.join(str(n) for n in MA_LENGTHS)}) THEN 'ma_n'
                 WHEN NOT start_valid THEN 'date_start'
                 WHEN NOT end_valid THEN 'date_end'
                 WHEN symbol NOT IN (SELECT symbol FROM store_bars) THEN 'symbol' END AS reason
  FROM parsed_runs
),
run_bars AS (
  SELECT r.run_id, i.symbol, i.trade_date, i.open, i.high, i.low, i.close, {_CHOSEN_MA} AS ma,
         r.initial_cash, r.invest_ratio, r.slippage, r.c_rate, r.invest_margin_ratio, r.min_margin_ratio,
         r.volume_per_lot
  FROM checked r JOIN ind i ON i.symbol = r.symbol
  WHERE r.reason IS NULL AND (r.start_d IS NULL OR i.trade_date >= r.start_d)
    AND (r.end_d IS NULL OR i.trade_date <= r.end_d)
),
run_sig AS (
  SELECT *, CASE WHEN close >= ma AND lag(close) OVER w < lag(ma) OVER w THEN 1
                 WHEN close <= ma AND lag(close) OVER w > lag(ma) OVER w THEN -1 END AS t_signal
  FROM run_bars WINDOW w AS (PARTITION BY run_id ORDER BY trade_date)
),
run_held AS (
  SELECT *, coalesce(last_value(t_signal IGNORE NULLS) OVER (PARTITION BY run_id ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS held FROM run_sig
),
run_pos AS (
  SELECT *, CAST(coalesce(lag(held) OVER (PARTITION BY run_id ORDER BY trade_date), 0) AS INTEGER) AS side
  FROM run_held
)""" + ledger_cte(source="run_pos", keys="run_id, symbol", K="initial_cash", ratio="invest_ratio",
                  slip="slippage", c_rate="c_rate", imr="invest_margin_ratio", mmr="min_margin_ratio",
                  M="volume_per_lot") + drawdown_cte(keys="run_id, symbol") + report_cte(keys="run_id, symbol")

BACKTEST_RUNS_SWEEP_SQL = "WITH " + RUN_LEDGER_CTE + """
SELECT run_id, symbol, final_equity, annual_return, max_drawdown, drawdown_start, drawdown_end,
       annual_return / nullif(abs(max_drawdown), 0) AS return_drawdown_ratio
FROM report"""

RUN_EQUITY_CURVES_SQL = "WITH " + RUN_LEDGER_CTE + """
SELECT run_id, symbol, trade_date, side, net_value, is_liquidated, equity_curve, drawdown FROM dd"""

BEST_RUN_PER_SYMBOL_SQL = "WITH " + RUN_LEDGER_CTE + """,
rated AS (SELECT *, annual_return / nullif(abs(max_drawdown), 0) AS return_drawdown_ratio FROM report)
SELECT symbol, run_id, return_drawdown_ratio, final_equity, runs FROM (
  SELECT *, count(*) OVER (PARTITION BY symbol) AS runs FROM rated
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY return_drawdown_ratio DESC NULLS LAST, run_id) = 1
)"""

SNAPSHOT_BAR_STORE_SQL = "SELECT trade_date, exchange, name, symbol, open, high, low, close, volume FROM bar_store"

EXCHANGE_BACKTEST_SUMMARY_SQL = "WITH " + CATALOG_CTE + """,
report_rows AS (""" + BACKTEST_MA_CROSS_SQL + """)
SELECT c.exchange, count(*) AS symbols, avg(r.final_equity) AS mean_final_equity,
       min(r.final_equity) AS min_final_equity, max(r.final_equity) AS max_final_equity,
       first(r.symbol ORDER BY r.final_equity DESC, r.symbol) FILTER (WHERE r.final_equity IS NOT NULL)
         AS best_symbol
FROM report_rows r LEFT JOIN cat c USING (symbol) GROUP BY c.exchange"""

FEED_SQL = {
    "exchange_backtest_summary": EXCHANGE_BACKTEST_SUMMARY_SQL,
    "snapshot_bar_store": SNAPSHOT_BAR_STORE_SQL,
    "flatten_contract_catalog": FLATTEN_CONTRACT_CATALOG_SQL,
    "catalog_renames": CATALOG_RENAMES_SQL,
    "clean_kline_batches": CLEAN_KLINE_BATCHES_SQL,
    "drop_zero_volume": DROP_ZERO_VOLUME_SQL,
    "feed_local_times": FEED_LOCAL_TIMES_SQL,
    "latest_bar_versions": LATEST_BAR_VERSIONS_SQL,
    "pull_revision_report": PULL_REVISION_REPORT_SQL,
    "list_contracts": LIST_CONTRACTS_SQL,
    "scan_bars": SCAN_BARS_SQL,
    "dedup_bar_store": DEDUP_BAR_STORE_SQL,
    "drop_incomplete_bars": DROP_INCOMPLETE_BARS_SQL,
    "number_bars": NUMBER_BARS_SQL,
    "latest_n_bars": LATEST_N_BARS_SQL,
    "store_quality_report": STORE_QUALITY_REPORT_SQL,
    "stale_store_labels": STALE_STORE_LABELS_SQL,
    "refresh_bar_store": REFRESH_BAR_STORE_SQL,
    "new_instruments": NEW_INSTRUMENTS_SQL,
    "absent_from_batch": ABSENT_FROM_BATCH_SQL,
    "refresh_counts": REFRESH_COUNTS_SQL,
    "store_changes": STORE_CHANGES_SQL,
    "replay_bar_store": REPLAY_BAR_STORE_SQL,
    "daily_bars_from_ticks": DAILY_BARS_FROM_TICKS_SQL,
    "minute_bars_from_ticks": MINUTE_BARS_FROM_TICKS_SQL,
    "dedup_ticks": DEDUP_TICKS_SQL,
    "tick_quality_report": TICK_QUALITY_REPORT_SQL,
    "refresh_from_ticks": REFRESH_FROM_TICKS_SQL,
    "parse_run_dates": PARSE_RUN_DATES_SQL,
    "validate_backtest_runs": VALIDATE_BACKTEST_RUNS_SQL,
    "backtest_runs_sweep": BACKTEST_RUNS_SWEEP_SQL,
    "run_equity_curves": RUN_EQUITY_CURVES_SQL,
    "best_run_per_symbol": BEST_RUN_PER_SYMBOL_SQL,
    "stream_ticks_to_daily_bars": DAILY_BARS_FROM_TICKS_SQL,
    "stream_refresh_from_pulls": REPLAY_BAR_STORE_SQL,
}
