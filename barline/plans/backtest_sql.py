"""DuckDB SQL stating what the backtest jobs return, used to test them.

The SQL reads the tables as views named after them. It restates each rule
directly (window CTEs, correlated subqueries for the drawdown peak) rather
than mirroring the Spark plans, so agreement is a real check.
"""

from __future__ import annotations

MA_LENGTHS = (5, 10, 20, 30, 60, 120, 250)


def nan_as_null(c: str) -> str:
    """NaN to null. The test is on the text form: DuckDB may fold ``isnan`` to false
    from Parquet statistics, which never record NaN."""
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {c} END"


def _nan(c: str) -> str:
    return f"{nan_as_null(c)} AS {c}"


# Store bars: NaN as null, dateless rows dropped, one row per (symbol, trade_date).
STORE_BARS_CTE = f"""
raw_bars AS (
  SELECT trade_date, exchange, name, symbol, {_nan('open')}, {_nan('high')}, {_nan('low')},
         {_nan('close')}, {_nan('volume')}
  FROM bar_store
),
store_bars AS (
  SELECT * FROM raw_bars WHERE trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date
                             ORDER BY exchange NULLS FIRST, name NULLS FIRST, open NULLS FIRST,
                                      high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
                                      volume NULLS FIRST) = 1
)"""

# The mean of n closes: their exact (decimal) sum, divided once by n in double precision.
_MA_COLS = ",\n    ".join(
    f"CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING "
    f"AND CURRENT ROW) = {n} THEN CAST(sum(CAST(close AS DECIMAL(38,9))) OVER (PARTITION BY symbol ORDER BY "
    f"trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS DOUBLE) / {n}.0 END AS ma{n}"
    for n in MA_LENGTHS)
_BIAS_COLS = ",\n    ".join(f"(close - ma{n}) / nullif(ma{n}, 0) AS bias{n}" for n in MA_LENGTHS)

# Indicators over the full history of every store bar.
INDICATORS_CTE = STORE_BARS_CTE + f""",
ind_filled AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_filled,
    {_MA_COLS}
  FROM store_bars
),
ind AS (
  SELECT *,
    close_filled / nullif(lag(close_filled) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1 AS pct_change,
    {_BIAS_COLS}
  FROM ind_filled
)"""


def signals_cte(ma_col: str = "ma60", start: str = "2016-02-02", end: str = "2025-03-24") -> str:
    """In-range bars with the crossover signal on ``ma_col``."""
    return INDICATORS_CTE + f""",
in_range AS (
  SELECT * FROM ind WHERE trade_date BETWEEN DATE '{start}' AND DATE '{end}'
),
sig_prev AS (
  SELECT *, lag(close) OVER w AS prev_close, lag({ma_col}) OVER w AS prev_ma
  FROM in_range WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
sig AS (
  SELECT *, CAST(CASE WHEN close >= {ma_col} AND prev_close < prev_ma THEN 1
                      WHEN close <= {ma_col} AND prev_close > prev_ma THEN -1 END AS INTEGER) AS t_signal
  FROM sig_prev
),
pos_held AS (
  SELECT *, CAST(coalesce(last_value(t_signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS held
  FROM sig
),
pos AS (
  SELECT *, CAST(coalesce(lag(held) OVER (PARTITION BY symbol ORDER BY trade_date), 0) AS INTEGER) AS side
  FROM pos_held
)"""


def ledger_cte(source: str = "pos", keys: str = "symbol", K: str = "1000000.0", ratio: str = "0.1",
               slip: str = "1.0", c_rate: str = "0.0001027", imr: str = "0.15", mmr: str = "0.18",
               M: str = "10.0") -> str:
    """The margin ledger over ``source`` (which has ``side``), one series per ``keys``."""
    K, ratio, slip, c_rate, imr, mmr, M = (f"CAST({v} AS DOUBLE)" for v in (K, ratio, slip, c_rate, imr, mmr, M))
    w = f"PARTITION BY {keys} ORDER BY trade_date"
    cum = f"({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f""",
l1 AS (
  SELECT *, lag(side) OVER ({w}) AS ps, lead(side) OVER ({w}) AS ns, lead(open) OVER ({w}) AS next_open
  FROM {source}
),
l2 AS (
  SELECT *, (side <> 0 AND (ps IS NULL OR ps <> side)) AS is_entry,
            (side <> 0 AND (ns IS NULL OR ns <> side)) AS is_exit
  FROM l1
),
l3 AS (
  SELECT *,
    CASE WHEN is_entry THEN open + {slip} * side END AS e_price,
    CASE WHEN is_entry THEN floor(({K} * {ratio}) / nullif(({M} * (open + {slip} * side)) * {imr}, 0)) END AS e_lots,
    CASE WHEN is_exit THEN next_open - {slip} * side END AS exit_price
  FROM l2
),
l4 AS (
  SELECT *, CASE WHEN is_entry THEN {K} - ((e_price * {M}) * e_lots) * {c_rate} END AS e_cash FROM l3
),
l5 AS (
  SELECT *,
    CASE WHEN side <> 0 THEN max(CASE WHEN is_entry THEN trade_date END) OVER {cum} END AS trade_start,
    CASE WHEN side <> 0 THEN last_value(e_price IGNORE NULLS) OVER {cum} END AS entry_price,
    CASE WHEN side <> 0 THEN last_value(e_lots IGNORE NULLS) OVER {cum} END AS lots,
    CASE WHEN side <> 0 THEN last_value(e_cash IGNORE NULLS) OVER {cum} END AS cash
  FROM l4
),
l6 AS (
  SELECT *,
    CASE WHEN is_exit THEN cash + (({M} * lots) * (exit_price - entry_price)) * side
                           - ((exit_price * {M}) * lots) * {c_rate}
         ELSE cash + (({M} * lots) * (close - entry_price)) * side END AS net_before,
    (cash + (({M} * lots) * ((CASE WHEN side = 1 THEN low WHEN side = -1 THEN high END) - entry_price)) * side)
      / nullif(({M} * lots) * (CASE WHEN side = 1 THEN low WHEN side = -1 THEN high END), 0) AS margin_ratio
  FROM l5
),
l7 AS (
  SELECT *, coalesce(margin_ratio <= {mmr} + {c_rate}, false) OR coalesce(is_exit AND net_before < 0, false) AS breach
  FROM l6
),
l8 AS (
  SELECT *, coalesce(side <> 0 AND max(CASE WHEN breach THEN trade_date END) OVER {cum} >= trade_start, false)
              AS is_liquidated
  FROM l7
),
l9 AS (
  SELECT *, CASE WHEN is_liquidated THEN 0.0 ELSE net_before END AS net_value FROM l8
),
l10 AS (
  SELECT *, lag(net_value) OVER ({w}) AS prev_nv FROM l9
),
ledger AS (
  SELECT *,
    product(coalesce(net_value / nullif(prev_nv, 0), 1.0)) OVER {cum} AS equity_curve,
    product(coalesce(net_value / nullif(CASE WHEN is_entry THEN {K} ELSE prev_nv END, 0), 1.0)) OVER {cum}
      AS equity_initial
  FROM l10
)"""


def drawdown_cte(keys: str = "symbol", eq: str = "equity_curve", name: str = "dd") -> str:
    return f""",
{name} AS (
  SELECT *, max({eq}) OVER (PARTITION BY {keys} ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
         {eq} / nullif(max({eq}) OVER (PARTITION BY {keys} ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) - 1 AS drawdown
  FROM ledger
)"""


def report_cte(keys: str = "symbol", eq: str = "equity_curve", dd: str = "dd", name: str = "report") -> str:
    """Six metrics per series; the drawdown peak is found by correlated subqueries."""
    key_list = [k.strip() for k in keys.split(",")]

    def match(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{k} = {b}.{k}" for k in key_list)

    sel = ", ".join(f"t.{k}" for k in key_list)
    return f""",
{name}_trough AS (
  SELECT {keys}, trade_date AS drawdown_end, drawdown AS max_drawdown FROM {dd}
  WHERE drawdown IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY round(drawdown, 10), trade_date) = 1
),
{name}_span AS (
  SELECT {keys}, arg_max({eq}, trade_date) AS final_equity,
         CAST(date_diff('day', min(trade_date), max(trade_date)) AS BIGINT) AS days
  FROM {dd} GROUP BY {keys}
),
{name} AS (
  SELECT {sel}, s.final_equity, s.days,
    CASE WHEN s.days > 0 THEN pow(s.final_equity, 365.0 / s.days) - 1 END AS annual_return,
    t.max_drawdown,
    (SELECT min(d.trade_date) FROM {dd} d WHERE {match('d', 't')} AND d.trade_date <= t.drawdown_end
       AND round(d.{eq}, 10) = (SELECT max(round(e.{eq}, 10)) FROM {dd} e
                                WHERE {match('e', 't')} AND e.trade_date <= t.drawdown_end)) AS drawdown_start,
    t.drawdown_end
  FROM {name}_trough t JOIN {name}_span s ON {match('s', 't')}
)"""


_CHAIN = signals_cte() + ledger_cte() + drawdown_cte() + report_cte()

INDICATOR_TABLE_SQL = "WITH " + INDICATORS_CTE + f"""
SELECT symbol, trade_date, close, pct_change, {', '.join(f'ma{n}' for n in MA_LENGTHS)},
       {', '.join(f'bias{n}' for n in MA_LENGTHS)}
FROM ind"""

INDICATORS_IN_RANGE_SQL = "WITH " + INDICATORS_CTE + """
SELECT symbol, trade_date, close, pct_change, ma60, bias60 FROM ind
WHERE trade_date BETWEEN DATE '2016-02-02' AND DATE '2025-03-24'"""

MA_CROSS_SIGNALS_SQL = "WITH " + signals_cte() + """
SELECT symbol, trade_date, open, high, low, close, ma60, t_signal FROM sig"""

MA_CROSS_DATES_SQL = "WITH " + INDICATORS_CTE + """,
prev AS (
  SELECT *, lag(close) OVER w AS pc, lag(ma60) OVER w AS pm FROM ind
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date,
  CAST(CASE WHEN close >= ma60 AND pc < pm THEN 1 WHEN close <= ma60 AND pc > pm THEN -1 END AS INTEGER) AS direction,
  close, ma60
FROM prev
WHERE (close >= ma60 AND pc < pm) OR (close <= ma60 AND pc > pm)"""

POSITIONS_NEXT_SQL = "WITH " + signals_cte() + """
SELECT symbol, trade_date, t_signal, held, side FROM pos"""

POSITIONS_INSTANT_SQL = "WITH " + signals_cte() + """
SELECT symbol, trade_date, t_signal, held AS side FROM pos"""

EQUITY_LEDGER_SQL = "WITH " + signals_cte() + ledger_cte() + """
SELECT symbol, trade_date, side, entry_price, lots, exit_price, net_value, is_liquidated, equity_curve
FROM ledger"""

DRAWDOWN_SERIES_SQL = "WITH " + signals_cte() + ledger_cte() + drawdown_cte() + """
SELECT symbol, trade_date, equity_curve, peak, drawdown FROM dd"""

BACKTEST_MA_CROSS_SQL = "WITH " + _CHAIN + """
SELECT symbol, final_equity, annual_return, max_drawdown, drawdown_start, drawdown_end,
       annual_return / nullif(abs(max_drawdown), 0) AS return_drawdown_ratio
FROM report"""

MAX_DRAWDOWN_SQL = "WITH " + _CHAIN + """
SELECT symbol, max_drawdown, drawdown_start, drawdown_end FROM report"""

RETURN_SUMMARY_SQL = "WITH " + _CHAIN + """
SELECT symbol, final_equity, days, annual_return,
       annual_return / nullif(abs(max_drawdown), 0) AS return_drawdown_ratio
FROM report"""

DRAWDOWN_STATS_SQL = "WITH " + signals_cte() + ledger_cte() + drawdown_cte() + """
SELECT symbol, count(drawdown) AS count, avg(drawdown) AS mean, stddev_samp(drawdown) AS std,
       min(drawdown) AS min, quantile_cont(drawdown, 0.25) AS p25, quantile_cont(drawdown, 0.5) AS p50,
       quantile_cont(drawdown, 0.75) AS p75, max(drawdown) AS max
FROM dd WHERE drawdown IS NOT NULL GROUP BY symbol"""

TRADE_LIST_SQL = "WITH " + signals_cte() + ledger_cte() + """,
last_bar AS (SELECT symbol, max(trade_date) AS last_date FROM ledger GROUP BY symbol)
SELECT l.symbol, trade_start, max(trade_date) AS trade_end, CAST(any_value(side) AS INTEGER) AS side,
       count(*) AS bars, max(trade_date) = any_value(b.last_date) AS open_at_end
FROM ledger l JOIN last_bar b USING (symbol)
WHERE trade_start IS NOT NULL GROUP BY l.symbol, trade_start"""

TRADE_RESULTS_SQL = "WITH " + signals_cte() + ledger_cte() + """
SELECT symbol, trade_start, CAST(any_value(side) AS INTEGER) AS side,
       max(CASE WHEN is_entry THEN entry_price END) AS entry_price,
       max(CASE WHEN is_entry THEN lots END) AS lots,
       max(CASE WHEN is_exit THEN exit_price END) AS exit_price,
       max(CASE WHEN is_exit THEN net_value END) AS exit_net_value,
       bool_or(is_liquidated) AS liquidated
FROM ledger WHERE trade_start IS NOT NULL GROUP BY symbol, trade_start"""

LIQUIDATION_EVENTS_SQL = "WITH " + signals_cte() + ledger_cte() + """
SELECT symbol, trade_start, CAST(any_value(side) AS INTEGER) AS side,
       min(CASE WHEN is_liquidated THEN trade_date END) AS liquidation_date,
       count(*) FILTER (WHERE is_liquidated) AS bars_zeroed
FROM ledger WHERE trade_start IS NOT NULL GROUP BY symbol, trade_start
HAVING bool_or(is_liquidated)"""

MARKET_BREADTH_SQL = "WITH " + signals_cte() + """
SELECT trade_date, count(*) FILTER (WHERE side = 1) AS long, count(*) FILTER (WHERE side = -1) AS short,
       count(*) FILTER (WHERE side = 0) AS flat, count(*) AS symbols
FROM pos GROUP BY trade_date"""

ENTRY_BASE_COMPARISON_SQL = "WITH " + _CHAIN + drawdown_cte(eq="equity_initial", name="dd_init") + \
    report_cte(eq="equity_initial", dd="dd_init", name="report_init") + """
SELECT p.symbol, p.final_equity AS final_previous, i.final_equity AS final_initial,
       p.max_drawdown AS max_drawdown_previous, i.max_drawdown AS max_drawdown_initial
FROM report p JOIN report_init i USING (symbol)"""

MA_LENGTH_SWEEP_SQL = "WITH " + INDICATORS_CTE + """,
per_n AS (
  SELECT symbol, trade_date, open, high, low, close, u.ma_n, u.ma
  FROM ind, LATERAL (VALUES (5, ma5), (10, ma10), (20, ma20), (30, ma30), (60, ma60), (120, ma120), (250, ma250))
       AS u(ma_n, ma)
  WHERE trade_date BETWEEN DATE '2016-02-02' AND DATE '2025-03-24'
),
sig AS (
  SELECT *, CASE WHEN close >= ma AND lag(close) OVER w < lag(ma) OVER w THEN 1
                 WHEN close <= ma AND lag(close) OVER w > lag(ma) OVER w THEN -1 END AS t_signal
  FROM per_n WINDOW w AS (PARTITION BY symbol, ma_n ORDER BY trade_date)
),
held AS (
  SELECT *, coalesce(last_value(t_signal IGNORE NULLS) OVER (PARTITION BY symbol, ma_n ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS held FROM sig
),
pos AS (
  SELECT *, coalesce(lag(held) OVER (PARTITION BY symbol, ma_n ORDER BY trade_date), 0) AS side FROM held
)""" + ledger_cte(keys="symbol, ma_n") + drawdown_cte(keys="symbol, ma_n") + report_cte(keys="symbol, ma_n") + """,
trades AS (SELECT symbol, ma_n, count(*) FILTER (WHERE is_entry) AS trades FROM ledger GROUP BY symbol, ma_n)
SELECT r.symbol, CAST(r.ma_n AS INTEGER) AS ma_n, r.final_equity, r.annual_return, r.max_drawdown,
       r.annual_return / nullif(abs(r.max_drawdown), 0) AS return_drawdown_ratio, t.trades
FROM report r JOIN trades t USING (symbol, ma_n)"""

LIQUIDATION_BY_INVEST_RATIO_SQL = "WITH " + signals_cte() + """,
pos_r AS (
  SELECT pos.*, r.invest_ratio FROM pos, (VALUES (0.1::DOUBLE), (0.3::DOUBLE), (0.5::DOUBLE), (0.82::DOUBLE))
       AS r(invest_ratio)
)""" + ledger_cte(source="pos_r", keys="symbol, invest_ratio", ratio="invest_ratio") + """,
per_trade AS (
  SELECT symbol, invest_ratio, trade_start, bool_or(is_liquidated) AS liq FROM ledger
  WHERE trade_start IS NOT NULL GROUP BY ALL
),
finals AS (SELECT symbol, invest_ratio, arg_max(equity_curve, trade_date) AS final_equity FROM ledger GROUP BY ALL)
SELECT p.symbol, p.invest_ratio, count(*) AS trades, count(*) FILTER (WHERE liq) AS liquidated_trades,
       any_value(f.final_equity) AS final_equity
FROM per_trade p JOIN finals f USING (symbol, invest_ratio) GROUP BY p.symbol, p.invest_ratio"""

MONTHLY_RETURNS_SQL = "WITH " + signals_cte() + ledger_cte() + """,
months AS (
  SELECT symbol, date_trunc('month', trade_date)::DATE AS month, count(*) AS bars,
         arg_max(equity_curve, trade_date) AS month_end_equity
  FROM ledger GROUP BY ALL
)
SELECT symbol, month, bars, month_end_equity,
       month_end_equity / nullif(coalesce(lag(month_end_equity) OVER (PARTITION BY symbol ORDER BY month), 1.0), 0)
         - 1 AS month_return
FROM months"""

TRADE_WIN_RATE_SQL = "WITH " + signals_cte() + ledger_cte() + """,
trades AS (
  SELECT symbol, trade_start, max(CASE WHEN is_exit THEN net_value END) AS exit_net_value,
         bool_or(is_liquidated) AS liquidated
  FROM ledger WHERE trade_start IS NOT NULL GROUP BY symbol, trade_start
)
SELECT symbol, count(*) AS trades, count(exit_net_value) AS closed_trades,
       count(*) FILTER (WHERE exit_net_value > 1000000.0) AS winners,
       count(*) FILTER (WHERE exit_net_value > 1000000.0) / nullif(count(exit_net_value), 0) AS win_rate,
       avg(exit_net_value / 1000000.0 - 1) AS mean_trade_return,
       count(*) FILTER (WHERE liquidated) AS liquidated_trades
FROM trades GROUP BY symbol"""

_REPORT = BACKTEST_MA_CROSS_SQL


def _text(value: str, scale: int) -> str:
    return f"CAST(CAST(round({value}, {scale}) AS DECIMAL(38,{scale})) AS VARCHAR)"


METRICS_LONG_SQL = "WITH report_rows AS (" + _REPORT + """)
SELECT symbol, metric, value FROM report_rows,
  LATERAL (VALUES ('final_equity', """ + _text("final_equity", 6) + """),
                  ('annual_return', """ + _text("annual_return", 6) + """),
                  ('max_drawdown', """ + _text("max_drawdown", 6) + """),
                  ('drawdown_start', strftime(drawdown_start, '%Y-%m-%d')),
                  ('drawdown_end', strftime(drawdown_end, '%Y-%m-%d')),
                  ('return_drawdown_ratio', """ + _text("return_drawdown_ratio", 6) + """)) AS m(metric, value)"""

STRATEGY_REPORT_TEXT_SQL = "WITH report_rows AS (" + _REPORT + """)
SELECT symbol, round(final_equity, 2) AS final_equity,
       regexp_replace(""" + _text("annual_return * 100", 2) + """, '0$', '') || '%' AS annual_return,
       """ + _text("max_drawdown * 100", 2) + """ || '%' AS max_drawdown,
       strftime(drawdown_start, '%Y-%m-%d') || ' 00:00:00' AS drawdown_start,
       strftime(drawdown_end, '%Y-%m-%d') || ' 00:00:00' AS drawdown_end,
       round(return_drawdown_ratio, 2) AS return_drawdown_ratio
FROM report_rows"""

HOLDING_PERIOD_STATS_SQL = "WITH " + signals_cte() + ledger_cte() + """,
trades AS (
  SELECT symbol, trade_start, max(trade_date) AS trade_end, count(*) AS bars FROM ledger
  WHERE trade_start IS NOT NULL GROUP BY symbol, trade_start
)
SELECT symbol, count(*) AS trades, avg(bars) AS mean_bars, quantile_cont(bars, 0.5) AS median_bars,
       max(bars) AS max_bars, avg(date_diff('day', trade_start, trade_end)) AS mean_days,
       CAST(max(date_diff('day', trade_start, trade_end)) AS BIGINT) AS max_days
FROM trades GROUP BY symbol"""

BACKTEST_SQL = {
    "holding_period_stats": HOLDING_PERIOD_STATS_SQL,
    "metrics_long": METRICS_LONG_SQL,
    "strategy_report_text": STRATEGY_REPORT_TEXT_SQL,
    "monthly_returns": MONTHLY_RETURNS_SQL,
    "trade_win_rate": TRADE_WIN_RATE_SQL,
    "indicator_table": INDICATOR_TABLE_SQL,
    "indicators_in_range": INDICATORS_IN_RANGE_SQL,
    "ma_cross_signals": MA_CROSS_SIGNALS_SQL,
    "ma_cross_dates": MA_CROSS_DATES_SQL,
    "positions_next": POSITIONS_NEXT_SQL,
    "positions_instant": POSITIONS_INSTANT_SQL,
    "equity_ledger": EQUITY_LEDGER_SQL,
    "drawdown_series": DRAWDOWN_SERIES_SQL,
    "backtest_ma_cross": BACKTEST_MA_CROSS_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "return_summary": RETURN_SUMMARY_SQL,
    "drawdown_stats": DRAWDOWN_STATS_SQL,
    "trade_list": TRADE_LIST_SQL,
    "trade_results": TRADE_RESULTS_SQL,
    "liquidation_events": LIQUIDATION_EVENTS_SQL,
    "market_breadth": MARKET_BREADTH_SQL,
    "entry_base_comparison": ENTRY_BASE_COMPARISON_SQL,
    "ma_length_sweep": MA_LENGTH_SWEEP_SQL,
    "liquidation_by_invest_ratio": LIQUIDATION_BY_INVEST_RATIO_SQL,
}
