"""DuckDB SQL stating what the candle, indicator and label jobs return.

Each constant is a standalone query over the dataset's tables registered as
views under their own names (``klines`` ...). Tests run them and compare with
the Spark jobs, doubles within a tolerance.

EMAs are evaluated by a recursive CTE that walks every series one row at a
time, which states the recurrences literally.
"""

from __future__ import annotations

_DEC = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _num(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, {_DEC}) AND isfinite(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


# One typed row per candle from the landed klines, the latest fetch winning.
MERGED_CANDLES_CTE = f"""
landed AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rk
  FROM klines
),
merged AS (
  SELECT symbol, "interval",
         make_timestamp(open_time * 1000) AS open_time,
         {_num('"open"')} AS "open", {_num('high')} AS high, {_num('low')} AS low,
         {_num('"close"')} AS "close", {_num('volume')} AS volume,
         make_timestamp(close_time * 1000) AS close_time,
         {_num('quote_asset_volume')} AS quote_asset_volume,
         CAST(number_of_trades AS BIGINT) AS number_of_trades,
         {_num('taker_buy_base_asset_volume')} AS taker_buy_base_asset_volume,
         {_num('taker_buy_quote_asset_volume')} AS taker_buy_quote_asset_volume,
         CASE WHEN regexp_matches("ignore", '^[+-]?[0-9]+$') THEN TRY_CAST("ignore" AS BIGINT) END AS "ignore",
         fetch_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at
  FROM landed WHERE rk = 1
),
candles AS (
  SELECT * EXCLUDE (fetch_id, fetched_at) FROM merged
)"""

CANDLE_COLS = (
    'symbol, "interval", open_time, "open", high, low, "close", volume, close_time, quote_asset_volume, '
    'number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, "ignore"'
)


def _alpha(span: int) -> tuple[float, float]:
    a = 2.0 / (span + 1.0)
    return a, 1.0 - a


def _ema_state_cte() -> str:
    """Recursive walk carrying both EMA forms for spans 14, 50, 12, 26 and the 9-span signals."""
    spans = (14, 50, 12, 26)
    init, step = [], []
    for s in spans:
        a, r = _alpha(s)
        init.append(f'CAST("close" AS DOUBLE) AS er{s}')
        step.append(
            f"""CASE WHEN n."close" IS NULL THEN p.er{s}
                     WHEN p.er{s} IS NULL THEN n."close"
                     ELSE (power({r!r}, p.m + 1) * p.er{s} + {a!r} * n."close") / (power({r!r}, p.m + 1) + {a!r}) END AS er{s}"""
        )
        init.append(f'coalesce("close", 0.0::DOUBLE) AS num{s}')
        init.append(f'CASE WHEN "close" IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END AS den{s}')
        step.append(
            f"""CASE WHEN n."close" IS NULL THEN p.num{s}
                     ELSE power({r!r}, p.m + 1) * p.num{s} + n."close" END AS num{s}"""
        )
        step.append(
            f"""CASE WHEN n."close" IS NULL THEN p.den{s}
                     ELSE power({r!r}, p.m + 1) * p.den{s} + 1.0 END AS den{s}"""
        )
    a9, r9 = _alpha(9)
    # Signal lines: recursive form over the recursive MACD, adjusted form over the adjusted MACD.
    new_er = {s: step[3 * i].rsplit(" AS ", 1)[0] for i, s in enumerate(spans)}
    new_num = {s: step[3 * i + 1].rsplit(" AS ", 1)[0] for i, s in enumerate(spans)}
    new_den = {s: step[3 * i + 2].rsplit(" AS ", 1)[0] for i, s in enumerate(spans)}
    macd_r = f"(({new_er[12]}) - ({new_er[26]}))"
    macd_a = f"(({new_num[12]}) / nullif({new_den[12]}, 0) - ({new_num[26]}) / nullif({new_den[26]}, 0))"
    init += [
        'CASE WHEN "close" IS NOT NULL THEN 0.0::DOUBLE END AS sigr',
        '0.0::DOUBLE AS signum',
        'CASE WHEN "close" IS NOT NULL THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS sigden',
    ]
    step += [
        f"""CASE WHEN {macd_r} IS NULL THEN NULL
                 WHEN p.sigr IS NULL THEN {macd_r}
                 ELSE {r9!r} * p.sigr + {a9!r} * {macd_r} END AS sigr""",
        f"""CASE WHEN {macd_a} IS NULL THEN p.signum ELSE {r9!r} * p.signum + {macd_a} END AS signum""",
        f"""CASE WHEN {macd_a} IS NULL THEN p.sigden ELSE {r9!r} * p.sigden + 1.0 END AS sigden""",
    ]
    return f"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS i FROM candles
),
ema_walk AS (
  SELECT symbol, "interval", i, 0 AS m, {', '.join(init)}
  FROM numbered WHERE i = 1
  UNION ALL
  SELECT p.symbol, p."interval", n.i,
         CASE WHEN n."close" IS NULL THEN p.m + 1 ELSE 0 END AS m,
         {', '.join(step)}
  FROM ema_walk p JOIN numbered n ON n.symbol = p.symbol AND n."interval" = p."interval" AND n.i = p.i + 1
),
emas AS (
  SELECT symbol, "interval", i,
         er14 AS ema_14_r, er50 AS ema_50_r, er12 - er26 AS macd_r, sigr AS macd_signal_r,
         num14 / nullif(den14, 0) AS ema_14_a, num50 / nullif(den50, 0) AS ema_50_a,
         num12 / nullif(den12, 0) - num26 / nullif(den26, 0) AS macd_a,
         signum / nullif(sigden, 0) AS macd_signal_a
  FROM ema_walk
)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(c.strip() for c in ctes)


_W = 'PARTITION BY symbol, "interval" ORDER BY open_time'


def _rows(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _roll(agg: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER {_rows(n)} = {n} THEN {agg}({x}) OVER {_rows(n)} END"


BATCH_INDICATORS_CTE = f"""
base AS (
  SELECT c.*, e.i, e.ema_14_r, e.ema_50_r, e.macd_r, e.macd_signal_r,
         e.ema_14_a, e.ema_50_a, e.macd_a, e.macd_signal_a,
         last_value("close" IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ffill,
         lag("close") OVER ({_W}) AS prev_close
  FROM numbered c JOIN emas e USING (symbol, "interval", i)
),
step1 AS (
  SELECT *,
         ffill / nullif(lag(ffill) OVER ({_W}), 0) - 1 AS "return",
         CASE WHEN "close" / nullif(prev_close, 0) > 0 THEN ln("close" / nullif(prev_close, 0)) END AS log_return,
         coalesce("close" - prev_close, 0.0) AS d_batch,
         "close" - prev_close AS d_strict,
         lead("close", 6) OVER ({_W}) AS target_close_shift_6
  FROM base
),
ind AS (
  SELECT *,
         {_roll('stddev_samp', 'log_return', 14)} AS volatility,
         {_roll('stddev_samp', '"return"', 14)} AS volatility_simple,
         {_roll('avg', '"close"', 14)} AS sma_14,
         {_roll('avg', '"close"', 50)} AS sma_50,
         CASE WHEN count(*) OVER {_rows(14)} = 14 THEN
           100 - 100 / (1 + avg(greatest(d_batch, 0)) OVER {_rows(14)}
                          / (avg(greatest(-d_batch, 0)) OVER {_rows(14)} + 1e-9)) END AS rsi,
         CASE WHEN count(d_strict) OVER {_rows(14)} = 14 THEN
           100 - 100 / (1 + avg(greatest(d_strict, 0)) OVER {_rows(14)}
                          / (avg(greatest(-d_strict, 0)) OVER {_rows(14)} + 1e-9)) END AS rsi_strict,
         {_roll('avg', '"close"', 20)} AS bb_mean,
         {_roll('stddev_samp', '"close"', 20)} AS bb_dev,
         (target_close_shift_6 - "close") / nullif("close", 0) AS future_return_6
  FROM step1
),
batch AS (
  SELECT {CANDLE_COLS}, "return", log_return, volatility, sma_14, sma_50,
         ema_14_r AS ema_14, ema_50_r AS ema_50, rsi,
         macd_r AS macd, macd_signal_r AS macd_signal, macd_r - macd_signal_r AS macd_hist,
         bb_mean + 2 * bb_dev AS bb_upper, bb_mean - 2 * bb_dev AS bb_lower,
         ((bb_mean + 2 * bb_dev) - (bb_mean - 2 * bb_dev)) / nullif(bb_mean, 0) AS bb_width,
         target_close_shift_6, future_return_6,
         volatility_simple, rsi_strict, ema_14_a, ema_50_a, macd_a, macd_signal_a,
         macd_a - macd_signal_a AS macd_hist_a,
         (bb_mean + 2 * bb_dev) - (bb_mean - 2 * bb_dev) AS bb_width_abs
  FROM ind
),
features AS (
  SELECT {CANDLE_COLS}, "return", log_return, volatility, sma_14, sma_50, ema_14, ema_50, rsi,
         macd, macd_signal, macd_hist, bb_upper, bb_lower, bb_width, target_close_shift_6, future_return_6
  FROM batch
  WHERE COLUMNS(*) IS NOT NULL
),
labeled AS (
  SELECT *,
         CAST(CASE WHEN future_return_6 < -0.03 THEN 2 WHEN future_return_6 > 0.03 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(CASE WHEN future_return_6 < -0.03 THEN -1 WHEN future_return_6 > 0.03 THEN 1 ELSE 0 END AS INTEGER) AS label_binary
  FROM features
)"""

LABELED_CTES = _with(MERGED_CANDLES_CTE, _ema_state_cte(), BATCH_INDICATORS_CTE)

_COMPUTED = (
    '"return"', "log_return", "volatility", "sma_14", "sma_50", "ema_14", "ema_50", "rsi", "macd",
    "macd_signal", "macd_hist", "bb_upper", "bb_lower", "bb_width", "target_close_shift_6", "future_return_6",
)
_FEATURE_SELECT = CANDLE_COLS + ", " + ", ".join(
    f"{c} AS {c}" for c in _COMPUTED
)

FEATURE_TABLE_SQL = f"{LABELED_CTES}\nSELECT {_FEATURE_SELECT} FROM features"
LABELED_TABLE_SQL = f"{LABELED_CTES}\nSELECT {_FEATURE_SELECT}, label, label_binary FROM labeled"


def _series_cols(cols: dict[str, str]) -> str:
    body = ", ".join(
        f"{expr} AS {name}"
        for name, expr in cols.items()
    )
    return f'{LABELED_CTES}\nSELECT symbol, "interval", open_time, {body} FROM batch'


FORWARD_TARGET_SQL = _series_cols({"target_close_shift_6": "target_close_shift_6", "future_return_6": "future_return_6"})
SIMPLE_RETURN_SQL = _series_cols({'"return"': '"return"'})
LOG_RETURN_SQL = _series_cols({"log_return": "log_return"})
VOLATILITY_LOG_SQL = _series_cols({"volatility": "volatility"})
VOLATILITY_SIMPLE_SQL = _series_cols({"volatility": "volatility_simple"})
SMA_SQL = _series_cols({"sma_14": "sma_14", "sma_50": "sma_50"})
EMA_RECURSIVE_SQL = _series_cols({"ema_14": "ema_14", "ema_50": "ema_50"})
EMA_ADJUSTED_SQL = _series_cols({"ema_14": "ema_14_a", "ema_50": "ema_50_a"})
RSI_SQL = _series_cols({"rsi": "rsi"})
RSI_STRICT_SQL = _series_cols({"rsi": "rsi_strict"})
MACD_RECURSIVE_SQL = _series_cols({"macd": "macd", "macd_signal": "macd_signal", "macd_hist": "macd_hist"})
MACD_ADJUSTED_SQL = _series_cols({"macd": "macd_a", "macd_signal": "macd_signal_a", "macd_hist": "macd_hist_a"})
BOLLINGER_RELATIVE_SQL = _series_cols({"bb_upper": "bb_upper", "bb_lower": "bb_lower", "bb_width": "bb_width"})
BOLLINGER_ABSOLUTE_SQL = _series_cols({"bb_upper": "bb_upper", "bb_lower": "bb_lower", "bb_width": "bb_width_abs"})

LATEST_FEATURES_SQL = f"""{LABELED_CTES}
SELECT symbol, "interval", open_time, "close",
       {", ".join(_COMPUTED[:14])}
FROM batch
QUALIFY row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) = 1"""

MERGED_CANDLES_SQL = f"""WITH {MERGED_CANDLES_CTE.strip()}
SELECT * FROM merged"""

LAST_CANDLE_SQL = f"""WITH {MERGED_CANDLES_CTE.strip()}
SELECT symbol, "interval", open_time, "close", fetched_at FROM merged
QUALIFY row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time DESC) = 1"""

PUMP_CRASH_FREQUENCY_SQL = f"""{LABELED_CTES}
SELECT symbol, "interval", count(*) AS "rows",
       count(*) FILTER (WHERE label = 1) AS pumps, count(*) FILTER (WHERE label = 2) AS crashes,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS pump_rate,
       (count(*) FILTER (WHERE label = 2)) / count(*) AS crash_rate
FROM labeled GROUP BY symbol, "interval\""""

LABEL_NAMES_SQL = f"""{LABELED_CTES}
SELECT symbol, "interval", open_time, label,
       CASE label WHEN 0 THEN 'neutral' WHEN 1 THEN 'pump' WHEN 2 THEN 'crash' END AS signal
FROM labeled"""

LABEL_THRESHOLD_SWEEP_SQL = f"""{LABELED_CTES}
SELECT symbol, "interval", h AS threshold,
       count(*) FILTER (WHERE NOT (future_return_6 < -h) AND NOT (future_return_6 > h)) AS neutral,
       count(*) FILTER (WHERE NOT (future_return_6 < -h) AND future_return_6 > h) AS pump,
       count(*) FILTER (WHERE future_return_6 < -h) AS crash
FROM features CROSS JOIN (VALUES (0.01::DOUBLE), (0.02::DOUBLE), (0.03::DOUBLE), (0.05::DOUBLE)) t(h)
GROUP BY symbol, "interval", h"""

PREVIEW_SQL = f"""{LABELED_CTES}
SELECT symbol, "interval", CAST(rn AS INTEGER) AS row_number, open_time, "close", label FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS rn FROM labeled
) WHERE rn <= 5"""

# Serving-dialect counterparts of the batch columns compared by the drift job.
_DRIFT_PAIRS = {
    "volatility": ("volatility", "volatility_simple"),
    "ema_14": ("ema_14", "ema_14_a"),
    "ema_50": ("ema_50", "ema_50_a"),
    "rsi": ("rsi", "rsi_strict"),
    "macd": ("macd", "macd_a"),
    "macd_signal": ("macd_signal", "macd_signal_a"),
    "macd_hist": ("macd_hist", "macd_hist_a"),
    "bb_width": ("bb_width", "bb_width_abs"),
}

DIALECT_DRIFT_SQL = f"""{LABELED_CTES},
diffs AS (
  {" UNION ALL ".join(f"SELECT symbol, \"interval\", '{name}' AS indicator, abs({b} - {s}) AS diff FROM batch" for name, (b, s) in _DRIFT_PAIRS.items())}
)
SELECT symbol, "interval", indicator, count(diff) AS "rows",
       avg(diff) AS mean_abs_diff, max(diff) AS max_abs_diff
FROM diffs GROUP BY ALL"""

STAGE_SINK_SQL = f"""WITH {MERGED_CANDLES_CTE.strip()}
SELECT {CANDLE_COLS} FROM candles"""

MOVE_EPISODES_SQL = f"""{LABELED_CTES}
SELECT symbol, "interval", min(open_time) AS start_time, max(open_time) AS end_time,
       CASE label WHEN 1 THEN 'pump' ELSE 'crash' END AS signal, count(*) AS candles,
       arg_max(future_return_6, abs(future_return_6)) AS strongest_return
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval" ORDER BY open_time)
          - row_number() OVER (PARTITION BY symbol, "interval", label ORDER BY open_time) AS run
  FROM labeled
) WHERE label <> 0 GROUP BY symbol, "interval", label, run"""

CANDLES_TO_4H_SQL = f"""WITH {MERGED_CANDLES_CTE.strip()},
placed AS (
  SELECT *, time_bucket(INTERVAL 4 HOUR, open_time, TIMESTAMP '2000-01-01') AS start,
         CASE "interval" WHEN '1m' THEN 1 WHEN '15m' THEN 15 ELSE 60 END AS step
  FROM candles WHERE "interval" IN ('1m', '15m', '1h')
)
SELECT symbol, "interval" AS source_interval, start AS open_time,
       arg_min("open", open_time) FILTER (WHERE "open" IS NOT NULL) AS "open", max(high) AS high, min(low) AS low,
       arg_max("close", open_time) FILTER (WHERE "close" IS NOT NULL) AS "close", sum(volume) AS volume,
       start + INTERVAL 4 HOUR - INTERVAL 1 MILLISECOND AS close_time, sum(quote_asset_volume) AS quote_asset_volume,
       CAST(sum(number_of_trades) AS BIGINT) AS number_of_trades,
       sum(taker_buy_base_asset_volume) AS taker_buy_base_asset_volume,
       sum(taker_buy_quote_asset_volume) AS taker_buy_quote_asset_volume, CAST(0 AS BIGINT) AS "ignore",
       CAST(count(*) AS INTEGER) AS candles,
       count(*) FILTER (WHERE (epoch_ms(open_time) - epoch_ms(start)) % (step * 60000) = 0) = 240 // any_value(step)
         AND bool_and("open" + high + low + "close" + volume + quote_asset_volume
                      + taker_buy_base_asset_volume + taker_buy_quote_asset_volume IS NOT NULL) AS complete
FROM placed GROUP BY symbol, "interval", start"""
