"""DuckDB SQL stating what the ingest and data-quality jobs return.

Standalone queries over the dataset's tables registered as views under their
own names. JSON bodies are checked with DuckDB's JSON functions; decimal text
uses the same strict pattern as the jobs.
"""

from __future__ import annotations

from candela.plans.features_sql import MERGED_CANDLES_CTE, _num

_INT = "'^[+-]?[0-9]+$'"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {_INT}) THEN TRY_CAST({x} AS BIGINT) END"


_KLINE_FIELDS = (
    "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume",
    "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore",
)
_DECIMALS = {"open", "high", "low", "close", "volume", "quote_asset_volume",
             "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume"}
_Q = {"open": '"open"', "close": '"close"', "ignore": '"ignore"'}


def _typed(field: str, text: str) -> str:
    name = _Q.get(field, field)
    if field in _DECIMALS:
        return f"{_num(text)} AS {name}"
    if field in ("open_time", "close_time"):
        return f"make_timestamp({_int(text)} * 1000) AS {name}"
    return f"{_int(text)} AS {name}"


_CANDLE_OUT = (
    'symbol, "interval", open_time, "open", high, low, "close", volume, close_time, quote_asset_volume, '
    'number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, "ignore"'
)

INGEST_KLINE_PAYLOADS_SQL = f"""
WITH usable AS (
  SELECT * FROM kline_payloads
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
    AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
          lambda x: json_type(x) = 'ARRAY' AND json_array_length(x) = 12)), true)
),
rows AS (
  SELECT payload_id, symbol, "interval", fetched_at, unnest(json_extract(body, '$[*]')) AS k FROM usable
),
typed AS (
  SELECT symbol, "interval", payload_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
         {", ".join(_typed(f, f"json_extract_string(k, '$[{i}]')") for i, f in enumerate(_KLINE_FIELDS))}
  FROM rows
)
SELECT {_CANDLE_OUT}, payload_id, fetched_at FROM typed WHERE open_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY fetched_at DESC, payload_id DESC) = 1"""

PAYLOAD_ERROR_SUMMARY_SQL = """
WITH o AS (
  SELECT http_status,
         CASE WHEN http_status <> 200 THEN 'error'
              WHEN NOT json_valid(body) THEN 'truncated'
              WHEN json_type(body) = 'ARRAY' THEN 'ok'
              ELSE 'error' END AS outcome,
         body
  FROM kline_payloads
)
SELECT CAST(http_status AS INTEGER) AS http_status, outcome,
       CASE WHEN outcome = 'error' THEN
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' THEN TRY_CAST(json_extract(body, '$.code') AS INTEGER) END END END AS code,
       count(*) AS payloads,
       CAST(sum(CASE WHEN outcome = 'ok' THEN json_array_length(body) ELSE 0 END) AS BIGINT) AS candles
FROM o GROUP BY ALL"""

_STAGE = r"'^data/raw/([^/_]+)_([^/_]+)_raw\.csv$'"

SYMBOL_DISCOVERY_SQL = f"""
SELECT path, regexp_extract(path, {_STAGE}, 1) AS symbol, regexp_extract(path, {_STAGE}, 2) AS "interval",
       count(*) FILTER (WHERE line_no > 1 AND length(regexp_replace(line, '\\r$', '')) > 0) AS data_lines
FROM stage_lines WHERE regexp_matches(path, {_STAGE}) GROUP BY path"""


def _stage_typed(i: int, field: str) -> str:
    text = f"f[{i + 1}]"
    name = _Q.get(field, field)
    if field in ("open_time", "close_time"):
        return f"TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS {name}"
    if field in _DECIMALS:
        return f"{_num(text)} AS {name}"
    return f"{_int(text)} AS {name}"


STAGE_CSV_INGEST_SQL = f"""
WITH lines AS (
  SELECT regexp_extract(path, {_STAGE}, 1) AS symbol, regexp_extract(path, {_STAGE}, 2) AS "interval",
         CAST(line_no AS INTEGER) AS line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f,
         regexp_replace(line, '\\r$', '') AS clean
  FROM stage_lines WHERE regexp_matches(path, {_STAGE}) AND line_no > 1
)
SELECT symbol, "interval", {", ".join(_stage_typed(i, f) for i, f in enumerate(_KLINE_FIELDS))}, line_no
FROM lines WHERE length(clean) > 0"""

_SELECTED = """selected AS (
  SELECT symbol, "interval", max(history_limit) AS history_limit FROM watchlist WHERE enabled GROUP BY ALL
)"""

SERIES_SELECT_SQL = f"""WITH {MERGED_CANDLES_CTE.strip()},
{_SELECTED},
counts AS (SELECT symbol, "interval", count(*) AS candles FROM candles GROUP BY ALL)
SELECT s.symbol, s."interval", CAST(coalesce(c.candles, 0) AS BIGINT) AS candles, coalesce(c.candles, 0) = 0 AS missing
FROM selected s LEFT JOIN counts c USING (symbol, "interval")"""

LATEST_N_SQL = f"""WITH {MERGED_CANDLES_CTE.strip()},
{_SELECTED}
SELECT symbol, "interval", open_time, "close", CAST(rk AS INTEGER) AS rank_from_newest FROM (
  SELECT c.symbol, c."interval", c.open_time, c."close", s.history_limit,
         row_number() OVER (PARTITION BY c.symbol, c."interval" ORDER BY c.open_time DESC) AS rk
  FROM candles c JOIN selected s USING (symbol, "interval")
) WHERE rk <= history_limit"""

COERCE_NUMERIC_SQL = f"""
WITH texts AS (
  SELECT unnest(["open", high, low, "close", volume]) AS text FROM klines
)
SELECT text, {_num('text')} AS value, count(*) AS occurrences FROM texts WHERE text IS NOT NULL GROUP BY text"""

_REQUESTS = """firsts AS (
  SELECT request_id, arg_min(body, received_at) AS body, count(*) AS deliveries FROM predict_requests GROUP BY request_id
),
parsed AS (
  SELECT *, CASE WHEN ok THEN body END AS okbody FROM (
    SELECT *, CASE WHEN json_valid(body) THEN
                 coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.coin') = 'VARCHAR'
                          AND json_type(body, '$.candles') = 'ARRAY', false)
               ELSE false END AS ok
    FROM firsts)
)"""

REQUEST_CANDLES_SQL = f"""WITH {_REQUESTS},
cands AS (
  SELECT request_id, json_extract_string(body, '$.coin') AS coin,
         unnest(range(CAST(json_array_length(body, '$.candles') AS BIGINT))) AS position, body
  FROM parsed WHERE ok
),
vals AS (
  SELECT request_id, coin, CAST(position AS INTEGER) AS position,
         {", ".join(f"TRY_CAST(json_extract(body, '$.candles[' || position || '].{f}') AS DOUBLE) AS {_Q.get(f, f)}" for f in ("open", "high", "low", "close", "volume"))}
  FROM cands
)
SELECT *, "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND "close" IS NOT NULL AND volume IS NOT NULL AS complete
FROM vals"""

REQUEST_VALIDATION_REPORT_SQL = f"""WITH {_REQUESTS},
known AS (SELECT DISTINCT symbol FROM watchlist WHERE "interval" = '4h'),
checked AS (
  SELECT p.request_id, p.deliveries, p.ok,
         CAST(json_array_length(p.okbody, '$.candles') AS INTEGER) AS candles,
         CASE WHEN p.ok THEN (
           SELECT count(*) FROM (SELECT unnest(json_extract(p.okbody, '$.candles[*]')) AS c) x
           WHERE json_type(c) <> 'OBJECT'
              OR TRY_CAST(json_extract(c, '$.open') AS DOUBLE) IS NULL OR TRY_CAST(json_extract(c, '$.high') AS DOUBLE) IS NULL
              OR TRY_CAST(json_extract(c, '$.low') AS DOUBLE) IS NULL OR TRY_CAST(json_extract(c, '$.close') AS DOUBLE) IS NULL
              OR TRY_CAST(json_extract(c, '$.volume') AS DOUBLE) IS NULL) END AS bad,
         json_extract_string(p.okbody, '$.coin') IN (SELECT symbol FROM known) AS known_coin
  FROM parsed p
)
SELECT request_id,
       CASE WHEN NOT ok THEN 'unparsable' WHEN candles = 0 THEN 'no_candles' WHEN bad > 0 THEN 'incomplete_candle'
            WHEN NOT coalesce(known_coin, false) THEN 'unknown_coin' ELSE 'ok' END AS reason,
       candles, coalesce(candles, 0) BETWEEN 1 AND 49 AS short_history, deliveries
FROM checked"""

_IVL = """CASE "interval" WHEN '1m' THEN 60000 WHEN '15m' THEN 900000 WHEN '1h' THEN 3600000
                      WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 END"""

SERIES_QUALITY_REPORT_SQL = f"""
WITH per_candle AS (
  SELECT symbol, "interval", open_time, count(*) AS landed,
         count(DISTINCT (symbol, "interval", open_time, "open", high, low, "close", volume, close_time,
                         quote_asset_volume, number_of_trades, taker_buy_base_asset_volume,
                         taker_buy_quote_asset_volume, "ignore", fetch_id, fetched_at)) AS distinct_rows,
         count(DISTINCT ("open", high, low, "close", volume, number_of_trades)) AS versions,
         first("close" ORDER BY fetched_at DESC, fetch_id DESC) AS latest_close
  FROM klines GROUP BY ALL
),
stepped AS (
  SELECT *, greatest((open_time - lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time)) / {_IVL} - 1, 0) AS missing_steps
  FROM per_candle
)
SELECT symbol, "interval", CAST(sum(landed) AS BIGINT) AS landed_rows, count(*) AS candles,
       CAST(sum(landed) - sum(distinct_rows) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE versions > 1) AS revised_candles,
       count(*) FILTER (WHERE ({_num('latest_close')}) IS NULL) AS null_close,
       CAST(trunc(coalesce(sum(missing_steps), 0)) AS BIGINT) AS gaps,
       make_timestamp(min(open_time) * 1000) AS first_open, make_timestamp(max(open_time) * 1000) AS last_open
FROM stepped GROUP BY ALL"""

KLINE_REVISION_AUDIT_SQL = """
SELECT symbol, "interval", open_time, versions, fetches, first_close, final_close FROM (
  SELECT symbol, "interval", open_time,
         count(DISTINCT ("open", high, low, "close", volume, number_of_trades)) AS versions,
         count(DISTINCT fetch_id) AS fetches,
         first("close" ORDER BY fetched_at, fetch_id DESC) AS first_close,
         first("close" ORDER BY fetched_at DESC, fetch_id DESC) AS final_close
  FROM klines GROUP BY ALL
) WHERE versions >= 2"""

REQUEST_LATENCY_REPORT_SQL = f"""WITH reasons AS ({REQUEST_VALIDATION_REPORT_SQL}),
deliveries AS (
  SELECT request_id, received_at, min(received_at) OVER w AS first_at, row_number() OVER w AS n,
         first_value(body) OVER w AS body
  FROM predict_requests WINDOW w AS (PARTITION BY request_id ORDER BY received_at)
)
SELECT CASE WHEN reason <> 'unparsable' THEN json_extract_string(body, '$.coin') END AS coin,
       date_trunc('hour', received_at) AS hour, count(*) FILTER (WHERE n = 1) AS requests,
       {", ".join(f"count(*) FILTER (WHERE n = 1 AND reason = '{r}') AS {r}"
                  for r in ("ok", "unparsable", "no_candles", "incomplete_candle", "unknown_coin"))},
       count(*) FILTER (WHERE n > 1) AS redeliveries,
       max(epoch_us(received_at) - epoch_us(first_at)) FILTER (WHERE n > 1) / 1e6 AS longest_delay
FROM deliveries JOIN reasons USING (request_id) GROUP BY ALL"""
