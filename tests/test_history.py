"""Completing and joining candle history: what to fetch next, and one table from all sources."""

import tempfile
from datetime import datetime, timedelta

import pytest

from candela.plans import ingest, repair

HOUR = timedelta(hours=1)
START = datetime(2024, 1, 1)
KLINES = (
    "symbol string, interval string, open_time long, open string, high string, low string, close string, volume string, "
    "close_time long, quote_asset_volume string, number_of_trades long, taker_buy_base_asset_volume string, "
    "taker_buy_quote_asset_volume string, ignore string, fetch_id long, fetched_at timestamp"
)


def _kline(symbol, hour, close="1", fetched=None, fetch_id=1):
    at = int((START + hour * HOUR - datetime(1970, 1, 1)).total_seconds() * 1000)
    fetched = fetched if fetched is not None else START + 5000 * HOUR
    return (symbol, "1h", at, "1", "1", "1", close, "1", at + 3_599_999, "1", 1, "1", "1", "0", fetch_id, fetched)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_requests_cover_exactly_the_candles_that_are_due(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    # Time ends at hour 5000, so the newest closed candle opens at 4999; AAA wants 4990 to 4999.
    rows = [_kline("AAA", h) for h in (4980, 4990, 4991, 4994, 4995, 4998)]
    rows += [_kline("AAA", 4992, close="n/a"), _kline("AAA", 4996, fetched=START + 4996.5 * HOUR)]
    _write(spark, folder, "klines", rows, KLINES)
    watch = [("AAA", "1h", 10, True), ("AAA", "1h", 5, True), ("AAA", "1h", 900, False), ("NEW", "1h", 1500, True),
             ("OFF", "1h", 10, False), ("ODD", "7h", 10, True)]
    _write(spark, folder, "watchlist", watch, "symbol string, interval string, history_limit int, enabled boolean")
    found = {(r.symbol, (r.from_time - START) / HOUR, (r.to_time - START) / HOUR, r.candles) for r in ingest.fetch_plan(spark, folder).collect()}
    assert found == {
        ("AAA", 4992, 4993, 2), ("AAA", 4996, 4997, 2), ("AAA", 4999, 4999, 1),
        ("NEW", 3500, 4499, 1000), ("NEW", 4500, 4999, 500),
    }


def test_consolidated_candles_hold_every_source_once(spark, tables):
    folder = f"{tables}/sf0.001"
    keys = ["symbol", "interval", "open_time"]
    found = ingest.consolidated_candles(spark, folder).persist()
    sources = {
        "klines": ingest.load_candles(spark, folder),
        "payloads": ingest.ingest_kline_payloads(spark, folder),
        "stage": ingest.stage_csv_ingest(spark, folder).where("open_time is not null"),
    }
    held = {name: {tuple(r) for r in df.select(*keys).distinct().collect()} for name, df in sources.items()}
    rows = found.collect()
    assert len(rows) == len(set.union(*held.values()))
    for r in rows:
        own = [name for name, k in held.items() if (r.symbol, r.interval, r.open_time) in k]
        assert r.sources == len(own) and r.source in own and (r.source != "stage" or own == ["stage"])
    assert {r.source for r in rows} == set(held)


@pytest.mark.parametrize("landed, answered, winner", [(2, 1, "klines"), (1, 2, "payloads"), (1, 1, "klines")])
def test_the_later_fetch_wins_and_ties_go_to_landed_rows(spark, landed, answered, winner):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    row = _kline("AAA", 0, close="n/a", fetched=START + landed * HOUR)
    _write(spark, folder, "klines", [row], KLINES)
    body = f'[[{row[2]},"2","2","2","2","2",{row[8]},"2",2,"2","2","0"]]'
    payload = "payload_id long, symbol string, interval string, requested_limit int, fetched_at timestamp, http_status int, body string"
    _write(spark, folder, "kline_payloads", [(1, "AAA", "1h", 500, START + answered * HOUR, 200, body)], payload)
    stage = [("data/raw/AAA_1h_raw.csv", 2, "2024-01-01 00:00:00+00:00,3,3,3,3,3,2024-01-01 00:59:59+00:00,3,3,3,3,0")]
    _write(spark, folder, "stage_lines", stage, "path string, line_no int, line string")
    found = ingest.consolidated_candles(spark, folder).collect()
    # The candle is taken whole: the landed row's unreadable close stays null.
    assert [(r.source, r.sources, r.open, r.close) for r in found] == [(winner, 3, *((1.0, None) if winner == "klines" else (2.0, 2.0)))]


def test_older_candles_go_before_the_shuffle(spark, tables):
    plan = ingest.latest_n(spark, f"{tables}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    top = [i for i, line in enumerate(plan.splitlines()) if "WindowGroupLimit" in line]
    shuffle = [i for i, line in enumerate(plan.splitlines()) if "Exchange hashpartitioning(symbol" in line]
    assert len(top) == 2 and top[0] < shuffle[0] < top[1]


def test_missing_values_come_from_copies_and_then_from_neighbours(spark):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    late = START + 6000 * HOUR
    rows = [
        _kline("AAA", 0, close="0", fetched=late, fetch_id=2), _kline("AAA", 0, close="7"), _kline("AAA", 0, close="n/a", fetch_id=3),
        # Fetched before its close, so the copy's price was not final.
        _kline("AAA", 1, close="", fetched=late), _kline("AAA", 1, close="8", fetched=START + 1.5 * HOUR),
        _kline("AAA", 2, close="3"), _kline("AAA", 4, close=None),
    ]
    _write(spark, folder, "klines", rows, KLINES)
    payload = "payload_id long, symbol string, interval string, requested_limit int, fetched_at timestamp, http_status int, body string"
    _write(spark, folder, "kline_payloads", [(1, "AAA", "1h", 500, START, 429, "{}")], payload)
    stage = [("data/raw/AAA_1h_raw.csv", 2, "2024-01-01 00:00:00+00:00,3,3,3,9,3,2024-01-01 00:59:59+00:00,3,3,3,3,0")]
    _write(spark, folder, "stage_lines", stage, "path string, line_no int, line string")
    found = {(r.open_time - START) / HOUR: r for r in repair.repaired_candles(spark, folder).collect()}
    assert {h: (r.close, r.copied, r.estimated) for h, r in found.items()} == {0: (7.0, 1, 0), 1: (1.0, 0, 1), 2: (3.0, 0, 0), 4: (None, 0, 0)}


def test_repair_changes_only_missing_values(spark, tables):
    folder = f"{tables}/sf0.001"
    before = {(r.symbol, r.interval, r.open_time): r for r in ingest.consolidated_candles(spark, folder).collect()}
    after = repair.repaired_candles(spark, folder).collect()
    assert len(after) == len(before) and sum(r.copied + r.estimated for r in after) > 0
    for r in after:
        old = before[r.symbol, r.interval, r.open_time]
        gained = 0
        for f in ("open", "high", "low", "close", "volume"):
            missing = old[f] is None or (f != "volume" and old[f] == 0)
            assert missing or r[f] == old[f]
            gained += missing and r[f] is not None
        assert gained == r.copied + r.estimated and r.source == old.source
