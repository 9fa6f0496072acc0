"""Payload decoding, stage CSV lines, requests and the candle merge on small made-up inputs."""

from datetime import datetime
from candela.sources import payloads as pl
from candela.sources.klines import merge_landed

# All payloads, lines and requests below are made up for these tests.
GOOD = '[[1704067200000,"100.0","104.0","99.0","102.0","10.0",1704081599999,"1015.0",7,"4.0","406.0","0"]]'


def _payloads(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id long, symbol string, interval string, requested_limit int, fetched_at timestamp, http_status int, body string"
    )


def test_payload_decode_and_quarantine(spark):
    t = datetime(2024, 1, 2)
    later = datetime(2024, 1, 3)
    newer = GOOD.replace('"102.0"', '"103.0"')
    p = _payloads(spark, [
        (1, "AAA", "4h", 1000, t, 200, GOOD),
        (2, "AAA", "4h", 1000, later, 200, newer),
        (3, "AAA", "4h", 1000, t, 429, '{"code":-1003,"msg":"Too many requests"}'),
        (4, "AAA", "4h", 1000, t, 200, GOOD[:40]),
        (5, "AAA", "4h", 1000, t, 200, "[]"),
        (6, "AAA", "4h", 1000, t, 200, '[[1704081600000,"NaN","","abc",null,"1.2.3",1704095999999,"1",2,"0","0","0"]]'),
        (7, "AAA", "4h", 1000, t, 200, '{"code":-1000,"msg":"Unknown error"}'),
    ])
    candles, quarantine = pl.decode_payloads(p)
    assert sorted(r.payload_id for r in quarantine.collect()) == [3, 4, 7]
    latest = {r.open_time: r for r in pl.latest_payload_candles(candles).collect()}
    assert len(latest) == 2
    first = latest[datetime(2024, 1, 1, 0, 0)]
    assert first.close == 103.0 and first.payload_id == 2
    junk = latest[datetime(2024, 1, 1, 4, 0)]
    assert (junk.open, junk.high, junk.low, junk.close, junk.volume) == (None, None, None, None, None)
    outcomes = {r.payload_id: r.o for r in p.select("payload_id", pl.outcome().alias("o")).collect()}
    assert outcomes == {1: "ok", 2: "ok", 3: "error", 4: "truncated", 5: "ok", 6: "ok", 7: "error"}


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, body string")


def _body(coin, candles):
    parts = ",".join('{"open":%s,"high":%s,"low":%s,"close":%s,"volume":1}' % (c, c, c, c) for c in candles)
    return '{"coin": "%s", "candles": [%s]}' % (coin, parts)


def test_merge_latest_fetch_wins(spark):
    f1, f2 = datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 2)
    base = ("AAA", "4h", 1704067200000, "1", "2", "0.5", "1.5", "10", 1704081599999, "15", 5, "1", "1", "0")
    newer = base[:6] + ("1.7",) + base[7:]
    rows = [base + (1, f1), base + (1, f1), newer + (2, f2), base[:6] + ("NaN",) + base[7:] + (3, f1)]
    schema = ("symbol string, interval string, open_time long, open string, high string, low string, close string, "
              "volume string, close_time long, quote_asset_volume string, number_of_trades long, "
              "taker_buy_base_asset_volume string, taker_buy_quote_asset_volume string, ignore string, fetch_id long, fetched_at timestamp")
    out = merge_landed(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1 and out[0].close == 1.7 and out[0].fetch_id == 2
