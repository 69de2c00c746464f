"""The station poller lands one row per station, failures included."""

from __future__ import annotations

import io
import urllib.request

from pyspark import TaskContext
from pyspark.sql import functions as F

from airshed.sources.fetch import FileTransport, HttpTransport, fetch_snapshots
from airshed.sources.payloads import parse_payloads


def test_unreachable_service_lands_no_response_rows(spark):
    # Port 9 on the loopback address has no listener, so every request is refused.
    ids = spark.createDataFrame([("01t",), ("02T",), (None,)], "requested_id string")
    landed = fetch_snapshots(ids, HttpTransport("http://127.0.0.1:9/station?id=", timeout=2.0))
    rows = landed.collect()
    assert sorted(r.requested_id for r in rows) == ["01t", "02T"]
    assert all(r.body is None and r.http_status is None and r.error for r in rows)
    outcomes = {r.outcome for r in parse_payloads(landed).select("outcome").collect()}
    assert outcomes == {"no_response"}


def test_request_url_ends_with_the_id_in_lower_case(monkeypatch):
    asked = []

    class Reply(io.BytesIO):
        status = 200

    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: asked.append((request.full_url, timeout)) or Reply(b"{}"))
    assert HttpTransport("http://service.example/station?id=", timeout=3.0)("02T") == (200, "{}", None)
    assert asked == [("http://service.example/station?id=02t", 3.0)]


def test_requests_are_dealt_to_several_tasks(spark):
    ids = spark.range(40).selectExpr("concat(id, 't') AS requested_id").coalesce(1)
    asked = fetch_snapshots(ids, lambda station: (200, str(TaskContext.get().partitionId()), None), slots=8)
    assert len({r.body for r in asked.collect()}) == 8


def test_file_service_answers_and_misses(spark, tmp_path):
    # A made-up answer for one station; the other station has none.
    folder = tmp_path / "station=01t"
    folder.mkdir()
    (folder / "part-0000.txt").write_text('{"stationID": "01t", "AQILast": {"date": "02-03-2024", "PM25": {"aqi": "40"}}}\n')
    ids = spark.createDataFrame([("01T",), ("99t",)], "requested_id string")
    parsed = parse_payloads(fetch_snapshots(ids, FileTransport(str(tmp_path))))
    got = {r.requested_id: (r.http_status, r.outcome, r.value) for r in parsed.collect()}
    assert got == {"01T": (200, "accepted", 40.0), "99t": (404, "http_error", None)}
    assert parsed.select(F.countDistinct("fetch_id")).first()[0] == 2
