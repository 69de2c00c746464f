"""Distributed polling of the station service.

The list of station ids is a DataFrame; ``fetch_snapshots`` spreads it over
executors with ``mapInPandas`` and asks the service for each id's current
snapshot through a pluggable transport. Each answer, failure or not, becomes
one landed row with the landing schema (``station_payloads``): a failed
request is recorded with its error instead of stopping the run, so a
station that does not answer never blocks the others.

``HttpTransport`` talks to the real service. ``FileTransport`` serves
answers from files, for offline runs and tests.
"""

from __future__ import annotations

import datetime as _dt
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.sources.tables import RAW_SCHEMAS

LANDED_FIELDS = ["requested_id", "fetched_at", "landed_at", "http_status", "body", "error"]
FETCH_SCHEMA = "requested_id string, fetched_at timestamp, landed_at timestamp, http_status int, body string, error string"


class HttpTransport:
    """GET ``base_url + lower(station id)`` with a timeout."""

    def __init__(self, base_url: str, timeout: float = 10.0, headers: dict[str, str] | None = None):
        self.base_url = base_url
        self.timeout = timeout
        self.headers = headers or {"Accept": "application/json"}

    def __call__(self, station_id: str) -> tuple[int | None, str | None, str | None]:
        request = urllib.request.Request(self.base_url + station_id.lower(), headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace"), None
        except Exception as e:  # transport failure: no answer at all
            return None, None, f"{type(e).__name__}: {e}"


class FileTransport:
    """Serve each station's answer from ``<root>/<key column>=<lower id>/`` text files, on any file system that executors reach."""

    def __init__(self, root: str, key_column: str = "station"):
        self.root = root
        self.key_column = key_column

    def __call__(self, station_id: str) -> tuple[int | None, str | None, str | None]:
        system, root = pyarrow.fs.FileSystem.from_uri(self.root)
        folder = pyarrow.fs.FileSelector(f"{root}/{self.key_column}={station_id.lower()}", allow_not_found=True)
        files = sorted(f.path for f in system.get_file_info(folder) if f.base_name.startswith("part-"))
        if not files:
            return 404, '{"error": "station not found"}', None
        parts = []
        for path in files:
            with system.open_input_stream(path) as stream:
                parts.append(stream.read().decode())
        return 200, "".join(parts).rstrip("\n"), None


def fetch_snapshots(station_ids: DataFrame, transport, slots: int = 32) -> DataFrame:
    """Ask ``transport`` for every id in column ``requested_id``; one landed row each.

    The ids are dealt to ``slots`` tasks, which is how many requests the service
    gets at a time at most.
    ``fetch_id`` is a hash of the id and request time, so rows of one run
    never collide.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for sid in batch["requested_id"]:
                fetched = _dt.datetime.now(_dt.timezone.utc)
                status, body, error = transport(sid)
                rows.append((sid, fetched, _dt.datetime.now(_dt.timezone.utc), status, body, error))
            out = pd.DataFrame(rows, columns=LANDED_FIELDS)
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    # Ship this module's code with the function, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ids = station_ids.select("requested_id").where(F.col("requested_id").isNotNull()).repartition(slots)
    landed = ids.mapInPandas(fetch, FETCH_SCHEMA)
    fetch_id = F.xxhash64("requested_id", F.unix_micros("fetched_at"))
    return landed.select(fetch_id.alias("fetch_id"), *LANDED_FIELDS).select(*RAW_SCHEMAS["station_payloads"].fieldNames())


def land(answers: DataFrame, landing_path: str) -> None:
    """Append landed answers to the landing folder read by the streams and the daily run."""
    answers.write.mode("append").parquet(landing_path)
