"""Fetch planned requests from the provider, concurrently inside Spark tasks.

The planned requests are spread over partitions; each task runs up to
``max_in_flight`` requests at once through a transport and lands one row per
response.  Requests in flight across the cluster are therefore at most
``partitions * max_in_flight``.  The transport adds credentials, so they
never enter a table.  Land the result (write it) before using it twice:
every action over an unlanded fetch would call the provider again.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from skyfold.schemas import RESPONSE_SCHEMA

Answer = tuple[int | None, str | None, str | None]


class HttpTransport:
    """GET over HTTP(S); the API key is appended as the ``appid`` parameter."""

    def __init__(self, api_key: str | None = None, timeout: float = 30.0) -> None:
        self.api_key = api_key
        self.timeout = timeout

    def fetch(self, request: dict) -> Answer:
        url = request["url"]
        if self.api_key:
            sep = "&" if urllib.parse.urlparse(url).query else "?"
            url = f"{url}{sep}appid={urllib.parse.quote(self.api_key)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body, None
        except Exception as err:
            return None, None, self._without_key(f"{type(err).__name__}: {err}")

    def _without_key(self, message: str) -> str:
        """An error text can quote the url; the key must not land in a table with it."""
        for key in (urllib.parse.quote(self.api_key), self.api_key) if self.api_key else ():
            message = message.replace(key, "***")
        return message


def fetch_responses(
    requests: DataFrame,
    transport,
    partitions: int = 16,
    max_in_flight: int = 10,
) -> DataFrame:
    """One landed response per planned request (``request_id, feed, url`` + answer)."""
    import pandas as pd

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max_in_flight) as pool:
            for pdf in batches:
                rows = pdf.to_dict("records")
                answers = list(pool.map(transport.fetch, rows))
                now = _dt.datetime.now(_dt.timezone.utc)
                yield pd.DataFrame(
                    {
                        "request_id": pdf["request_id"].astype("int64"),
                        "feed": pdf["feed"],
                        "url": pdf["url"],
                        "fetched_at": [now] * len(rows),
                        "status": pd.array([a[0] for a in answers], dtype="Int32"),
                        "body": [a[1] for a in answers],
                        "error": [a[2] for a in answers],
                    }
                )

    return requests.repartition(partitions).mapInPandas(run, RESPONSE_SCHEMA)


def fetch_and_land(spark, requests: DataFrame, transport, path: str, **options) -> DataFrame:
    """Fetch once and write the responses to ``path``; later reads never refetch."""
    fetch_responses(requests, transport, **options).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
