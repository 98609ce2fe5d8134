"""Fetching a table of URLs over HTTP inside Spark tasks.

Each task keeps one opener for all its URLs; the partition count of the
input bounds how many requests run at once. A failed URL becomes a row with
an ``error`` and never stops the others. Fetching has side effects, so
callers should store the responses (or checkpoint them) before reusing them:
recomputing the DataFrame fetches again.
"""

from __future__ import annotations

import http.client
import ssl
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "status int, content binary, error string"

# (url) -> (status, body, error). Injected in tests and for custom clients.
Fetcher = Callable[[str], tuple[int | None, bytes | None, str | None]]


def http_fetcher(timeout: float = 60.0, headers: dict[str, str] | None = None) -> Fetcher:
    """A fetcher over ``urllib`` with TLS verification on and a timeout.

    Replies outside 2xx are errors and keep no body.
    """
    context = ssl.create_default_context()
    opener = urllib.request.build_opener(urllib.request.HTTPSHandler(context=context))
    extra = dict(headers or {})

    def fetch(url: str):
        if not url or not url.lower().startswith(("http://", "https://", "file:")):
            return None, None, f"not an absolute URL: {url!r}"
        req = urllib.request.Request(url, headers=extra)
        try:
            with opener.open(req, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read()
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code}"
        except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
        if not 200 <= status < 300:
            return status, None, f"HTTP {status}"
        return status, body, None

    return fetch


def fetch_urls(df: DataFrame, url_col: str = "url", fetcher: Fetcher | None = None,
               parallelism: int | None = None) -> DataFrame:
    """Add ``status, content, error`` to every row by fetching ``url_col``.

    ``parallelism`` repartitions the URLs first (one HTTP client per task).
    """
    make = fetcher
    cols = df.columns
    src = df.repartition(parallelism) if parallelism else df
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    out_schema = f"{out_schema}, {FETCH_SCHEMA}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = make or http_fetcher()
        for batch in batches:
            status, content, error = [], [], []
            for url in batch[url_col]:
                s, c, e = fetch(url)
                status.append(s)
                content.append(c)
                error.append(e)
            out = batch.copy()
            out["status"] = pd.array(status, dtype="Int32")
            out["content"] = content
            out["error"] = error
            yield out[cols + ["status", "content", "error"]]

    return src.mapInPandas(run, out_schema)


def split_errors(df: DataFrame, error_col: str = "error") -> tuple[DataFrame, DataFrame]:
    """``(ok, rejected)``: rows without and with an error."""
    return df.where(F.col(error_col).isNull()), df.where(F.col(error_col).isNotNull())
