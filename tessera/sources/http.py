"""Transports for the fetching readers: plain HTTP(S) GET with retries, usable inside tasks.

``get_document`` fits ``fetch_keyed_pages`` and ``paged_endpoint`` builds the ``fetch(limit,
offset)`` function ``scan_paged_json`` calls. Both use only the standard library, so executors need
nothing installed; requests are made by the tasks themselves, never by the driver.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request

RETRY_STATUSES = (429, 500, 502, 503, 504)


def get_document(url: str, timeout: float = 30.0, retries: int = 3, backoff: float = 1.0,
                 headers: dict | None = None) -> tuple[int, str | None]:
    """GET ``url``: (status, body text), retrying throttled and server errors with backoff.

    A final failure gives its status and no body; ``file:`` URLs answer 200.
    """
    request = urllib.request.Request(url, headers=headers or {})
    status = 599
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                charset = reply.headers.get_content_charset() or "utf-8"
                return reply.getcode() or 200, reply.read().decode(charset, errors="replace")
        except urllib.error.HTTPError as err:
            status = err.code
            if status not in RETRY_STATUSES:
                return status, None
        except (urllib.error.URLError, TimeoutError):
            status = 599
        if attempt < retries:
            time.sleep(backoff * (2 ** attempt))
    return status, None


def paged_endpoint(base_url: str, params: dict | None = None, limit_name: str = "$limit",
                   offset_name: str = "$offset", order: str | None = None, **kw):
    """A ``fetch(limit, offset)`` function for a limit/offset JSON endpoint.

    Offset paging needs a stable order, so pass ``order`` (sent as ``$order``) when the service
    does not guarantee one. A failed page raises, so Spark retries its task.
    """
    def fetch(limit: int, offset: int) -> str:
        query = dict(params or {})
        query.update({limit_name: limit, offset_name: offset})
        if order:
            query["$order"] = order
        status, body = get_document(f"{base_url}?{urllib.parse.urlencode(query)}", **kw)
        if status != 200 or body is None:
            raise OSError(f"page at offset {offset} failed with status {status}")
        return body
    return fetch
