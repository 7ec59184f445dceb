"""Offline database, HTTP and PDF tests using embedded Derby, a mock transport and local files.

The API key, addresses and card numbers are synthetic test data.
"""

from __future__ import annotations

import io
import json
import uuid
from dataclasses import replace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from tests.support import (
    card,
    frame,
    order,
    rows,
    user,
)
from tillstar.plans.build import build_star_from_sources, build_star_schema
from tillstar.plans.constraints import ConstraintError
from tillstar.plans.loads import get_load_layer
from tillstar.sources import rest


def make_mock_client(
    responses_by_path: dict[str, list[rest.HttpResponse]],
) -> rest.HttpClient:
    """Build a client that returns each listed response once and raises on any other request."""

    def transport(url, headers, timeout):
        assert (headers, timeout) == ({"x-api-key": "made-up"}, 2.0)
        return responses_by_path[url.removeprefix("https://stores.example/")].pop(0)

    return rest.HttpClient(
        {"x-api-key": "made-up"}, 2.0, 3, backoff_seconds=0, transport=transport
    )


def test_http_get_handles_success_http_error_and_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.unredirected_hdrs, timeout) == ({"X-api-key": "made-up"}, 1.5)
        if request.full_url.endswith("slow"):
            raise TimeoutError
        if request.full_url.endswith("busy"):
            raise HTTPError(request.full_url, 503, "", {}, io.BytesIO(b"later"))
        return addinfourl(io.BytesIO("£".encode()), {}, request.full_url, 200)

    monkeypatch.setattr(rest, "urlopen", fake_urlopen)
    responses = [
        rest.http_get(f"https://stores.example/{path}", {"x-api-key": "made-up"}, 1.5)
        for path in ("fine", "busy", "slow")
    ]
    assert responses == [(200, "£"), (503, "later"), (None, None)]
    with pytest.raises(ValueError):
        rest.http_get("file:///made-up", {}, 1.5)


def fake_decode_pages(content: bytes) -> list[str]:
    """Simulate a PDF parser by splitting a plain-text test document into pages on form feeds."""
    return content.decode().split("\f")


CARD_LISTING_TEXT = "card_number|expiry_date\n001|01/30\nPage 1 of 2\fcard_provider|card_number\nGrün (DE)|002"
