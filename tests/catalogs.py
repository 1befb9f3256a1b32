"""Builders for synthetic catalog pages."""

import json

from leafline.domain import PARQUET_MEDIA_TYPE
from tests.support import parse_timestamp

NOON = parse_timestamp("2024-09-01 12:00")


def make_page_body(*hrefs, next_href=None):
    assets = [{"file": {"type": PARQUET_MEDIA_TYPE, "href": href}} for href in hrefs]
    links = [{"rel": "next", "href": next_href}] if next_href is not None else []
    return json.dumps(
        {"features": [{"assets": asset} for asset in assets], "links": links}
    )


def page(page_id, body, crawl_id=1, url=None, status=200):
    return (page_id, crawl_id, "catalog", url or f"p{page_id}", NOON, status, body)
