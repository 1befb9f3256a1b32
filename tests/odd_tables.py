"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

import datetime as dt
import json
import random

from leafline.domain import PARQUET_MEDIA_TYPE
from tests.support import NAN, parse_timestamp, make_reading

# Two regions have no tile, one tile has no data, and the map straddles row and column 64.
REGIONS = [1, 2, 3, 4, 5, 6, 7, -8, 2**40]
TILES = [
    (1, "One", 63, 63),
    (2, None, 63, 64),
    (3, "Tréis\nValley", 64, 64),
    (4, "", 64, 65),
    (5, "One", 65, 63),
    (2**40, "Far", 64, 63),
    (7, "Island", 1, 300),
    (99, "No data", 65, 65),
]
FILE_NAMES = [
    "a_forest.parquet",
    "b_forest.parquet",
    "c_vegetation.parquet",
    "d_Vegetation_FOREST.parquet",
    "e_current_forest.parquet",
    "f_current_vegetation.parquet",
    "g_CURRENT_forest.parquet",
    "h_forest.PARQUET",
    "i_forest.parquet?rev=2",
    "j_végétation.parquet",
    "",
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    observations = _make_observations(rng)
    timestamp = parse_timestamp("2024-08-01")
    stored_paths = [
        f"forest/{FILE_NAMES[0]}",
        f"forest/{FILE_NAMES[4]}",
        f"Forest/{FILE_NAMES[1]}",
    ]
    return {
        "observations": observations,
        "current_fetches": _make_fetches(rng, observations),
        "text_observations": _make_text_observations(rng),
        "catalog_pages": _make_pages(rng),
        "catalog_searches": _make_searches(rng),
        "stored_files": [
            (path, size, timestamp) for size, path in enumerate(stored_paths)
        ],
        "download_errors": [
            (href, timestamp, None)
            for href in (
                None,
                *2 * ["https://one.example/x/b_forest.parquet"],
                "https://unlisted",
            )
        ],
        "region_tiles": TILES,
        "layout_lines": _make_layout_lines(),
    }


def _make_observations(rng: random.Random) -> list[tuple]:
    # Cover several seasons, two year boundaries, a DST transition and a leap day.
    spans = [(f"{year}-05-01", 100) for year in (2020, 2022, 2023)]
    spans += [
        ("2020-12-20", 25),
        ("2023-12-15", 330),
        ("2024-12-20", 25),
        ("2025-05-20", 9),
    ]
    days = [
        parse_timestamp(start) + dt.timedelta(n)
        for start, n_days in spans
        for n in range(n_days)
    ]
    obs_times = [
        day + dt.timedelta(hours=rng.choice([0, 2.5, 10.5])) for day in days * 2
    ]
    rows = []
    for obs_time in [
        *rng.sample(obs_times, 330),
        None,
        parse_timestamp("1970-01-01"),
        parse_timestamp("2099-12-31"),
    ]:
        for collection in ("forest", "vegetation", rng.choice([None, "", "Forest"])):
            for region in [*rng.sample(REGIONS, 6), rng.choice([None, 1])]:
                delay_hours = rng.choices(
                    [5, 0, -3, 29, 29.5, 72, 73, 9000], [30] + 7 * [1]
                )
                base_time = min(
                    obs_time or parse_timestamp("2022-02-02"),
                    parse_timestamp("2026-01-01"),
                )
                rows.append(
                    (
                        rng.choice(FILE_NAMES),
                        collection,
                        region,
                        obs_time,
                        *_make_measurements(rng),
                        base_time + dt.timedelta(hours=delay_hours[0]),
                    )
                )
    rows += rng.choices(rows, k=300)
    # Add a region whose value is constant except for one reading, and which then stops reporting.
    rows += [
        make_reading(day, 31 if n == 6 else 30, region=50)
        for n, day in enumerate(days[:39:3])
    ]
    file_rows = rng.sample(rows, 3)
    for file_name, duplicates in (
        ("z", file_rows),
        ("é", file_rows[::-1]),
        ("Z", file_rows),
        ("y", file_rows * 2),
    ):
        rows += [(file_name, *row[1:]) for row in duplicates]
    rng.shuffle(rows)
    return rows


def _make_measurements(rng: random.Random) -> tuple[float | None, float | None]:
    vhi_edge_cases = [None, NAN, 255.0, -1.0, 0.0, 20.0, 40.0, 40.0, 60.0, 80.0]
    vhi = rng.choice(vhi_edge_cases) if rng.random() < 0.2 else rng.randrange(3000) / 32
    availability_edge_cases = [None, NAN, 40.0, 40.0001, 0.0, -5.0, 130.0, 10.0]
    return vhi, (
        rng.choice(availability_edge_cases)
        if rng.random() < 0.3
        else rng.uniform(41, 100)
    )


def _make_fetches(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    keys = [row[1:4] for row in rng.sample(observations, 8)]
    keys.append(("forest", 77, parse_timestamp("2025-02-02")))
    rows = []
    for fetch_id in rng.sample(range(100), 30):
        file_name = rng.choice([*FILE_NAMES[4:6], "new_current_forest.parquet"])
        fetched_at = parse_timestamp("2024-09-01") + dt.timedelta(rng.randrange(6))
        for key in rng.choices(keys, k=12):
            measurements = (
                _make_measurements(rng) if rng.random() < 0.3 else (50.0, 90.0)
            )
            rows.append((fetch_id, file_name, *key, *measurements, fetched_at))
    return rows


def _make_text_observations(rng: random.Random) -> list[tuple]:
    regions = ["7", " 007 ", "+7", "-7", "", None]
    regions += ["７", "7.0", "7\n", "\t7", str(2**63), str(-(2**63))]
    times = [
        "2015-03-08",
        "2015-03-08 00:00:00",
        "2015-03-08T02:30:00Z",
        " 2016-02-29 ",
        "",
        None,
    ]
    times += [
        "2015-02-29",
        "2015-03-08Z",
        "2015-03-08 24:00:00",
        "08.03.2015",
        "2015-3-8",
    ]
    numbers = [
        "55",
        "+4.1e1",
        " 40 ",
        "-1",
        "NaN",
        "",
        None,
        "nan",
        "4,5",
        "50%",
        "1d",
        "Infinity",
    ]

    def sample_value(choices: list, n_parseable: int):
        return rng.choice(choices[:n_parseable] if rng.random() < 0.7 else choices)

    return [
        (
            "old.parquet",
            rng.choice(["forest", "forest", "vegetation", " forest", None]),
            sample_value(regions, 6),
            sample_value(times, 6),
            sample_value(numbers, 7),
            sample_value(numbers, 7),
        )
        for _ in range(900)
    ]


TIMESTAMPS = [
    "2024-03-10T10:30:00Z",
    "2024-03-10T12:30:00+02:00",
    "2024-03-10T23:30:00-01:00",
    "2024-03-11T00:30:00.250Z",
    "2023-01-01T00:00:00Z",
    "2024-02-30T00:00:00Z",
    "2024-03-10T10:30:00",
    "2024-03-10",
]


def _make_pages(rng: random.Random) -> list[tuple]:
    def make_asset():
        host = rng.choice(["one", "one", "two"])
        href = f"https://{host}.example/x/{rng.choice(FILE_NAMES)}"
        media_type = rng.choices(
            [PARQUET_MEDIA_TYPE, PARQUET_MEDIA_TYPE.upper(), None], [8, 1, 1]
        )[0]
        return rng.choices(
            [{"type": media_type, "href": href}, {"type": media_type}, None], [12, 1, 1]
        )[0]

    def make_feature():
        asset_keys = rng.sample(["z", "a", "m.x", "ü"], rng.randrange(4))
        feature = {
            "id": rng.choice([None, *(f"item{n}" for n in range(12))]),
            "properties": rng.choice(
                [None, *({"datetime": text} for text in TIMESTAMPS)]
            ),
            "assets": {key: make_asset() for key in asset_keys},
        }
        return rng.choices([feature, {"id": "bare"}, None], [12, 1, 1])[0]

    rows = []
    page_ids = iter(rng.sample(range(1000), 1000))
    for crawl_id in range(30):
        catalog = rng.choice("abc")
        n_pages = rng.choice([1, 2, 3, 4, 9])
        start = parse_timestamp("2024-01-01") + dt.timedelta(rng.randrange(8))
        for page_index in [
            *range(n_pages),
            *rng.sample(range(n_pages), rng.randrange(2)),
        ]:
            links = [{"rel": "NEXT", "href": "p0"}, {"href": "p0"}, None]
            if page_index < n_pages - 1:
                links += [
                    {"rel": "next", "href": f"p{page_index + 1}"},
                    {"rel": "next", "href": "p0"},
                ]
            elif rng.random() < 0.35:
                links += [
                    {"rel": "next", "href": rng.choice(["p0", "p1", "gone", "", None])}
                ]
            features = [make_feature() for _ in range(rng.randrange(5))]
            status = 200
            body = json.dumps({"features": features, "links": links})
            if rng.random() < 0.15:
                malformed_bodies = [
                    body[:-1],
                    body + "}",
                    f"[{body}]",
                    "null",
                    "",
                    None,
                    "<html>",
                    "{}",
                ]
                responses = [
                    (503, body),
                    (None, None),
                    *((200, text) for text in malformed_bodies),
                ]
                status, body = rng.choice(responses)
            fetched_at = start + dt.timedelta(
                seconds=(page_index + rng.randrange(2)) // 2
            )
            rows.append(
                (
                    next(page_ids),
                    crawl_id,
                    catalog,
                    f"p{page_index}",
                    fetched_at,
                    status,
                    body,
                )
            )
    return rows


def _make_searches(rng: random.Random) -> list[tuple]:
    def make_datetime_filter():
        a, b = rng.choices(TIMESTAMPS, k=2)
        filters = [
            a,
            f"{a}/{b}",
            f"{a}/..",
            f"../{b}",
            "../..",
            "..",
            f"{a}/",
            f"{a}/{a}/{a}",
        ]
        return rng.choice([*filters, "", None])

    def make_params():
        override = json.dumps({"limit": 1, "datetime": make_datetime_filter()})
        return rng.choice(
            [None, None, "{}", override, override[:-1], '{"datetime": 5}', "[1]"]
        )

    return [
        (search_id, rng.choice("abcx"), make_datetime_filter(), make_params())
        for search_id in range(250)
    ]


def _make_layout_lines() -> list[tuple]:
    lines = [
        "ID,row,col",
        "1|One,1,2",
        "01|Again|more,003,4\r",
        "2|,5,6",
        "3| Spaced é ,7,8",
        "",
    ]
    lines += [
        "4|Two returns,1,1\r\r",
        "5|Comma, inside,1,1",
        '6|"Quoted",1,1',
        "|No code,1,1",
    ]
    lines += [
        "7 No bar,1,1",
        "8|Signed,+1,1",
        "9|Padded, 1,1",
        f"{2**63}|Huge,1,1",
        "10|Wide,１,1",
    ]
    return [("a.txt", n, text) for n, text in enumerate(lines, 1)] + [
        ("b.txt", 1, "2|Other,9,9")
    ]
