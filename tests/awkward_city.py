"""Small raw tables of edge-case rows. All data, including the corrupted text, is synthetic test data.

The data is skewed: a third of the rows share one ID, point or business. Line numbers have gaps, exceed
32 bits and are unsorted. Coordinates cluster downtown, on both sides of the antimeridian and near a pole.
"""

import csv
import io
import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_REQUEST_STRING_COLUMNS = (
    "subject status status_notes service_name service_code agency_responsible requested_datetime "
    "updated_datetime expected_datetime closed_datetime address zipcode media_url lat lon"
).split()

SCHEMAS = {
    "service_requests": {"line_no": _LONG, "service_request_id": _LONG}
    | dict.fromkeys(_REQUEST_STRING_COLUMNS, _TEXT),
    "businesses": {"line_no": _LONG}
    | dict.fromkeys(
        ["business_id", "name", "address", "city", "state", "postal_code"], _TEXT
    )
    | dict.fromkeys(["latitude", "longitude", "stars"], _DOUBLE)
    | {
        "review_count": _LONG,
        "is_open": _LONG,
        "attributes": pa.struct(
            dict.fromkeys(["takes_cards", "wifi", "price_level"], _TEXT)
        ),
        "categories": _TEXT,
    },
    "checkins": {"line_no": _LONG, "business_id": _TEXT, "date": _TEXT},
    "reviews": {
        "line_no": _LONG,
        "review_id": _TEXT,
        "business_id": _TEXT,
        "stars": _DOUBLE,
        "text": _TEXT,
        "date": pa.timestamp("us"),
    },
    "request_exports": {
        "line_no": _LONG,
        "file_name": _TEXT,
        "header": _TEXT,
        "record": _TEXT,
    },
    "review_feed": {"line_no": _LONG, "file_name": _TEXT, "payload": _TEXT},
    "stop_words": {"word": _TEXT},
    "sentiment_lexicon": {"token": _TEXT, "kind": _TEXT, "weight": _DOUBLE},
}

_BLANK_VALUES = [None, "", " ", "\u00a0\t", "\u3000\n"]
_EDGE_CASE_STRINGS = [
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines\n",
    "\r",
    " padded ",
    "#1",
    "NA",
    '"',
    "汤 🙂",
]
_TIMESTAMP_STRINGS = [
    "2025-03-09 02:30:00+00",
    "2025-03-09T02:30:00Z",
    " 2025-11-02 01:30:00.1234567-05:00\u00a0",
    "2025-06-01",
    "2025-06-01+05",
    "2025-02-30 10:00:00",
    "2025-06-01 24:00:00",
    "2025-06-01 10:00",
    "1500-01-01 00:00:00",
    "06/01/25",
    *_BLANK_VALUES,
]
_INVALID_NUMBERS = [
    "unknown",
    "NaN",
    "inf",
    "39,95",
    "1e999",
    "40d",
    "0x28",
    *_BLANK_VALUES,
]
_ZIP_CODES = [
    "19104",
    "19104-1234",
    "08102",
    "PA 19103.0",
    "1910",
    "١٩١٠٤",
    None,
    "19999",
]
_SUBJECT_BY_SERVICE = {
    "Pothole": "Broken curb",
    " POTHOLE!": "curb curb broken",
    "Trash / Recycling": "the bin_2 ２４ request",
    "Café Permit": "Café tables",
    "Noise\u00a0Issue": "FIREWORKS noise",
    "???": "leaky pipe leaky pipe",
    "": "leaky pipe",
    None: "Broken bin_2",
}
_STATUS_NOTES = ["Completed", " CLOSED ", "Crew dispatched", "alley blocked"]
_BUSINESS_CATEGORIES = [
    "Restaurants, Bars",
    "BARBERS",
    "Steakhouses",
    "Bakeries",
    "Convenience Stores",
    "Museums",
]
_WORDS = (
    "the a was good GOOD bad (bad) not very barely but BUT, - ! ?? food waiter service dirty café "
    "overpriced table zero can't ｚｅｂｒａ 𝓏𝓏"
).split()
_LEXICON = [
    ("good", "valence", 1.9),
    ("bad", "valence", -1.9),
    ("dirty", "valence", -0.2),
    ("zero", "valence", 0.0),
    ("very", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negator", -0.74),
    ("can't", "negator", -0.74),
]


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    draw = random.Random(seed)
    row_generators = {
        "service_requests": (_generate_request, 900),
        "businesses": (_generate_business, 500),
        "checkins": (_generate_checkin, 120),
        "reviews": (_review, 900),
        "request_exports": (_generate_export_record, 300),
        "review_feed": (_generate_feed_line, 300),
    }
    rows_by_table = {}
    for name, (generate_row, row_count) in row_generators.items():
        line_numbers = draw.sample(range(2**33, 2**33 + 1_000_000), row_count)
        rows_by_table[name] = [
            {"line_no": line_no, **generate_row(draw)} for line_no in line_numbers
        ]
    rows_by_table["stop_words"] = [
        {"word": word} for word in ("the", "was", "not", "but")
    ]
    rows_by_table["sentiment_lexicon"] = [
        dict(zip(("token", "kind", "weight"), row)) for row in _LEXICON
    ]
    return rows_by_table


def _generate_skewed_key(draw: random.Random, num_keys: int) -> int | None:
    return draw.choices([0, None, draw.randrange(num_keys)], [10, 1, 19])[0]


def _generate_skewed_id(draw: random.Random, prefix: str, num_keys: int) -> str | None:
    key = _generate_skewed_key(draw, num_keys)
    return None if key is None else f"{prefix.upper() if key % 2 else prefix}{key // 2}"


def _point(draw: random.Random) -> tuple[float, float]:
    return draw.choices(
        [
            (39.9525, -75.1625),
            (draw.gauss(39.95, 0.0004), draw.gauss(-75.16, 0.0004)),
            (draw.gauss(39.95, 0.03), draw.gauss(-75.16, 0.03)),
            (
                draw.gauss(0, 0.01),
                draw.choice([-1, 1]) * (180 - abs(draw.gauss(0, 0.005))),
            ),
            (90 - abs(draw.gauss(0, 0.01)), draw.uniform(-180, 180)),
            (draw.uniform(-100, 100), draw.uniform(-200, 200)),
        ],
        [7, 8, 4, 1, 1, 1],
    )[0]


def _generate_request(draw: random.Random) -> dict:
    choice = draw.choice
    lat, lon = (
        (
            choice(_INVALID_NUMBERS)
            if draw.random() < 0.1
            else choice([f"{coordinate}", f"\u00a0{coordinate:+.12e} "])
        )
        for coordinate in _point(draw)
    )
    service = choice(list(_SUBJECT_BY_SERVICE))
    return {
        "service_request_id": _generate_skewed_key(draw, 5_000),
        "subject": choice(
            [_SUBJECT_BY_SERVICE[service]] * 40 + _EDGE_CASE_STRINGS + _BLANK_VALUES
        ),
        "status": choice(["Open", " CLOSED", None]),
        "status_notes": choice(_STATUS_NOTES * 3 + _EDGE_CASE_STRINGS + _BLANK_VALUES),
        "service_name": service,
        "service_code": choice(["SV-1", None]),
        "agency_responsible": choice(["Roads", "ROADS", "Water", "", None]),
        "requested_datetime": choice(_TIMESTAMP_STRINGS),
        "updated_datetime": choice(_TIMESTAMP_STRINGS),
        "expected_datetime": choice(_TIMESTAMP_STRINGS),
        "closed_datetime": choice(_TIMESTAMP_STRINGS),
        "address": choice(
            [
                f"{draw.randrange(500)} Elm St",
                choice(_EDGE_CASE_STRINGS + _BLANK_VALUES),
            ]
        ),
        "zipcode": choice(_ZIP_CODES if lat in _INVALID_NUMBERS else _ZIP_CODES[:-1]),
        "media_url": choice([" photo.jpg", *_BLANK_VALUES]),
        "lat": lat,
        "lon": lon,
    }


def _generate_business(draw: random.Random) -> dict:
    choice = draw.choice
    latitude, longitude = _point(draw)
    return {
        "business_id": _generate_skewed_id(draw, "b", 1_000),
        "name": choice(_EDGE_CASE_STRINGS + _BLANK_VALUES),
        "address": choice(_EDGE_CASE_STRINGS + _BLANK_VALUES),
        "city": choice(["Philadelphia", "\u00a0PHILADELPHIA\t"] * 9 + ["Phila", None]),
        "state": choice([" PA", "ms", None]),
        "postal_code": choice([*_ZIP_CODES, "00501"]),
        "latitude": choice([latitude] * 30 + [None, math.nan]),
        "longitude": longitude,
        "stars": choice([1.0, 3.5, 4.0, 5.0, None, math.nan]),
        "review_count": choice([draw.randrange(900), 0, -3, None, 2**40]),
        "attributes": choice(
            [None, {}, {"wifi": "", "takes_cards": choice(_EDGE_CASE_STRINGS)}]
        ),
        "categories": choice(_BUSINESS_CATEGORIES * 2 + _BLANK_VALUES),
    }


def _generate_checkin(draw: random.Random) -> dict:
    checkin_dates = [
        "2020-01-01 10:00:00",
        " 2020-01-01 10:00:00\u00a0,, 2021-05-05 11:00:00,",
    ]
    return {
        "business_id": _generate_skewed_id(draw, "b", 100),
        "date": draw.choice(checkin_dates * 3 + _BLANK_VALUES),
    }


def _review(draw: random.Random) -> dict:
    choice = draw.choice
    text = "".join(
        choice(_WORDS) + choice([" "] * 6 + _BLANK_VALUES[2:])
        for _ in range(draw.randrange(400))
    )
    return {
        "review_id": _generate_skewed_id(draw, "r", 5_000),
        "business_id": _generate_skewed_id(draw, "b", 1_000),
        "stars": choice([0.0, 1.0, 1.0, 2.0, 2.0, 2.5, 4.0, 5.0, None, math.nan]),
        "text": choice(
            [text] * 20 + [text[:12]] * 10 + _EDGE_CASE_STRINGS + _BLANK_VALUES
        ),
        "date": choice(
            [
                datetime(2025, 3, 9, 2, 30),
                datetime(2016, 1, 1),
                datetime(2020, 5, 31, 23),
                None,
            ]
        ),
    }


def _generate_export_record(draw: random.Random) -> dict:
    request = _generate_request(draw)
    request["service_request_id"] = draw.choice(
        [request["service_request_id"]] * 9 + ["pending", 2**70]
    )
    day = draw.randrange(4)
    columns = [
        list(request),
        list(request)[::-1],
        [*list(request)[:5], "channel"],
        ["lat", "LAT "],
    ][day]
    header = _format_csv_record(
        [f" {name.replace('_', ' ').title()}" for name in columns] if day else columns
    )
    record = _format_csv_record([request.get(name) for name in columns])
    malformed_records = [
        None,
        "",
        record + ",extra",
        record.rpartition(",")[0] + ',"open',
        "-- end --",
    ]
    return {
        "file_name": f"day{day}.csv",
        "header": header,
        "record": draw.choice([record] * 30 + malformed_records),
    }


def _format_csv_record(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_feed_line(draw: random.Random) -> dict:
    choice = draw.choice
    review = _review(draw)
    review["stars"] = choice([1, 2.0, "4.5", 5, "five", "NaN", None, [1], True])
    review["date"] = choice(
        [str(review["date"])] * 3 + ["2025-02-30 00:00:00", "2025-01-01", 7]
    )
    review["text"] = choice([review["text"]] * 9 + [17, {"text": "good"}])
    review |= choice([{}, {"Text": "bad"}, {"device": {"stars": 3}}])
    line = json.dumps(review, ensure_ascii=choice([True, False]), separators=(",", ":"))
    malformed_lines = [
        line[:-1],
        line + "}",
        line + line,
        f"{line},{line}",
        f"[{line}]",
        "null",
        "{'text':'a'}",
    ]
    return {
        "file_name": "day0.json",
        "payload": choice(
            [line, f" {line}\n"] * 25 + ["{}"] + malformed_lines + _BLANK_VALUES
        ),
    }
