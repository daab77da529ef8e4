"""Small edge-case tables, far dirtier than real data. All names, ids and malformed exports are synthetic."""

import math
import random
from datetime import datetime, timedelta

from amberline.sources.exports import EXPORT_HEADERS
from tests.building import HEADER, at

_API_NAMES = [
    "/shop/v1/cart/add",
    "/shop/v1/cart/add",
    "/Shop/V1/Cart/Add/",
    ' /shop/v1/cart/add?sort="new",old ',
    "/shop//files\\",
    "/café",
    "/cafe\u0301",
    "/\uff76",
    "/\U0001f6d2",
    "NA",
    "null",
    "#tag",
    "/",
    "",
    None,
    "two\nlines",
]
_CATALOG_ENTITY_IDS = [f"E{index:02d}" for index in range(len(_API_NAMES))]
_ENTITY_IDS = [*_CATALOG_ENTITY_IDS, "unlisted"]
_API_NAME_BY_ENTITY = dict(zip(_CATALOG_ENTITY_IDS, _API_NAMES))
_EDGE_LATENCIES = [
    0,
    -5,
    1,
    125_000,
    999_995,
    1_000_000,
    1_000_005,
    1_999_995,
    2_000_000,
    2_000_005,
    2_000_006,
]
_EDGE_VALUES = [None, math.nan, math.inf, -math.inf, *map(float, _EDGE_LATENCIES)]
_EXPORT_KINDS = [("1m", metric) for metric in ("avg", "p50", "p75", "p95")]
_EXPORT_KINDS += [
    ("1d", metric) for metric in ("p50", "p70", "p90", "count", "error_rate")
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    zones = [
        (zone, entity_id)
        for zone, probability in {
            "main": 0.8,
            "Main": 0.2,
            "team-a": 0.3,
            "team-b": 0.3,
        }.items()
        for entity_id in [*_ENTITY_IDS, "silent"]
        if rng.random() < probability
    ]
    return {
        "entities": [
            *_API_NAME_BY_ENTITY.items(),
            ("silent", "/idle"),
            ("homeless", "/idle"),
        ],
        "zones": _with_duplicates(rng, [*zones, ("main", "E00")]),
        "requests": _with_duplicates(rng, _generate_requests(rng)),
        "minute_series": _with_duplicates(rng, _generate_minute_series(rng)),
        "daily_series": _with_duplicates(rng, _generate_daily_series(rng)),
        "metric_exports": _generate_exports(rng),
        "report_specs": [
            (1, "2024-09-08T00:00:00", "2024-09-09T00:00:00", None, "main", 700),
            (2, "2024-09-01T00:00:00", "2024-09-08T00:03:30", "Asia/Jakarta", None, 3),
            (
                3,
                "2024-09-06T22:40:10",
                "2024-09-10T00:00:00",
                "Asia/Kathmandu",
                "team-a",
                None,
            ),
            (
                4,
                "2024-09-08T00:00:00",
                "2024-10-27T02:30:00",
                "America/Santiago",
                None,
                None,
            ),
            (5, "1900-01-01T00:00:00", "9000-01-01T00:00:00", "UTC", "Main", 2),
            (6, "2024-09-08T00:00:00", "2024-09-09T00:00:00", "UTC", "nobody", None),
            (7, "2024-09-08T00:00:00", "2024-09-09T00:00:00", "UTC", "main", -1),
            (8, "2024-09-08T00:00:00", "2024-09-08T00:00:00", "UTC", "main", 1),
            (9, "2024-09-08T00:00:00 ", "2024-09-09T00:00:00", "UTC", "main", 1),
            (
                10,
                "2024-09-08T00:00:00",
                "2024-09-09T00:00:00",
                "asia/jakarta",
                "main",
                1,
            ),
            (11, None, "2024-09-09T00:00:00", "+07:00", "main", 1),
        ],
        "export_scopes": _with_duplicates(rng, _generate_export_scopes(rng)),
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 15) + [rows[-1]] * 40
    rng.shuffle(rows)
    return rows


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.03 else value


def _generate_requests(rng: random.Random) -> list[tuple]:
    """Generate skewed requests: one endpoint has over a third of them, and timestamps cluster and tie near midnight."""
    rows = []
    for request_id in range(2500):
        entity_id = "E00" if rng.random() < 0.35 else rng.choice(_ENTITY_IDS)
        ts = at(days=rng.choice([-13, -7, -2, -1, 0, 1])) + timedelta(
            seconds=5 * rng.randint(-150, 150)
        )
        typical_latency = round(rng.lognormvariate(13.5, 1.3))
        latency = (
            rng.choice([*_EDGE_LATENCIES, 5_000_000, 90_000_000_000])
            if request_id % 6 == 0
            else typical_latency
        )
        delay = timedelta(
            seconds=rng.choice([-1, 0.25, 2, 2, 60, 61, 3600, 86_400, 700_000])
        )
        fields = (
            _maybe_null(rng, field)
            for field in (ts, entity_id, latency, rng.random() < 0.2)
        )
        rows.append((request_id, *fields, ts + delay))
    return rows


def _generate_fetches(
    rng: random.Random, metric: str, entity_id: str, ts: datetime, value: float
) -> list[tuple]:
    rows = []
    for delay_days in (1, 9) if rng.random() < 0.1 else (1,):
        api_name = (
            _API_NAME_BY_ENTITY.get(entity_id)
            if rng.random() < 0.97
            else rng.choice([None, f"/old/{entity_id[-1]}"])
        )
        fetched_value = rng.choice(_EDGE_VALUES) if rng.random() < 0.08 else value
        rows.append(
            (
                metric,
                entity_id,
                api_name,
                ts,
                fetched_value,
                ts.replace(second=0) + timedelta(days=delay_days),
            )
        )
    return rows


def _generate_minute_series(rng: random.Random) -> list[tuple]:
    """Generate minute series spanning local and UTC midnight, where groups of endpoints enter the red band together."""
    rows = []
    for start in (-1460, -20, 400):
        baselines = [500_000.0] * 3
        for minute in range(start, start + 40):
            baselines = [
                rng.choice([5e5, 1.5e6, 3e6, 3e6]) if rng.random() < 0.2 else previous
                for previous in baselines
            ]
            for index, entity_id in enumerate(_ENTITY_IDS[::2]):
                offsets = rng.choices([[0], [], [0, 0.5]], [90, 7, 3])[0]
                for offset in offsets:
                    for metric, factor in {
                        "avg": 1,
                        "p50": 0.3 + index % 2,
                        "p75": 0.9,
                        "p95": 1,
                    }.items():
                        value = baselines[index % 3] * factor * rng.uniform(0.8, 1.2)
                        rows += _generate_fetches(
                            rng, metric, entity_id, at(minute + offset), value
                        )
    return rows


def _generate_daily_series(rng: random.Random) -> list[tuple]:
    rows = []
    for entity_id in _ENTITY_IDS:
        baseline = rng.uniform(3e5, 2e6)
        shift_day = rng.randint(-20, 0)
        for day in range(rng.randint(-27, -15), 4):
            for minute in rng.choices([[0], [], [0, 420]], [85, 8, 7])[0]:
                latency = baseline * (3 if day >= shift_day else 1)
                base_values = {
                    "p50": latency,
                    "p70": latency,
                    "p90": latency,
                    "count": 1000,
                    "error_rate": 3,
                }
                for metric, base_value in base_values.items():
                    rows += _generate_fetches(
                        rng,
                        metric,
                        entity_id,
                        at(minute, day),
                        base_value * rng.uniform(0.9, 1.1),
                    )
    return rows


def _generate_exports(rng: random.Random) -> list[tuple]:
    invalid_bodies = [
        None,
        "",
        "\r\n\n",
        "<html>\n<p>down</p>",
        '{"series": []}',
        HEADER,
        f'"{HEADER}\n1,2,3,4,5',
    ]
    rows = []
    for export_id, (resolution, metric) in enumerate(_EXPORT_KINDS * 8):
        body = (
            rng.choice(invalid_bodies)
            if rng.random() < 0.15
            else _generate_export_body(rng)
        )
        status = rng.choice([None, 500]) if rng.random() < 0.1 else 200
        rows.append(
            (
                export_id,
                at(days=rng.randint(-1, 2)),
                "main",
                metric,
                resolution,
                status,
                body,
            )
        )
    return rows


def _generate_export_scopes(rng: random.Random) -> list[tuple]:
    """Generate overlapping, adjacent and inverted time ranges, including some for fetches with no stored response."""
    rows = []
    bounds = [at(minute, day) for day in range(-3, 3) for minute in (0, 0.5, 1, 600)]
    for export_id, (resolution, metric) in enumerate(_EXPORT_KINDS * 12):
        for _ in range(rng.choice([0, 3, 8])):
            scope = rng.choice(_ENTITY_IDS[:4]), rng.choice(bounds), rng.choice(bounds)
            rows.append(
                (
                    export_id,
                    metric,
                    resolution,
                    *(_maybe_null(rng, field) for field in scope),
                )
            )
    return rows


def _generate_export_body(rng: random.Random) -> str:
    columns = [*EXPORT_HEADERS, *rng.choice([[], [], ["value"], ["unit"]])]
    rng.shuffle(columns)
    if rng.random() < 0.2:
        columns.pop()
    quote_all = rng.random() < 0.3

    def format_csv_line(fields: list[str]) -> str:
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(
            quoted if quote_all or set(raw) & set(',"') else raw
            for raw, quoted in zip(fields, quoted_fields)
        )

    lines = [
        format_csv_line([EXPORT_HEADERS.get(column, column) for column in columns])
    ]
    for _ in range(30):
        entity_id = rng.choice(_ENTITY_IDS)
        edge_timestamps = [
            "",
            "2024-02-30 00:00:00",
            "2024-09-07 24:00:00",
            "2024-9-7 17:00:00",
            "2024-09-07T17:00:00",
        ]
        edge_values = [
            "",
            "NaN",
            "nan",
            "Infinity",
            "1e999",
            " 5",
            "5d",
            "0x10",
            "1,5",
            "1.5E+6",
            "-.5",
            "+7.",
            "1e6",
        ]
        record = {
            "metric_id": 'latency:by("endpoint",up)',
            "entity_id": _maybe_null(rng, entity_id) or "",
            "api_name": _API_NAME_BY_ENTITY.get(entity_id) or "",
            "ts": (
                rng.choice(edge_timestamps)
                if rng.random() < 0.1
                else str(at(days=rng.randint(-2, 1)))
            ),
            "value": (
                rng.choice(edge_values)
                if rng.random() < 0.3
                else repr(rng.uniform(0, 3e6))
            ),
            "unit": "us",
        }
        line = format_csv_line([record.pop(column, "second") for column in columns])
        corrupt_lines = [
            "",
            line + ",",
            line[: len(line) // 2],
            line + '"',
            lines[0],
            lines[-1],
        ]
        lines.append(rng.choice(corrupt_lines) if rng.random() < 0.15 else line)
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", "\ufeff\n"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
