"""Generate a small dataset by sampling from pools of edge-case values.

All data is synthetic, including the deliberately malformed JSON. The pools are small, so most
combinations of duplicates, conflicting IDs, ties, same-day rows and nulls occur.
"""

import json
import random
from datetime import date

from tests.support import NAN, day

BUSINESS_IDS = [f"b{number}" for number in range(30)] + ["B1", "b1 ", "", "-b", None]
USER_IDS = [f"u{number}" for number in range(30)] + [
    "U1",
    "u1 ",
    "",
    "～u",
    "\U0001f600u",
    None,
]
STARS = [1.0, 2.0, 2.5, 3.0, 4.0, 4.5, 5.0] * 4 + [0.0, 10.0, NAN, None]
VOTES = [0, 0, 0, 1, 2, 7, -1, 2**31 - 1, None]
DAYS = [
    day(offset)
    for offset in (0, 0, 0, 0, 1, 6, 7, 8, 27, 28, 29, 57, 330, 364, 400, 705, 720)
] + [None]
DELIVERY_DAYS = [
    day(7),
    date(2025, 1, 1),
    date(2025, 1, 31),
    date(2025, 2, 1),
    date(2025, 3, 15),
]
TEXTS = [
    "Great soup, GREAT staff",
    "awful soup; didn't finish 2day",
    'a "quoted" word, a back\\slash\\',
    "two\r\nlines\nand\ta tab",
    "  padded Crêpe 😀 寿司 ",
    " ",
    "",
    None,
]
TIMES = [
    "2023-03-12 02:30:00",
    "2023-01-01 23:59:59",
    "2023-01-02 00:00:00",
    " 2023-01-02 00:30:00 ",
    "2026-06-01 12:00:00",
    "2023-02-30 10:00:00",
    "0000-00-00 00:00:00",
    "2023-01-02 24:00:00",
    "2023-1-2 10:00:00",
    "2023-01-02T10:00:00",
    "2023-01-02",
    "unknown",
    "",
]

BUSINESS_POOLS = {
    "business_id": BUSINESS_IDS,
    "name": [
        "Café Uno",
        " CAFÉ UNO ",
        "cafe uno",
        'Bo\'s "Bar", Grill',
        "Solo\t",
        " ",
        "",
        None,
    ],
    "address": ["1 Quay St", None],
    "city": ["Santa Barbara"] * 4 + ["santa barbara", "Goleta", "", None],
    "state": ["CA"] * 5 + ["ca", "NM", "", None],
    "postal_code": ["93101", None],
    "latitude": [34.42, 34.42, 34.421, 34.4222, 34.43, 89.9999, -119.7, NAN, None],
    "longitude": [
        -119.7,
        -119.7,
        -119.7,
        -119.701,
        -119.703,
        179.9995,
        -179.9995,
        NAN,
        None,
    ],
    "stars": STARS,
    "review_count": [0, 5, 5, 5, 90, -(2**31), 2**31 - 1, None],
    "is_open": [0, 1, 1, 2, None],
    "attributes": [
        '{"WiFi":"free","Parking":"{\'lot\': True}"}',
        '{"WiFi":" free","Seats":12,"Pets":true,"Noise":null,"Menu":{"Kids":"yes"},"Caf\\u00e9":"None"}',
        '{"Seats":"12","wifi":""}',
        '{"WiFi":"fr',
        '{"WiFi":"paid"} and more',
        '["WiFi"]',
        "{}",
        "None",
        None,
    ],
    "categories": [
        "Food, Bars",
        "Bars,Food , Food",
        "Food",
        "food",
        "Shops,, ",
        "",
        None,
    ],
    "hours": [
        '{"Monday":"8:0-17:30","Saturday":"22:00-2:05","Sunday":"0:0-0:0"}',
        '{"monday":"8:0-9:0","Tuesday":"24:0-3:0","Wednesday":"8:60-9:0","Thursday":"8:0-9:0 ","Friday":9}',
        '{"Monday":"8:0-9:0\\n","Holiday":"8:0-9:0","Friday":"09:15-09:15","Sunday":null}',
        '{"Monday":"8:0-17:30"',
        "{}",
        "None",
        "",
        None,
    ],
}
USER_POOLS = {
    "user_id": USER_IDS,
    "name": ["Ash", " Rémi ", "", None],
    "member_since": [date(2015, 6, 1), day(3), day(400), None],
    "elite": ["2023", "2023, 2024,2024", "20,23", "02023", " 2024 ,x", "", "", None],
    "average_stars": STARS,
    **{
        name: VOTES
        for name in (
            "review_count",
            "useful",
            "funny",
            "cool",
            "fans",
            "compliment_hot",
        )
    },
}
ACTIVITY_POOLS = {
    "business_id": ["b1"] * 15 + ["unlisted", None] + BUSINESS_IDS[20:],
    "user_id": ["u1"] * 8 + ["unlisted", None] + USER_IDS[15:],
    "date": DAYS,
    "text": TEXTS,
}
REVIEW_POOLS = {
    **ACTIVITY_POOLS,
    "review_id": [f"r{number}" for number in range(200)] + [None] * 10,
    "stars": STARS,
    **{name: VOTES for name in ("useful", "funny", "cool")},
}
TIP_POOLS = {**ACTIVITY_POOLS, "compliment_count": VOTES}
MISTYPED_VALUES = [
    "7",
    1.5,
    True,
    "five",
    "NaN",
    "14/07/2019",
    "2019",
    "2019-02-30",
    12345,
    2**31,
    [1],
    {"b": 1, "a": 2},
]
NON_RECORD_LINES = [
    "",
    "   ",
    "\t",
    "-- resumed --",
    "null",
    "42",
    "[]",
    '[{"user_id":"u1"}]',
    "{'user_id':'u1'}",
    "{}",
]


def _generate_rows(
    rng: random.Random, pools: dict[str, list], num_rows: int
) -> list[dict]:
    return [
        {name: rng.choice(pool) for name, pool in pools.items()}
        for _ in range(num_rows)
    ]


def _with_duplicates(
    rng: random.Random, rows: list[dict], pools: dict[str, list]
) -> list[dict]:
    """Add exact duplicates, all-null rows and, for each column, near-duplicates with only that column resampled."""
    near_duplicates = [
        {**rng.choice(rows), name: rng.choice(pool)}
        for name, pool in list(pools.items()) * 2
    ]
    rows = rows + near_duplicates + rng.choices(rows, k=len(rows) // 5) + [{}, {}]
    rng.shuffle(rows)
    return rows


def _generate_updates(rng: random.Random, rows: list[dict]) -> list[dict]:
    records = [
        {**row, "update_id": update_id, "delivered_on": rng.choice(DELIVERY_DAYS)}
        for update_id, row in enumerate(rows)
    ]
    return records + rng.choices(records, k=10)


def _generate_payloads(rng: random.Random, rows: list[dict]) -> list[str]:
    lines = list(NON_RECORD_LINES)
    for row in rows:
        record = {name: value for name, value in row.items() if value is not NAN}
        if record and rng.random() < 0.3:
            record[rng.choice([*record, "undeclared"])] = rng.choice(MISTYPED_VALUES)
        line = json.dumps(
            record, separators=(",", ":"), default=lambda value: f"{value} 23:30:00"
        )
        corrupted_lines = [
            f"  {line}\r",
            line[: rng.randrange(1, len(line))],
            line + line,
        ]
        lines.append(rng.choice([line] * 15 + corrupted_lines))
    return lines


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all eight tables deterministically from `seed`."""
    rng = random.Random(seed)

    def generate_delimited_lists(pool: list[str], sizes: list[int]) -> list[str | None]:
        return [
            rng.choice([",", ", "]).join(rng.choices(pool, k=size)) for size in sizes
        ] + ["None", None]

    user_pools = {
        **USER_POOLS,
        "friends": generate_delimited_lists(
            [*USER_IDS[:-1], "unlisted"], [0, 1, 1, 1, 2, 2, 4] * 5
        ),
    }
    checkin_pools = {
        "business_id": ACTIVITY_POOLS["business_id"],
        "date": generate_delimited_lists(TIMES, list(range(12))),
    }
    table_specs = {
        ("businesses", "business"): (BUSINESS_POOLS, 60),
        ("users", "user"): (user_pools, 45),
        ("reviews", "review"): (REVIEW_POOLS, 400),
        ("tips", "tip"): (TIP_POOLS, 200),
        ("checkins", "checkin"): (checkin_pools, 25),
    }
    tables, lines = {}, [
        ("photo", '{"photo_id":"p1","width":4}'),
        ("photo", '{"photo_id":null,"width":4.0}'),
    ]
    for (name, entity), (pools, num_rows) in table_specs.items():
        tables[name] = _with_duplicates(
            rng, _generate_rows(rng, pools, num_rows), pools
        )
        lines += [
            (entity, payload) for payload in _generate_payloads(rng, tables[name])
        ]
    return {
        **tables,
        "raw_lines": [
            dict(line_id=line_id, entity=line[0], payload=line[1])
            for line_id, line in enumerate(lines)
        ],
        "business_updates": _generate_updates(
            rng, _generate_rows(rng, {**BUSINESS_POOLS, "stars": STARS[-6:]}, 50)
        ),
        "review_updates": _generate_updates(rng, _generate_rows(rng, REVIEW_POOLS, 60)),
    }
