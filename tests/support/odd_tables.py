"""A small review dataset with many kinds of data quality issues. All IDs, texts and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _NUMBER = pa.string(), pa.int64()
_PAIR_FIELDS = {"user_id": _TEXT, "business_id": _TEXT}
_LINE_FIELDS = {"line_id": _NUMBER, "line": _TEXT}
SCHEMAS = {
    "reviews": {
        "review_id": _TEXT,
        **_PAIR_FIELDS,
        "stars": pa.float64(),
        "text": _TEXT,
        "date": _TEXT,
    },
    "businesses": {
        "business_id": _TEXT,
        "name": _TEXT,
        "state": _TEXT,
        "categories": _TEXT,
    },
    "stopwords": {"word": _TEXT},
    "visits": _PAIR_FIELDS,
    "test_pairs": _PAIR_FIELDS,
    "basket_lines": _LINE_FIELDS,
    "user_averages": _LINE_FIELDS,
    "business_feed": _LINE_FIELDS,
    "review_feed": {
        "line_id": _NUMBER,
        "received_at": pa.timestamp("us"),
        "line": _TEXT,
    },
    "candidate_sets": {"set_id": _NUMBER, "business_ids": pa.list_(_TEXT)},
}

# The fullwidth letter sorts before the emoji by code point, but after it in UTF-16.
_EDGE_CASE_IDS = [
    "",
    " padded ",
    "a,b",
    'quo"te',
    "back\\slash",
    "7:x",
    "Ａ",
    "\U0001f35c",
    "null",
    "two\nlines",
]
USERS = _EDGE_CASE_IDS + [
    f"{letter}{number}" for letter in "uUv" for number in range(16)
]
BUSINESSES = _EDGE_CASE_IDS + [
    f"{letter}{number}" for letter in "bBz" for number in range(10)
]
_WORDS = [
    f"{a}{b}{c}"
    for a in "bdkmrst"
    for b in "aeiou"
    for c in ("", "n", "sk", "lla", "ré", "v", "m", "x")
]
_WORDS += [
    "The",
    "AND",
    "good.Great",
    "(food)!",
    "don't",
    "a1b",
    "x_y",
    "Été",
    "éte",
    "Жук",
    "\U0001f600",
    "٣",
]
_TAGS = ["Food", "food", " Bars", "Bars\t", " Spa", "", "Gym", "Tea & Cake", "Food"]
_DATES = [
    "2019-03-04 10:00:00",
    "2021-07-01",
    "2021-13-40",
    "2022-01-01 00:00:00",
    "2023-05-06",
    "",
    "--",
    None,
]

MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "[]",
    '[{"review_id": "in a list", "business_id": "in a list"}]',
    '{"review_id": "cut", "business_id": "cut", "cut": 1, "text": "off',
    '{"business_id": "trailing", "trailing": 1} text',
    '{"business_id": "bracket", "bracket": 1}]',
    '{"business_id": "one", "one": 1}{"business_id": "two"}',
    "{'business_id': 'single quotes'}",
    "{}",
]


def _generate_pairs(rng):
    """Generate user-business pairs with four communities, links between them, and a hot key in each column."""
    pairs = []
    for community in range(4):
        community_businesses = BUSINESSES[community * 9 : community * 9 + 12]
        for user in USERS[community * 12 : community * 12 + 13 - community // 2]:
            pairs += [
                (user, business)
                for business in rng.sample(
                    community_businesses, rng.randint(6, 11 - community)
                )
            ]
    pairs += [(user, BUSINESSES[-1]) for user in USERS[2:]] + [
        (USERS[20], b) for b in BUSINESSES[::2]
    ]
    pairs += [(rng.choice(USERS), rng.choice(BUSINESSES)) for _ in range(40)]
    return (
        pairs
        + rng.sample(pairs, 40)
        + [(None, "b1"), ("u1", None), (None, None), ("u2", "unlisted")]
    )


def _generate_review(rng, review_id, pair):
    words = rng.choices(_WORDS, k=rng.choice([0, 3, 12, 30]))
    text = (
        "".join(word + rng.choice(" \t\n 　 ") for word in words)
        if rng.random() < 0.95
        else None
    )
    stars = float(rng.randint(1, 5)) if rng.random() < 0.95 else None
    return review_id, *pair, stars, text, rng.choice(_DATES)


def _generate_business(rng, business_id):
    state = (
        "NV"
        if business_id in BUSINESSES[:21]
        else rng.choice(["NV", "nv", "NV ", "", None, "a/b=c"])
    )
    return (
        business_id,
        "Café",
        state,
        ",".join(rng.sample(_TAGS, rng.randint(0, 6))) if rng.random() < 0.9 else None,
    )


def _generate_feed(rng, table_name, rows, field_overrides):
    lines = list(MALFORMED_LINES)
    for row in rows:
        record = dict(zip(SCHEMAS[table_name], row, strict=True)) | {
            "extra": {"nested": [1, "]"]}
        }
        if rng.random() < 0.3:
            record |= rng.choice(field_overrides)
        lines.append(
            rng.choice(["", " ", " "])
            + json.dumps(record, ensure_ascii=rng.random() < 0.5)
        )
    lines += rng.sample(lines, 10)
    rng.shuffle(lines)
    return list(enumerate(lines))


def build_tables(seed=1):
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    reviews = [
        _generate_review(rng, f"r{number}", pair)
        for number, pair in enumerate(_generate_pairs(rng))
    ]
    reviews += [
        *rng.sample(reviews, 20),
        *[reviews[0]] * 30,
        ("mute", "u3", "termless", 3.0, "the and 12", "2020"),
    ]
    incoming_reviews = [
        _generate_review(rng, f"r{rng.randrange(0, 900, 9)}", pair)
        for pair in rng.sample(_generate_pairs(rng), 150)
    ]
    review_overrides = [{"stars": stars} for stars in ("4", 0, 5.5, 4, 2.5, True)]
    review_overrides += [{"user_id": 7}, {"text": 5}, {"date": "2024-01-01"}]
    business_updates = [
        _generate_business(rng, rng.choice([*BUSINESSES, "new1", "new2", "new3", None]))
        for _ in range(40)
    ]
    averages = [
        {user: rng.choice([3, 2.75, 4.1, None, "4"]) for user in rng.sample(USERS, 15)}
        for _ in range(4)
    ]
    raw_pairs = [
        f"{user or ''},{business or ''}" for user, business in _generate_pairs(rng)
    ]
    candidate_sets = [
        rng.sample(BUSINESSES[:12] + BUSINESSES[-1:], rng.randint(1, 4))
        for _ in range(30)
    ]
    candidate_sets += [
        None,
        [],
        [None],
        ["b0", None, "b0"],
        ["b0", "unknown"],
        *[BUSINESSES[-1:]] * 8,
    ]
    edge_case_pairs = [
        ("stranger", "b1"),
        ("u1", "nowhere"),
        ("x", "y"),
        (None, "b1"),
        *[("u1", "b2")] * 9,
    ]
    duplicate_key_json = '{"u1": 1, "u1": 2e0, "u1": null}'
    return {
        "reviews": reviews,
        "businesses": [
            _generate_business(rng, business_id)
            for business_id in [*BUSINESSES, "unreviewed"]
        ],
        "stopwords": [(word,) for word in ["the", " and\t", "and", "", "BA", "ko "]],
        "visits": _generate_pairs(rng),
        "test_pairs": _generate_pairs(rng)[::3] + edge_case_pairs,
        "basket_lines": list(
            enumerate(
                [*raw_pairs, *["user_id,business_id"] * 10, "", "1;2", "07,7,web"]
            )
        ),
        "user_averages": list(
            enumerate(
                [*map(json.dumps, averages), duplicate_key_json, *MALFORMED_LINES]
            )
        ),
        "business_feed": _generate_feed(
            rng,
            "businesses",
            business_updates,
            [{"name": 5}, {"categories": ["Food"]}, {"business_id": 1}],
        ),
        "review_feed": [
            (line_id, datetime(2024, 1, 5) + timedelta(hours=line_id), line)
            for line_id, line in _generate_feed(
                rng, "reviews", incoming_reviews, review_overrides
            )
        ],
        "candidate_sets": list(enumerate(candidate_sets)),
    }


def to_arrow(table_name, rows):
    columns = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def write(tables, output_dir):
    """Write each table as Parquet and return the output directory."""
    for table_name, rows in tables.items():
        pq.write_table(to_arrow(table_name, rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)
