"""Small synthetic input tables covering the edge cases that the jobs must handle.

The larger tables are skewed: in each, a single key accounts for a third of the rows.
"""

import json
import math
import random
from pathlib import Path

from keepwatch.schema import VALID_RANGES, SUBSCRIBER_COLUMNS
from tests.support import (
    HEADER,
    csv_line,
    export_lines,
    timestamp_at_hour,
    subscriber,
    update,
    write_tables,
)

SKEWED_USER = 7
EDGE_CASE_TEXTS = [
    "",
    " Arland",
    "arland",
    "NA",
    "null",
    'say "hi", \\ bye\\',
    "two\nlines\r\n",
    "Ame\u0301",
    "\uffee",
    "😀",
]
EDGE_CASE_LABELS = ["yes", " Yes", "SÍ", " no\t", "1", "0", "TRUE", "maybe", ""]


def random_behaviour(rng: random.Random) -> dict:
    """Generate valid subscriber values where inactive users churn more often and active users watch longer."""
    sessions = rng.randrange(25)
    inactive_days = rng.choice([0, 0, 10, 11, 21, 22, rng.randrange(60)])
    return {
        "age": rng.randint(13, 100),
        "gender": rng.choice(["F", "M", ""]),
        "country": rng.choice(
            ["Arland"] * 5
            + ["Borvia", "Cestia", "Dunmark", "Elsewhere", rng.choice(EDGE_CASE_TEXTS)]
        ),
        "account_age_months": rng.randrange(30),
        "subscription_type": rng.choice(["Basic", "Plus", "Family", "Trial", "Legacy"]),
        "monthly_fee": rng.choice([0.0, 4.99, 9.99, 15.49]),
        "payment_method": rng.choice(["Card", "Voucher", "x" * 3000]),
        "favorite_genre": rng.choice(
            ["Drama", "Comedy", "Horror", "Nature", "Unlisted"]
        ),
        "avg_watch_time_minutes": round(8 * sessions + rng.expovariate(1 / 30), 2),
        "watch_sessions_per_week": sessions,
        "binge_watch_sessions": rng.randrange(4),
        "completion_rate": round(rng.uniform(0, 100), 1),
        "rating_given": rng.randrange(11) / 2,
        "content_interactions": rng.randint(-3, 90),
        "recommendation_click_rate": rng.choice([0.0, rng.uniform(0, 100)]),
        "days_since_last_login": inactive_days,
        "churned": "Yes" if rng.random() < 0.1 + inactive_days / 80 else "No",
    }


def _subscribers(rng: random.Random) -> list[dict]:
    overrides = [{name: None} for name in SUBSCRIBER_COLUMNS[1:]]
    overrides += [
        {name: value}
        for name, (low, high) in VALID_RANGES.items()
        for value in (low - 1, low, high, high + 1)
    ]
    overrides += [
        {"completion_rate": value} for value in (math.nan, math.inf, -math.inf, -0.0)
    ]
    overrides += [{"churned": label} for label in EDGE_CASE_LABELS] + [
        {"country": text} for text in EDGE_CASE_TEXTS
    ]
    overrides += [
        {"content_interactions": 2**31 - 1},
        {"content_interactions": -(2**31)},
        {"age": 5, "rating_given": 9.0},
    ]
    rows = [
        subscriber(user_id, **random_behaviour(rng))
        for user_id in [*range(200), -(2**63), 2**63 - 1]
    ]
    rows += [
        subscriber(1000 + index, **random_behaviour(rng) | override)
        for index, override in enumerate(overrides)
    ]
    rows += [subscriber(None, **random_behaviour(rng)) for _ in range(30)] + [
        dict.fromkeys(SUBSCRIBER_COLUMNS)
    ] * 2
    rows += [subscriber(5000, **random_behaviour(rng)) for _ in range(30)]
    rows += [
        subscriber(5001),
        subscriber(5001, age=None),
        subscriber(5002),
        subscriber(5002, gender="F "),
    ]
    rows += [subscriber(5003, monthly_fee=math.nan), subscriber(5003, monthly_fee=None)]
    return rows + [rows[SKEWED_USER]] * (len(rows) // 2)


def _updates(rng: random.Random) -> list[dict]:
    overrides = [{}] * 20 + [
        {"age": None},
        {"monthly_fee": math.nan},
        {"rating_given": math.inf},
        {"churned": "yes"},
    ]
    overrides += [
        {"country": None},
        {"country": "Newland"},
        {"days_since_last_login": 400},
    ]
    rows = []
    for update_id in rng.sample(range(10_000), 450):
        received_hour = rng.randrange(0, 1200, 12)
        changed_hour = rng.choice(
            [
                None,
                *[
                    received_hour - delay
                    for delay in (0, 0, 0, 0, 12, -12, 24, 25, 168, 169, 2000)
                ],
            ]
        )
        user_id = rng.choice(
            [SKEWED_USER, rng.choice([None, 9000, *range(20)]), rng.randrange(260)]
        )
        rows.append(
            update(
                update_id,
                user_id,
                changed_hour,
                received_hour,
                **random_behaviour(rng) | rng.choice(overrides),
            )
        )
    return rows + rng.sample(rows, 40) + [rows[0]] * 50


def _requests(rng: random.Random) -> list[dict]:
    endpoints = ["predict-churn", "predict-watch-time"] * 4 + [
        None,
        "Predict-Churn",
        "predict-churn ",
        "other",
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": timestamp_at_hour(rng.randrange(-24, 1224, 12)),
            "endpoint": rng.choice(endpoints),
            "user_id": rng.choice(
                [
                    SKEWED_USER,
                    rng.choice([None, None, 5000, 9000, 3]),
                    rng.randrange(300),
                ]
            ),
        }
        for request_id in range(300)
    ]
    return rows + rng.sample(rows, 20) + [rows[0]] * 30


def _export_files(rng: random.Random) -> dict[int, list[str]]:
    # Synthetic export files, some of them deliberately malformed.
    reversed_columns = SUBSCRIBER_COLUMNS[::-1]
    numeric_tokens = [" +7 ", "007", "7.0", "7e0", ".5", "5.", "2147483648"]
    numeric_tokens += [
        "thirty",
        '"10,49"',
        "\N{ARABIC-INDIC DIGIT THREE}",
        "1d",
        "0x1F",
        "Infinity",
    ]
    null_tokens = [
        "",
        '""',
        "NA",
        '"N/A"',
        "n/a",
        "NaN",
        "nan",
        "None",
        "NULL",
        "null",
        " NA",
        "none",
    ]
    return {
        -5: [
            HEADER,
            *[
                csv_line(
                    n, **random_behaviour(rng) | {"country": "Arland", "gender": "M"}
                )
                for n in range(60)
            ],
        ],
        1: [
            "",
            "\N{BYTE ORDER MARK}" + ",".join(reversed_columns),
            "",
            csv_line(100, reversed_columns, country='"A, ""B"""'),
            "",
        ],
        2: [HEADER + ",notes,age", csv_line(101) + ",any text,999", csv_line(102)],
        3: [
            ",".join(f'"{name}"' for name in SUBSCRIBER_COLUMNS),
            csv_line('"103"', age='" 44 "'),
        ],
        4: [HEADER],
        5: ["", ""],
        6: [
            HEADER.replace("gender", "Gender").replace(",age,", ",years,"),
            csv_line(104),
        ],
        7: ['"' + HEADER, csv_line(105)],
        8: [
            HEADER,
            csv_line(106),
            csv_line(107) + ",",
            csv_line(108, churned='"No'),
            csv_line(109, gender='"F"x'),
        ],
        9: [HEADER, csv_line(110), csv_line(110), csv_line(102, age=31)],
        10: [
            HEADER,
            "111,30,F",
            *[csv_line(200 + n, gender=token) for n, token in enumerate(null_tokens)],
        ],
        11: [
            HEADER,
            *[
                csv_line(300 + n, devices_used=token, monthly_fee=token)
                for n, token in enumerate(numeric_tokens)
            ],
        ],
        12: [HEADER, csv_line(112, churned="yes", age=5)],
        13: [HEADER, csv_line(113, rating_given=5.5), csv_line(114, monthly_fee="1e3")],
        2**40: [HEADER + ",notes,age", csv_line(101) + ",any text,999"],
    }


def _rule_documents() -> list[dict]:
    def make_offer(genre, score, campaign) -> dict:
        return {
            "favorite_genre": genre,
            "genre_priority_score": score,
            "campaign": campaign,
        }

    offers = [
        make_offer("Drama", 0.9, "Tears"),
        make_offer("Drama", 0.9, "Tears"),
        make_offer("Comedy", 1, None),
        make_offer("Horror", 0.2, "Boo"),
        make_offer("Horror", 0.3, "Boo"),
        make_offer("Nature", "high", "Trees"),
        make_offer(None, 0.5, "Nobody"),
        {"favorite_genre": "Opera", "unknown": [1]},
    ]
    thresholds = {
        "low_sessions_threshold": 5,
        "high_sessions_threshold": "13",
        "inactive_days_high": None,
    }
    # The first five simulate responses from failing sources.
    bodies = [
        None,
        "<html>down</html>",
        '{"version": "cut',
        "[{}]",
        '{"version": "1"} trailing',
        json.dumps(
            {"version": "2", "genre_priority": offers, "risk_rules": thresholds}
        ),
        json.dumps(
            {"risk_rules": {"inactive_days_medium": 2, "inactive_days_high": 10}}
        ),
    ]
    return [
        {"try_order": order, "origin": "api", "body": body}
        for order, body in enumerate(bodies, start=-2)
    ]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(11)
    plans = [
        ("Basic", 1),
        ("Basic", 1),
        ("Plus", 2),
        ("Plus", 3),
        ("Family", None),
        ("Unused", 9),
        (None, 4),
    ]
    regions = [
        ("Arland", "North", "A"),
        ("Borvia", None, "B"),
        ("Borvia", None, "B"),
        ("Cestia", "South", None),
        ("Dunmark", "East", "A"),
        ("Dunmark", "East", None),
        ("", "Blank", "C"),
        (None, "Nowhere", "C"),
    ]
    filters = [
        (1, None, None, None),
        (2, [], None, None),
        (3, ["Arland", "Arland", None, ""], ["Basic", "Plus", None], None),
        (4, None, ["Trial", "Unknown"], ["Yes", "yes"]),
        (5, [None], None, None),
        (6, ["Borvia"], None, []),
    ]
    tables = {
        "subscribers": _subscribers(rng),
        "subscriber_updates": _updates(rng),
        "prediction_requests": _requests(rng),
        "export_lines": export_lines(_export_files(rng)),
        "rule_documents": _rule_documents(),
        "subscription_plans": [
            dict(zip(("subscription_type", "plan_level"), row, strict=True))
            for row in plans
        ],
        "country_regions": [
            dict(zip(("country", "region", "market_tier"), row, strict=True))
            for row in regions
        ],
        "dashboard_filters": [
            dict(
                zip(
                    ("filter_id", "countries", "plans", "churn_values"),
                    row,
                    strict=True,
                )
            )
            for row in filters
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)
