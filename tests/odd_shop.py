"""Synthetic edge-case shop data: nulls at every nesting level, ties, duplicates, invalid dates.

Timestamps fall on and next to the boundaries that the jobs use, and one session is a hot key.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random

from shoptrail.functions.dates import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros_to_date,
    date_to_micros,
)
from shoptrail.reports.facts import SHOPPING_EVENTS
from tests.builders import (
    HOST,
    RULE_TABLES,
    SITE,
    START,
    bag,
    event,
    make_export_line,
    write_shop,
)

EVENT_DATES = "2025-05-31 2025-11-30 2026-01-29 2026-02-21 2026-02-28 2026-03-07 2026-03-15 2026-03-31"
TIMESTAMP_OFFSETS = [
    0,
    1,
    29 * SECOND,
    MINUTE - 1,
    MINUTE,
    30 * MINUTE,
    30 * MINUTE + 1,
    HOUR,
    HOUR + 1,
]
EVENT_NAMES = [
    *["page_view"] * 9,
    *["view_item", "add_to_cart", "registration_step"] * 3,
    *["purchase", "begin_checkout", "view_search_results", "session_start"] * 2,
    *[
        "screen_view",
        "view_item_list",
        "view_cart",
        "refund",
        "scroll",
        "Page_View",
        None,
    ],
]
PAGE_PATHS = [
    *[
        "",
        "/",
        "/",
        "/cart/",
        "/search/?q=1",
        "/Addons/kit",
        "/my-account/#top",
        "/solutions/x",
    ],
    *["/categories/", "/categories/tools", "/categories/tools/", "/categories/tools//"],
    *[
        "/categories/tools/ACME-drill",
        "/categories/tools/ACME-drill?x=1",
        "/categories//zen",
    ],
    *[
        "/en/categories/paint/zen/acme",
        "/categories/paint/?p=2",
        "/CATEGORIES/misc/a.c+/",
    ],
    *[
        "/categories/misc/abcc",
        "/categories/tools/\n",
        "/a\n/categories/x",
        "/categories/x/\n/zen",
    ],
    *["?next=/categories/paint/", "/～", "/\U0001f600", "/categories/décor/ÉCLAT"],
]
URLS = [*(SITE + path for path in PAGE_PATHS), None, "", "app://home", "HTTPS://SHOP/x"]
REGISTRATION_STEPS = [
    *[
        "pageview",
        "　Pageview\xa0",
        "user info\t",
        "user  info",
        "country dropdown",
        None,
    ],
    *[
        "existing customer",
        "Existing Customer",
        "registration complete",
        "registration_complete",
    ],
]
TRAFFIC_SOURCES = ["finder", "Finder", "direct", "unknown", "it's ${x}", "", None]
TRAFFIC_MEDIUMS = ["cpc", "CPC", "cpc\n", "organic", "email", "none", "unknown", None]
EDGE_CASE_CHANNEL_RULES = [
    ("^cpc$", "finder", "Paid Search"),
    ("^email$", "^$", None),
    (None, ".*", "Never"),
    ("", r"it's \$\{x[}$]", "Quoted \\ ${label}"),
]
EDGE_CASE_BRANDS = [
    (3, "a.c+", "Literal"),
    (4, "acme-drill", "Shadowed"),
    (0, "éclat", "Éclat"),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "[]",
    "{}",
    '{"event_name": "cut',
    '{"event_name": 5}',
]


def generate_edge_case_events(seed: int = 7, count: int = 1_500) -> list[dict]:
    rng = Random(seed)
    events = [_generate_edge_case_event(rng) for _ in range(count)]
    for original in rng.sample(events, count // 8):
        shards = [
            original["shard"],
            original["shard"],
            f"intraday_{original['shard']}",
            "20260401",
        ]
        events += [
            {**original, "shard": rng.choice(shards)} for _ in range(rng.randint(1, 2))
        ]
    rng.shuffle(events)
    return events


def generate_edge_case_export_lines(events: list[dict], seed: int = 7) -> list[tuple]:
    rng = Random(seed)
    exported_events = rng.sample(events, 40) + [
        _generate_edge_case_event(rng) for _ in range(40)
    ]
    exported_events += exported_events[::4] + [
        {**original, "event_params": bag(value=1.5)}
        for original in exported_events[::3]
    ]
    lines = [
        make_export_line(line_id, row, rng.randrange(3))
        for line_id, row in enumerate(exported_events)
    ]
    malformed_payloads = enumerate(MALFORMED_PAYLOADS * 2, len(lines))
    return lines + [
        (line_id, *rng.choice(lines)[1:3], payload)
        for line_id, payload in malformed_payloads
    ]


def generate_long_sessions(seed: int = 1) -> list[dict]:
    """Generate overlapping sessions of up to 600 events.

    Events arrive in bursts or spread over weeks, and some sessions start near the Unix epoch.
    """
    rng, events = Random(seed), []
    event_names = [*SHOPPING_EVENTS, "page_view", "screen_view"]
    for session_id in range(14):
        weights = [rng.random() ** 4 for _ in event_names]
        gaps = [0, 0, 1, SECOND - 1, SECOND, 20 * SECOND, MINUTE] + [HOUR, DAY] * (
            session_id % 2
        )
        offset_micros = rng.choice([0, -START - HOUR])
        for event_name in rng.choices(
            event_names, weights, k=rng.choice([8, 30, 80, 600])
        ):
            offset_micros += rng.choice(gaps)
            event_kwargs = {
                "path": f"/{rng.randrange(4)}",
                "order": f"T{rng.randrange(300)}",
                "traffic": ("finder", rng.choice(TRAFFIC_MEDIUMS)),
                "value": float(rng.randrange(50)),
                "search_term": rng.choice("abc"),
            }
            events.append(
                event(
                    event_name,
                    f"u{session_id % 4}",
                    session_id,
                    offset_micros,
                    **event_kwargs,
                )
            )
    return events


def write_edge_case_shop(data_dir: Path, seed: int = 7, **table_overrides) -> str:
    events = generate_edge_case_events(seed)
    edge_case_tables = {
        "web_events": events,
        "export_lines": generate_edge_case_export_lines(events, seed),
        "channel_mapping": RULE_TABLES["channel_mapping"] + EDGE_CASE_CHANNEL_RULES,
        "brand_rules": RULE_TABLES["brand_rules"] + EDGE_CASE_BRANDS,
    }
    return write_shop(data_dir, **edge_case_tables | table_overrides)


def _generate_edge_case_event(rng: Random) -> dict:
    choice = rng.choice
    days = [date.fromisoformat(day) for day in EVENT_DATES.split()]
    if rng.random() < 1 / 3:
        user, session_id, day = "hot", 1, choice(days)
    else:
        # Concatenating user and session ID collides: ("1", 23) and ("12", 3) both give "123".
        user = choice([*"abcdefgh", "1", "12", "", None])
        session_id = choice([3, 23, 7, -1, None])
        day = (
            Random(f"{user}{session_id}").choice(days)
            if rng.random() < 0.9
            else choice(days)
        )
    offset_micros = (
        date_to_micros(day)
        - START
        + choice([22, 23, 23, 47]) * HOUR
        + choice(TIMESTAMP_OFFSETS)
        + choice(TIMESTAMP_OFFSETS)
    )
    row = event(
        choice(EVENT_NAMES),
        user,
        choice([session_id] * 20 + [str(session_id)]),
        offset_micros,
        traffic=(
            choice(TRAFFIC_SOURCES),
            choice(TRAFFIC_MEDIUMS),
            choice(["spring", "unknown", None]),
        ),
        order=choice([f"T{rng.randrange(25)}"] * 4 + ["", "(not set)", None, None]),
        host=choice([HOST] * 20 + [HOST.upper(), "", None]),
        page_location=choice(URLS),
        page_title=choice(["Home", "(not set)", None]),
        market_id=choice(["US", "us", "(not set)", "", None]),
        priority_region=choice(["East", None]),
        logged_in_status=choice(["true", "false", None, None, None]),
        session_engaged=choice(["1", "0", "0", 1, None, None]),
        value=choice([19.99, 0.125, -2.005, 0.0, 20, None]),
        engagement_time_msec=choice([0, 1_500, 60_000, "12", None]),
        search_term=choice(["Saw", " saw\xa0", "hand\t saw", "clé", "　", None]),
        registration_step=choice(REGISTRATION_STEPS),
        registration_existing_cust=choice(
            ["customer - true", " Customer - False", "", None]
        ),
    )
    row["user_id"] = choice([None] * 200 + ["", "a", "account-1", "account-2"])
    row["items"] = [
        _generate_edge_case_item(rng) for _ in range(choice([0, 1, 1, 2, 4]))
    ]
    extra_params = [
        None,
        {"key": None},
        {"key": "market_id"},
        *bag(market_id="DE", value=5.0),
    ]
    row["event_params"] += rng.sample(extra_params, choice([0, 0, 0, 1, 3]))
    rng.shuffle(row["event_params"])
    edge_case_values = {
        "shard": [
            f"{micros_to_date(START + offset_micros + DAY):%Y%m%d}",
            "intraday_20260403",
            "20260230",
            "a=b/c",
            "",
        ],
        "event_date": [
            None,
            "20260230",
            "2026031T",
            "2026-3-1",
            "00000000",
            "202603011",
        ],
        "event_timestamp": [None],
        "event_params": [None, []],
        "device": [None, {"web_info": None}],
        "traffic_source": [None],
        "ecommerce": [None],
        "items": [None],
    }
    return row | {
        column: choice(values)
        for column, values in edge_case_values.items()
        if rng.random() < 0.03
    }


def _generate_edge_case_item(rng: Random) -> dict | None:
    choice = rng.choice
    params = bag(
        item_sku=choice([9, 10, 100, rng.randrange(30), rng.randrange(30), "77", None]),
        line_of_business=choice(["Retail", "Trade", "(not set)", None]),
        item_catalog=choice(["Main", "", None]),
    )
    item = {
        "item_category": choice(["Saws", "～", "\U0001f600", None]),
        "item_variant": choice(["Mini", None]),
        "price": choice([9.5, None]),
        "quantity": choice([2, 0, None]),
        "item_params": choice([params] * 8 + [params + bag(item_sku=999), None]),
    }
    return choice([item] * 15 + [None])
