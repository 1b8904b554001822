"""Builders for shop test datasets. All names, IDs and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.model import SCHEMAS
from shoptrail.sources.inputs import table_path

VIEW, ADD, BUY, SHOW, CLICK = 1, 2, 3, 4, 5
EVENT_TYPES = list(
    enumerate(
        ["Page View", "Add to Cart", "Purchase", "Ad Impression", "Ad Click"],
        start=VIEW,
    )
)
EVENTS_HEADER = "visit_id,cookie_id,page_id,event_type,event_time"

Tables = dict[str, list[tuple]]


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; `schema` is a table name or a DDL string."""
    resolved_schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, resolved_schema), resolved_schema
    )


def write_table(path: Path | str, table: str, rows: list[tuple]) -> None:
    """Write rows of one table as a Parquet file."""
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), path)


def write_shop(data_dir: Path, tables: Tables) -> str:
    """Write all tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_table(table_path(str(data_dir), table), table, tables.get(table, []))
    return str(data_dir)


def make_visit_events(
    visit_id: str | None, cookie_id: str | None, start: str, *steps: tuple[int, int]
) -> list[tuple]:
    """Build one event per (page, event type) step, a minute apart and with no ingestion delay."""
    times = (
        datetime.fromisoformat(start) + timedelta(minutes=minute)
        for minute in range(len(steps))
    )
    return [
        (visit_id, cookie_id, page, event_type, time, time)
        for (page, event_type), time in zip(steps, times)
    ]


def make_csv_rows(file_name: str, feed: str, *lines: str) -> list[tuple]:
    """Build one (file_name, line_no, feed, line) row per line of a CSV file."""
    return [
        (file_name, line_no, feed, line) for line_no, line in enumerate(lines, start=1)
    ]


def small_shop() -> Tables:
    """Return a 38-event dataset whose expected results were calculated by hand."""
    (
        home,
        listing,
        rye,
        spelt,
        bagel,
        saffron,
        vanilla,
        fig,
        plum,
        quince,
        pear,
        checkout,
        confirmation,
    ) = range(1, 14)
    products_by_category = {
        "Bread": ["Rye", "Spelt", "Bagel"],
        "Spice": ["Saffron", "Vanilla"],
        "Fruit": ["Fig", "Plum", "Quince", "Pear"],
    }
    products = [
        (name, category)
        for category, names in products_by_category.items()
        for name in names
    ]
    non_product_pages = {
        home: "Start",
        listing: "Shelf",
        checkout: "Till",
        confirmation: "Receipt",
    }
    campaigns = [
        (1, (1, 2, 3), "Bread Weeks", date(2020, 1, 1), date(2020, 1, 14)),
        (2, (4, 5), "Spice Days", date(2020, 1, 15), date(2020, 1, 28)),
        (3, (6, 7, 8), "Fruit Season", date(2020, 2, 1), date(2020, 3, 31)),
    ]

    def view_and_add(page: int) -> list[tuple[int, int]]:
        return [(page, VIEW), (page, ADD)]

    ad_click_steps = [(home, VIEW), (home, SHOW), (home, CLICK)]
    repeated_add_steps = [*view_and_add(saffron), (saffron, ADD), (saffron, ADD)]
    purchase_steps = [(checkout, VIEW), (confirmation, BUY)]
    return {
        "event_types": EVENT_TYPES,
        "pages": [(page, name, None, None) for page, name in non_product_pages.items()]
        + [
            (product_id + 2, name, category, product_id)
            for product_id, (name, category) in enumerate(products, start=1)
        ],
        "campaigns": [
            (campaign_id, product_id, *rest)
            for campaign_id, product_ids, *rest in campaigns
            for product_id in product_ids
        ],
        "users": [
            (user, f"c{cookie}", date(2020, 1, 1))
            for cookie, user in enumerate([1, 1, 2, 3, 4], start=1)
        ],
        "events": [
            *make_visit_events(
                "v1",
                "c1",
                "2020-01-05 10:00",
                *ad_click_steps,
                *view_and_add(bagel),
                *view_and_add(rye),
                *purchase_steps,
            ),
            *make_visit_events(
                "v2",
                "c2",
                "2020-01-14 09:00",
                *view_and_add(rye),
                *view_and_add(quince),
                (checkout, VIEW),
            ),
            *make_visit_events(
                "v3",
                "c3",
                "2020-01-15 00:00",
                *repeated_add_steps,
                (checkout, VIEW),
                *purchase_steps,
            ),
            *make_visit_events(
                "v4",
                "c3",
                "2020-01-20 12:00",
                (home, SHOW),
                (vanilla, ADD),
                *purchase_steps,
            ),
            *make_visit_events(
                "v5",
                "c4",
                "2020-02-10 08:00",
                (home, SHOW),
                (listing, SHOW),
                (listing, CLICK),
                *view_and_add(plum),
                *purchase_steps,
            ),
            *make_visit_events("v6", "c4", "2020-03-01 08:00", (pear, VIEW)),
            *make_visit_events(
                "v7", "stranger", "2020-01-30 12:00", *view_and_add(quince)
            ),
            *make_visit_events(
                "v8", "c1", "2021-01-05 10:00", (99, VIEW), (fig, 9), (spelt, VIEW)
            ),
        ],
    }


# Timestamps at campaign, month and daylight-saving boundaries, and gaps at the boundary of every time threshold.
_BOUNDARY_TIMES = [
    "2024-01-10 00:00",
    "2024-01-20 00:00",
    "2024-01-31 23:58",
    "2024-02-29 00:00",
    "2024-03-10 01:45",
    "2024-03-10 02:30",
    "2024-03-31 23:50",
    "2024-09-20 12:00",
    "2024-10-31 23:55",
    "2024-11-03 01:30",
    "2024-12-31 23:59",
    "2025-01-15 08:00",
]
_GAP_SECONDS = [
    0,
    0,
    0.000001,
    1,
    1,
    2.5,
    7,
    7,
    20,
    59.999999,
    60,
    300,
    300.000001,
    1800,
    1800.000001,
]
_WEEK = timedelta(hours=168)
_TIME_OFFSETS = [
    timedelta(0),
    _WEEK,
    _WEEK + timedelta.resolution,
    2 * _WEEK,
    2 * _WEEK + timedelta.resolution,
    timedelta(3),
]


def _edge_case_events(rng: random.Random, cookies: list[str]) -> list[tuple]:
    pages = [*range(1, 14), 1, 3, 4, 12, 12, 99, -1]
    event_types = [*[VIEW] * 6, *[ADD] * 3, BUY, SHOW, CLICK, 6, 7, 8, 42]
    events = []
    for visit_id in ["", " ", "V1", *(f"v{number}" for number in range(170))]:
        cookie = rng.choice(cookies)
        page = rng.choice(pages)
        time = datetime.fromisoformat(rng.choice(_BOUNDARY_TIMES)) + rng.choice(
            _TIME_OFFSETS
        )
        for _ in range(rng.choice([1, 1, 2, 4, 8, 14, 25])):
            page = rng.choice([page, rng.choice(pages)])
            events.append(
                (
                    visit_id,
                    cookie if rng.random() < 0.9 else rng.choice(cookies),
                    page,
                    rng.choice(event_types),
                    time,
                )
            )
            time += timedelta(seconds=rng.choice(_GAP_SECONDS))
    time = datetime(2024, 3, 10, 1, 50)
    for _ in range(len(events) // 2):
        events.append(
            ("crawl", "robot", rng.choice(pages), rng.choice(event_types), time)
        )
        time += timedelta(seconds=rng.choice([0, 0.25, 0.5, 1] * 30 + _GAP_SECONDS))

    received_events = []
    for event in events:
        event_with_nulls = tuple(
            None if rng.random() < 0.03 else value for value in event
        )
        for _ in range(rng.choice([1] * 12 + [2, 3])):
            delay = rng.choice(
                [0, 0, 1, 1, 1, -30, 60, 60.000001, 3600, 3601, 86400, 86401, 9_000_000]
            )
            received_events.append(
                (*event_with_nulls, event[-1] + timedelta(seconds=delay))
            )
    return sorted(received_events, key=lambda row: row[-1])


def _edge_case_delivery(events: list[tuple]) -> Tables:
    ts = "01-02-2025 10:00:00"
    redelivered_lines = [
        ",".join(["NULL" if value is None else str(value) for value in row[:4]])
        + f",{row[4]:%d-%m-%Y %H:%M:%S}"
        for row in events[::40]
        if row[4]
    ]
    edge_case_lines = [
        f'"a","c1","3","2","{ts}.250"\r',
        f'"say ""hi"", ok",c1,3,2,{ts}',
        f'"NULL","",NULL,,{ts}',
        "a,c1,3,3,",
        f" a , c1,3,1,{ts}",
        f"a,c1, 3,1,{ts}",
        f"a,c1,3,-1,{ts}",
        f"a,c1,{'9' * 18},1,{ts}",
        f"a,c1,{'9' * 19},1,{ts}",
        f"a,c1,\N{ARABIC-INDIC DIGIT THREE},1,{ts}",
        f"a,c1,1E+02,x,{ts}",
        "a,c1,3,1,29-02-2023 10:00:00",
        "a,c1,3,1,29-02-2024 24:00:00",
        "a,c1,3,1,10-03-2024 02:30:00",
        "a,c1,3,1,01-02-2025",
        f"a,c1,3,1,{ts}.5",
        "a,c1,3,1,01-01-0000 00:00:00",
        "a,c1,3,1,31-12-2016 23:59:60",
        f"a,c1,3,1,{ts}\r\r",
        f"a\rb,c1,3,1,{ts}",
        f'a"b,c1,3,1,{ts}',
        f'"a"b,c1,3,1,{ts}',
        f'"a,c1,3,1,{ts}',
        f"a,c1,3,1,{ts},",
        "a,c1,3,1",
        "",
        "\r",
        " ",
        ",,,,",
        '"",,,,""',
        EVENTS_HEADER,
        f"#a,c\\1,3,1,{ts}",
        f"\N{BYTE ORDER MARK}a,c1,3,1,{ts}",
        '"' + 'long, ""text"" ' * 4_000 + f'",c1,4,2,{ts}',
    ]
    return {
        "csv_lines": [
            *make_csv_rows(
                "events a+b%20=é.csv",
                "events",
                f"\N{BYTE ORDER MARK}{EVENTS_HEADER}\r",
                *edge_case_lines,
            ),
            *make_csv_rows(
                "_events.csv",
                "events",
                EVENTS_HEADER,
                *redelivered_lines,
                *edge_case_lines[:3],
            ),
            *make_csv_rows("only_header.csv", "events", EVENTS_HEADER),
            *make_csv_rows(
                "data_first.csv",
                "events",
                f"b,c1,3,2,{ts}",
                f"b,c2,4,2,{ts}",
                f"b,c2,13,3,{ts}",
            ),
            ("gaps.csv", 4, "events", f"g,c1,5,2,{ts}"),
            ("gaps.csv", 9_000_000, "events", f"g,c1,6,2,{ts}"),
            *make_csv_rows(
                "users_b.csv",
                "users",
                "user_id,cookie_id,start_date",
                "1,c1,05-05-2024",
                "2,c2,",
                "900,c1,NULL",
                "900,new,01-02-2025",
                "900,new,02-02-2025",
                ",c3,01-01-2024",
                "3,,01-01-2024",
                "guest,c3,",
                "4,c4,31-04-2024",
                "4,c4,1-4-2024",
            ),
            *make_csv_rows(
                "users_B.csv",
                "users",
                "user,cookie,since",
                "1,c1,06-06-2024",
                "2,c2,07-07-2024",
                "5,c5,08-08-2024",
            ),
        ],
        "lookup_csv_lines": [
            *make_csv_rows(
                "types.csv",
                "event_types",
                "event_type,event_name",
                "1,Page View",
                "2,Add to Cart",
                "2,Add to Cart",
                "3,Purchase",
                "4,",
                ",Purchase",
                "x,Ad Click",
            ),
            *make_csv_rows(
                "pages.csv",
                "pages",
                "page_id,page_name,product_category,product_id",
                "1,Start,NULL,NULL\r",
                "3,Old,Tea,1",
                "3,Sencha,Tea,1",
                "4,,Tea,2",
                '5,"Say ""cheese"", twice","NULL",3',
                "13,Receipt,,",
                "50,New,Tea,50",
                ",Keyless,Tea,51",
                "6,Short",
                "7,Bad,Tea,4.0",
            ),
            *make_csv_rows(
                "campaigns.csv",
                "campaigns",
                "campaign_id,products,campaign_name,start_date,end_date",
                '1,1,"Two, for one",01-01-2025,01-03-2025',
                "2,1,Backwards,01-03-2025,01-01-2025",
                ",2,Nameless,01-01-2025,01-03-2025",
                "3,,,01-01-2025,",
                "4,1,Bad,2025-01-01,01-03-2025",
            ),
        ],
    }


def _edge_case_import(rng: random.Random) -> list[tuple]:
    null_values = [None, "", "  ", "NULL", " NULL "]
    event_names = [
        "Page View",
        " page view",
        "PAGE\tVIEW",
        "Page\N{NO-BREAK SPACE}View",
        "AddToCart ",
        "Pagev iew",
        "\t",
    ]
    event_names += ["Purchased", " purchased", "Ad Clic\N{KELVIN SIGN}", "null"]
    times = [
        "01-02-2024 10:00:00",
        " 01-02-2024 10:00:00.000 ",
        "10-03-2024 02:30:00.125",
    ] * 4
    times += ["01-02-2024", "30-02-2024 10:00:00", "01-02-2024 10:00:00\n", "########"]
    pages = ["3", " 003", "-1", "1.0", "9" * 19]
    columns = [
        ["a", " a", "A", "b\t"] * 3,
        ["c1", "c1 ", "unknown"],
        pages,
        event_names,
        times,
    ]
    return [
        tuple(rng.choice(values + null_values) for values in columns)
        for _ in range(500)
    ]


def edge_case_shop(seed: int = 0) -> Tables:
    """Generate a random dataset with nulls, duplicates, ties, boundary timestamps and malformed lines.

    The data is skewed: one visit accounts for a third of the events.
    """
    rng = random.Random(seed)
    cookies = [
        "",
        "C1",
        "c1 ",
        "robot",
        "x" * 300,
        *(f"c{number}" for number in range(25)),
    ]
    dates = [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 3, 15),
        date(2024, 11, 30),
    ]
    users = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *cookies[:-3]]),
            rng.choice(dates),
        )
        for _ in range(45)
    ]
    linked_users = rng.sample(range(100, 130), 30)
    users += [
        (user, f"link{index + offset}", dates[1])
        for index, user in enumerate(linked_users)
        for offset in (0, 1)
    ]
    users += [
        (1, "c1", None),
        (2, "c2", dates[2]),
        (-7, "robot", dates[1]),
        (77, None, None),
        *users[:6],
    ]
    profile_values = [None, "", " ", "Île", " île ", "ÎLE", "unknown", "North"]
    events = _edge_case_events(rng, cookies)
    return {
        "events": events,
        "users": users,
        "profiles": [
            (user, *(rng.choice(profile_values) for _ in range(4)))
            for user in range(-7, 33)
        ],
        "event_types": [
            *EVENT_TYPES,
            (6, "Page View"),
            (7, "purchase"),
            (8, "Site Search"),
            (9, "Unused"),
        ],
        "pages": [
            (1, "Start", None, None),
            (2, "Tea", None, None),
            (3, "Sencha", "Tea", 1),
            (4, "Sencha", "Gifts", 2),
            (5, "sencha", "tea", 3),
            (6, "", "", 4),
            (7, "Oolong, aged", None, 4),
            (8, "Aisle", "Tea", None),
            (9, "\N{TEACUP WITHOUT HANDLE}", "Gifts", 5),
            (10, "\N{FULLWIDTH LATIN CAPITAL LETTER T}", "Gifts", 6),
            (11, "Start > Tea", "Tea", 7),
            (12, "Till", "Gifts", 8),
            (13, "Receipt", None, None),
            *((page, f"Unseen {page}", "Rare", page) for page in range(20, 26)),
        ],
        "campaigns": [
            (5, 1, "Winter", date(2024, 1, 10), date(2024, 1, 20)),
            (5, 2, "Also winter", date(2024, 1, 10), date(2024, 2, 7)),
            (4, 1, "WINTER", date(2024, 1, 20), date(2024, 1, 27)),
            (6, 4, "Leap day", date(2024, 2, 29), date(2024, 2, 29)),
            (3, 3, "Backwards", date(2024, 3, 31), date(2024, 3, 1)),
            (7, 4, "Spring", date(2024, 3, 10), date(2024, 4, 7)),
            (7, 404, "Spring", date(2024, 3, 10), date(2024, 4, 7)),
            (9, 5, "Until further notice", date(2024, 11, 3), date(9999, 12, 31)),
        ],
        "staged_events": _edge_case_import(rng),
        **_edge_case_delivery(events),
    }
