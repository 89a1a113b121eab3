"""Generate a small test warehouse with a high rate of edge cases.

All data is synthetic, including the malformed records. Values are sampled from short lists so
that ties, duplicates, nulls and boundary values are frequent, and one hot subscriber key accounts
for over a third of the rows. In the large tables, a quarter of the rows duplicate a single row.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_table

SUBSCRIBER_IDS = ["fleet"] * 11 + [
    None,
    "",
    "a0",
    "A0",
    " a0",
    "b1",
    "c4",
    "d7",
    "e9",
    "用户f",
] * 2
GUESSED_SUBSCRIBER_IDS = ["fleet", "g0", "h5", "h5", "", None]
STATIONS = [
    "A",
    "A",
    "B",
    "B",
    "C",
    "D",
    "E",
    "F",
    "a",
    "",
    "站",
    "😀",
    "￮",
    "unlisted",
    None,
]
SECTORS = ["1", "1", "2", "3", "11", "01", "", None]
SITES = ["big.test"] * 4 + ["Big.test", "b.test", "c.test", "站.test", "", None]
URL_TYPES = ["news", "news", "video", "unknown", "", None]
URLS = [
    "http://a.test/x",
    '"quoted"',
    'a"b',
    "a\\",
    "t\tab",
    "l\nf",
    "c\r\nr",
    " # ",
    "",
    None,
]
BYTES = [None, 0, -1, 7, 1000, 2**33]
CATEGORY_NAMES = ["住宅区", " 住宅区 ", "写字楼", "学校", "\t学校", "未知", "", None]
ADDRESSES = ["人民路1号小区", " 人民路", 'a, "b"', "two\nlines", "NULL", "", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2016-07-26",
    "2016-07-26T10:00:00",
    "2016-07-26 10:00:00 ",
    "2016-07-26 10:00:00\n",
    "2016-07-26 24:00:00",
    "2016-07-26 23:59:60",
    "2016-02-30 10:00:00",
    "2016-7-26 10:00:00",
    "0000-00-00 00:00:00",
]
# Timestamps in a DST gap or overlap in some time zones, and one before the Unix epoch.
EDGE_CASE_TIMESTAMPS = [
    "2016-03-13 02:30:00",
    "2016-11-06 01:30:00",
    "1969-12-31 23:59:59",
]
SECONDS = [
    0,
    0,
    1,
    299,
    300,
    301,
    600,
    1800,
    3600,
    7200,
    14401,
    32400,
    43200,
    61199,
    79200,
    86399,
]
NUMBERS = [
    "1",
    "+2",
    "-3",
    "007",
    "",
    "",
    "1.5",
    " 1",
    "1e3",
    "NULL",
    "\\N",
    "x",
    str(2**63),
]
MANIFEST = [
    "datelabel=20160726/loadstamp=12",
    "  dl=20160725/ls=06 ",
    "datelabel=20160726/loadstamp=12",
    "datelabel=20160728/loadstamp=6",
    "datelabel=20160728/loadstamp=06/feed=b",
    "datelabel=a=b/loadstamp=00",
    "datelabel=/loadstamp=00",
    "datelabel=20990101/loadstamp=00",
    "20160726/12",
    "datelabel=20160726",
    "  ",
    "",
]


def write_edge_case_warehouse(folder: Path, seed: int = 1) -> None:
    """Write all tables to ``folder``."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "signals": rng.with_repeats([rng.signal(SUBSCRIBER_IDS) for _ in range(900)]),
        "guess_signals": rng.with_repeats(
            [rng.signal(GUESSED_SUBSCRIBER_IDS) for _ in range(150)]
        ),
        "flows": rng.with_repeats([rng.flow() for _ in range(500)]),
        "cohort": [
            (key,)
            for key in ["fleet", "fleet", "a0", "b1", "b1", "b1", "", None, "gone"]
        ],
        "subscriber_labels": rng.with_repeats(rng.labels()),
        "stations": [rng.station(dim_seq) for dim_seq in rng.sample(range(-5, 90), 30)],
        "categories": [
            (1, 1, "住宅区"),
            (2, 10, "写字楼"),
            (3, 10**12, "学校"),
            (4, -100, "学校"),
            (15, 1000, None),
            (16, None, ""),
        ],
        "station_geo": rng.with_repeats([rng.measurement() for _ in range(60)]),
        "station_addr": [(rng.site(), rng.choice(ADDRESSES)) for _ in range(25)],
        "station_category": [
            (
                rng.site(),
                "",
                None,
                "ok",
                rng.choice(ADDRESSES),
                rng.choice(CATEGORY_NAMES),
            )
            for _ in range(20)
        ],
        "inbox_records": [(index, *record) for index, record in enumerate(rng.inbox())],
        "manifest_lines": list(enumerate(MANIFEST, 1)),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)


class _RandomDataGenerator(random.Random):
    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)

    def moment(self) -> datetime:
        return datetime(2016, 7, 24) + timedelta(
            self.randrange(9), self.choice(SECONDS)
        )

    def time(self, timestamp: datetime) -> str | None:
        return (
            self.choice(INVALID_TIMESTAMPS) if self.random() < 0.08 else str(timestamp)
        )

    def load(self) -> tuple[str, str]:
        datelabel = self.choice(
            ["20160721", "20160725", "20160726", "20160728", "a=b", ""]
        )
        return datelabel, self.choice(["00", "06", "6", "12", "12"])

    def site(self) -> int | None:
        return self.choice([*range(12), None])

    def signal(self, subscriber_ids: list) -> tuple:
        start_time = (
            self.choice(EDGE_CASE_TIMESTAMPS)
            if self.random() < 0.01
            else self.time(self.moment())
        )
        partition_values = [
            None if self.random() < 0.05 else value for value in self.load()
        ]
        location = self.choice(STATIONS), self.choice(SECTORS)
        return (
            self.choice(subscriber_ids),
            start_time,
            *location,
            self.choice(["0", "", None]),
            *partition_values,
        )

    def flow(self) -> tuple:
        start = self.moment()
        end = start + timedelta(
            seconds=self.choice([-5, 0, 1, 1799, 1800, 3599, 3600, 9000])
        )
        end += timedelta(days=self.random() < 0.01)
        url_fields = (
            self.choice(URLS),
            self.choice(URL_TYPES),
            self.choice(SITES),
            self.choice(SITES),
        )
        subscriber_id = self.choice(SUBSCRIBER_IDS + GUESSED_SUBSCRIBER_IDS)
        byte_counts = self.choices(BYTES, k=2)
        return (
            subscriber_id,
            self.time(start),
            self.time(end),
            *url_fields,
            *byte_counts,
            *self.load(),
        )

    def labels(self) -> list:
        subscribers = [
            ("fleet", "男", 3, "placeholder"),
            ("a0", "女", 2, None),
            ("a0", None, None, ""),
            ("A0", None, None, ""),
            ("b1", "男", 3, "placeholder"),
            ("b1", "女", 3, "own"),
            ("c4", "女", 1, "placeholder"),
            ("c4", "女", 7, "passed on"),
            ("d7", "男", 5, "passed on"),
            ("", "", 9, None),
            (None, "男", 4, "own"),
        ]
        chained_subscribers = [
            (f"k{n * 7 % 30}", "男", 2, f"link{n + offset}")
            for n in range(30)
            for offset in (0, 1)
        ]
        return subscribers + chained_subscribers

    def station(self, dim_seq: int) -> tuple:
        bs_id = self.choice([name for name in STATIONS if name != "unlisted"])
        sector = self.choice([f"{bs_id}_1", f"{bs_id}_2", f"{bs_id}_11", "", None])
        return (
            dim_seq,
            bs_id,
            sector,
            self.choice([1, 1, 2, 3, 4, 9, 15, 16, None, None]),
        )

    def measurement(self) -> tuple:
        longitude = self.choice(
            [126.5, 126.5, 126.6, 126.9, 179.9, 0.0, 30.2, 181.0, None]
        )
        latitude = self.choice([30.1, 30.2, 30.3, 89.9, 0.0, 126.5, None])
        bsid = self.choice([*STATIONS, "new", "newer"])
        return self.site(), self.choice(SECTORS), bsid, longitude, latitude

    def inbox(self) -> list:
        texts = [
            "x",
            "",
            " ",
            "NULL",
            "\\N",
            'a"b',
            'a""b',
            '"',
            "\\",
            "#x",
            "a,b",
            "a\tb",
            "中文",
        ]
        # Only the comma-separated layouts have line breaks inside records.
        free_text = [*texts, "two\nlines", "cr\r\nlf", "\n"]
        numbers = NUMBERS + ["5"] * 12
        field_generators = {
            "flow_totals": lambda: self.choices(texts, k=7)
            + self.choices(numbers, k=2),
            "signals": lambda: [
                (field or "").strip("\n") for field in self.signal(SUBSCRIBER_IDS)
            ],
            "subscriber_labels": lambda: [
                *self.choices(texts, k=2),
                self.choice(numbers),
                "NULL",
            ],
            "station_geo": lambda: self.choices(numbers, k=5),
            "station_addr": lambda: [self.choice(numbers), self.choice(free_text)],
            "station_category": lambda: [
                self.choice(numbers),
                *self.choices(free_text, k=5),
            ],
            "another_layout": lambda: ["x"] * 12,
        }
        file_names = [
            "one.txt",
            "one.txt",
            "two + 2%41.txt",
            "_three[3]=.txt",
            "{四}.txt",
        ]
        return [
            (
                layout,
                self.choice(file_names),
                self.record(generate_fields(), "," if "station" in layout else "\t"),
            )
            for layout, generate_fields in field_generators.items()
            for _ in range(120)
        ] + [("flow_totals", "blank.txt", "")]

    def record(self, fields: list[str], separator: str) -> str:
        num_fields = self.choice(
            [len(fields)] * 8 + [0, 1, 2, len(fields) + 1, len(fields) + 2]
        )

        def format_field(field: str) -> str:
            needs_quotes = field.startswith('"') or separator in field or "\n" in field
            quoted = '"' + field.replace('"', '""') + '"'
            return quoted if needs_quotes or self.random() < 0.15 else field

        return separator.join(map(format_field, [*fields, "", "surplus"][:num_fields]))
