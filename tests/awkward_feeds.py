"""Small edge-case feeds. All data is synthetic, including the malformed CSV.

Each feed is skewed, with about a third of its rows on one hot key. Values fall on band boundaries
and type limits, timestamps tie and cluster within minutes, and strings contain characters that
need special handling in CSV or partition paths.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.sources import feeds

CITIES = [
    None,
    "",
    " ",
    "Ashby",
    "ashby",
    " Ashby ",
    "New  Ashby",
    "New Ashby",
    "0412",
    "a/b=c",
    "50%2F",
    "x+y: z",
    'Say "hi", all',
    "Zo\u0308rven",
    "Zörven",
    "ヌポ𠀋",
    "..",
    "_under",
    "{a,b}*[c]?",
    "back\\slash",
    "NULL",
    "__HIVE_DEFAULT_PARTITION__",
    "Long/" * 90,
    "ยาว" * 120,
]
ONE_LINE_NAMES = [
    None,
    "",
    "  ",
    "Ann",
    " ANN ",
    "Émile",
    "éMILE",
    "NULL",
    "\\N",
    'O"Neil, Pat',
    "ends\\",
    "tab\there",
    "#hash",
    "\xa0Ann",
    "𠀋",
    "～",
    '"',
    'long "text", ' * 3000,
]
NAMES = [*ONE_LINE_NAMES, "two\nlines", "two\r\nlines", "return\r"]
AGES = [None, -1, 0, 29, 30, 49, 50, 120, 121, 2**31 - 1, -(2**31)]
SALARIES = [
    None,
    -5,
    0,
    1,
    39999,
    40000,
    69999,
    70000,
    1_000_000,
    1_000_001,
    2**40,
    2**63 - 1,
]
NUMBER_TEXTS = [
    "",
    " ",
    "29",
    " 30 ",
    "+049",
    "-7",
    "29.5",
    ".5",
    "5.",
    "4.5e4",
    "1e999",
    "NaN",
    "inf",
    "n/a",
    '"50"',
    '"48,500"',
    "\t7",
    "1d",
    "0x10",
    "٣",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
]
HEADERS = [
    "id,name,age,city,salary",
    'ID, Name,Age ,"City",SALARY',
    ",id,name,age,city,salary,",
    "city,id,salary,age,name,tier",
    "id,name,age,city,salary,salary",
    "id,years,town",
    '""',
    " ",
    'id,"two\nlines",age,city,salary,ÄGE',
]
FOLDERS = [
    "",
    "/",
    "raw/",
    "raw//deep/er/",
    "raw2/",
    "processed/city_statistics/",
    "processed/city_statistics/_temporary/0/",
    "processed/customers_processed_old/",
    "processed/customers_processed/",
    "processed/customers_processed/_delta_log/",
    *(
        f"processed/customers_processed/city={city}/year_month=2024-03/"
        for city in (
            "A%2fB",
            "A%2FB",
            "A+B%",
            "%2525%C3%A9",
            "__HIVE_DEFAULT_PARTITION__",
            "",
            "a\nb",
        )
    ),
]
# Daylight saving time starts at 02:00 on this date in several time zones.
START = datetime(2024, 3, 10, 1, 58)
DAYS = [
    date(2023, 12, 31),
    *(date(2024, 2, day) for day in (26, 27, 29)),
    date(2024, 3, 9),
    START.date(),
]


def write_feeds(folder: Path, seed: int | None) -> str:
    """Write all feeds to `folder`. If `seed` is None, the feeds are empty."""
    generator = _FeedGenerator(seed)
    rows_by_feed = {
        feeds.EXTRACT: generator.extract(),
        feeds.EXTRACT_V2: generator.extract_v2(),
        feeds.SNAPSHOTS: generator.snapshots(),
        feeds.CHANGES: generator.changes(),
        feeds.LINES: generator.lines(),
        feeds.UPLOADS: generator.uploads(),
        feeds.CATEGORY_RECORDS: generator.category_records(),
        feeds.LAKE_OBJECTS: generator.lake_objects(),
        feeds.CITIES: [
            ("Ashby", "North"),
            ("ASHBY", "South"),
            ("New Ashby", None),
            ("0412", ""),
        ],
        feeds.BAND_RULES: generator.band_rules(),
    }
    for feed, rows in rows_by_feed.items():
        schema = to_arrow_schema(StructType.fromDDL(feed.schema))
        records = (
            []
            if seed is None
            else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(pa.Table.from_pylist(records, schema), feed.path(str(folder)))
    return str(folder)


class _FeedGenerator(random.Random):
    def skewed(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def customer_id(self):
        return self.skewed(7, [None, -5, 2**63 - 1, *range(60)])

    def moment(self):
        seconds = self.choice([0, 1, 2, 59, 60, 61, 120, 121, 3600, 3720, 7200])
        return START + timedelta(days=self.skewed(0, [0, -25, -45]), seconds=seconds)

    def values(self):
        age = self.skewed(self.randrange(18, 80), AGES)
        salary = self.choice([self.choice(SALARIES), self.randrange(20, 90) * 1000])
        return self.skewed("Ann", NAMES), age, self.skewed("Ashby", CITIES), salary

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def extract(self):
        return self.with_copies(
            [(self.customer_id(), *self.values()) for _ in range(600)]
        )

    def extract_v2(self):
        tiers = [None, "", "gold", "GOLD"]
        days = [None, date(2015, 1, 1)]
        return self.with_copies(
            [
                (
                    self.customer_id(),
                    *self.values()[1:],
                    self.choice(tiers),
                    self.choice(days),
                )
                for _ in range(100)
            ]
        )

    def snapshots(self):
        defaults, rows = [self.values(), (None,) * 4], []
        for row_id in self.sample(range(1000), 500):
            day = self.skewed(DAYS[2], DAYS)
            landed_at = datetime(day.year, day.month, day.day) + timedelta(
                hours=self.choice([22, 24, 99])
            )
            rows.append(
                (
                    row_id,
                    self.customer_id(),
                    *self.skewed(self.values(), defaults),
                    day,
                    landed_at,
                )
            )
        return rows

    def changes(self):
        defaults = [self.values(), (None,) * 4]
        ops = ["insert", "update", "update", "delete", "DELETE"]
        return self.with_copies(
            [
                (
                    change_id,
                    self.skewed(7, range(30, 75)),
                    self.choice(ops),
                    *self.skewed(self.values(), defaults),
                    self.moment(),
                    self.moment(),
                )
                for change_id in self.sample(range(1000), 400)
            ]
        )

    def csv_field(self, text):
        text = text or ""
        if any(char in text for char in '",\r\n') or self.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text

    def csv_record(self, names):
        defaults = [str(self.customer_id()), "41", "52000"]
        id_text, age, salary = (
            self.skewed(self.choice(NUMBER_TEXTS), [text]) for text in defaults
        )
        name = self.csv_field(self.choice(names))
        city = self.csv_field(self.skewed("Ashby", CITIES))
        return ",".join(
            [id_text, name, age, city, salary, "surplus"][
                : self.choice([2, 5, 5, 5, 5, 6])
            ]
        )

    def lines(self):
        edge_cases = [
            "",
            "   ",
            "\t",
            ",,,,",
            HEADERS[0],
            '"id",name,age,city,salary',
            '5,"cut, her',
            '6,"a""',
        ]
        lines = self.with_copies(
            [self.csv_record(ONE_LINE_NAMES) for _ in range(400)] + edge_cases
        )
        return [(i, f"raw/{i // 300}.csv", line) for i, line in enumerate(lines)]

    def uploads(self):
        bodies = ["", "\ufeff", "\n\r\n", "\ufeff\n\nid\n1"]
        for _ in range(60):
            records = [
                self.skewed("", [self.csv_record(NAMES)])
                for _ in range(self.randrange(5))
            ]
            text = self.choice(["\n", "\r\n"]).join(
                [self.choice(HEADERS), *records, ""]
            )
            truncate_at = self.choice([None, None, -1, -9, 60])
            bodies.append(self.choice(["", "\ufeff"]) + text[:truncate_at])
        return [
            (
                upload_id,
                self.skewed("raw/a/customers.csv", [f"raw/{upload_id}/customers.csv"]),
                self.moment(),
                self.choice([None, len(body), len(body.encode()), 10**6]),
                body,
            )
            for upload_id, body in enumerate(self.with_copies(bodies[::-1]))
        ]

    def category_records(self):
        delays = [timedelta(hours=hours) for hours in (-3, 0, 24)] + [
            timedelta(1, microseconds=1)
        ]
        rows = []
        for record_id in range(500):
            event_time = self.moment() - timedelta(
                days=self.choice([0, 0, 1, 6, 7, 12, 99])
            )
            category = self.skewed(
                "food", [None, "", "Food", " food", *map(str, range(20))]
            )
            created_at = self.choice([None, *[event_time] * 9])
            landed_at = event_time + self.choice(delays)
            rows.append(
                (record_id, category, self.customer_id(), created_at, landed_at, None)
            )
        return self.with_copies(rows)

    def lake_objects(self):
        files = [
            "",
            "{}.parquet",
            "{}.parquet",
            "_{}.parquet",
            ".{}.parquet",
            "{}.csv",
            "{}.json",
        ]
        events = [
            "raw/{}.csv",
            "raw/{}.CSV",
            "processed/customers_processed/_delta_log/{}.json",
        ]
        objects = {}
        for i in range(700):
            template = self.skewed(
                self.choice(events), [self.choice(FOLDERS) + self.choice(files)]
            )
            key = template.format(i), self.skewed(
                "main", [f"lake-{n}" for n in range(40)]
            )
            size = self.choice([0, 5, 2**26 - 1, 2**26])
            objects[key] = size, self.moment(), self.choice([None, *"abc"])
        return [(*key, *metadata) for key, metadata in objects.items()]

    def band_rules(self):
        bounds = [None, -(2**63), -1, 0, 30, 30, 50, 40000, 40001, 2**63 - 1]
        return [
            (
                rule_id,
                self.choice("abcdef"),
                self.choice(["age", "salary", "Age"]),
                self.choice(bounds),
                self.choice(["x", "y", "z", ""]),
            )
            for rule_id in self.sample(range(100), 70)
        ]
