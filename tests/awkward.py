"""A small test dataset covering combinations of edge-case values.

All data is synthetic, including the malformed lines. Values are sampled from short lists to
produce duplicate keys, nulls in every column and version ties.
"""

import random
from datetime import date, datetime, timedelta

from caseload import indicators, schemas

COUNTRY_NAMES = [
    *["Austria", "Gabrenia", "Gabrenia", "Norland"] * 4,
    "norland",
    " Norland ",
    "Norlund",
    "Norrland",
    "Norand",
    'Isle "Old", The',
    "Back\\slash, Isle",
    "#Hash",
    "Şøž 東島 😀",
    "Şøž 東島",
    "～Tilde",
    "GBR",
    "null",
    " ",
    None,
]
COUNTRY_CODES = ["GBR", "GBR", "AUT", "NOR", "gbr", None]
SOURCES = ["bulletin"] * 5 + ['press "evening", late', " padded ", "ends in \\", None]
CONTINENTS = ["Europe"] * 6 + ["Asia", "Africa", "europe", "Europe ", None]
BAD_DATES = [
    "2021-02-29",
    "7/9/2020",
    "pending",
    "2020-10-5",
    "2020-10-25 ",
    "0000-01-01",
    None,
]
BAD_WEEKS = ["2021-W3", "2020-W99", "2021-W53", "2020-45", None]
BAD_COUNTS = ["0", "812.0", "1,204", "<50", "n/a", " 7", "-3", "1234567890123", None]
RAW_FIELD_VALUES = [
    *[
        "",
        "",
        "12",
        "-7",
        "+5",
        "007",
        "12.0",
        "3,5",
        "1e3",
        "1e",
        ".5",
        " 4",
        "NaN",
        "2d",
    ],
    "0x1p3",
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "2020-10-25",
        "2020-02-30",
        "2020-1-5",
        "٣",
    ],
    *["Europe", "deaths", 'say "hi"', '"', "a\\b", "tab\there", "東"],
]
POPULATION_CELLS = [
    "14.4 ",
    "16.9 p",
    " 3.25 ep",
    "7",
    "-1.5 ",
    ": ",
    ": c",
    "1e2 ",
    "5.",
    "x",
]
DELIVERY_TIMES = [datetime(2021, 3, 9), datetime(2021, 4, 1), datetime(2021, 4, 2)]


def _date_range(start: date, num_days: int) -> list[date]:
    return [start + timedelta(days=n) for n in range(num_days)]


OLD_DAYS = [
    *_date_range(date(2020, 12, 1), 62),
    *[date(2020, 10, 25)] * 4,
    date(2020, 10, 14),
]
NEW_DAYS = [*_date_range(date(2021, 2, 20), 22), date(2020, 12, 31), date(2021, 1, 1)]


def _format_iso_week(day: date) -> str:
    return "{}-W{:02d}".format(*day.isocalendar())


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.12):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def case(self, days: list[date]) -> tuple:
        return (
            self.pick(COUNTRY_NAMES),
            self.pick(COUNTRY_CODES),
            self.pick(CONTINENTS),
            self.mostly("100000", BAD_COUNTS),
            self.mostly(
                self.pick([indicators.CASES] * 2 + [indicators.DEATHS]), ["tests", None]
            ),
            self.mostly(
                self.random.randrange(40), [None, -90, -3, 0, 0, 900, 2**31 - 1]
            ),
            self.mostly(str(self.pick(days)), BAD_DATES),
            self.pick(["12.5", "0.00", "-1", "1e2", "unknown", None]),
            self.pick(SOURCES),
        )

    def hospital(self, days: list[date]) -> tuple:
        day = self.pick(days)
        valid_indicators = [
            *indicators.OCCUPANCY_MEASURES.values(),
            *indicators.WEEKLY_INDICATORS,
        ]
        edge_cases = [None, 0.0, -2.0, 0.25, float("nan"), float("inf"), float("-inf")]
        return (
            self.pick(COUNTRY_NAMES),
            self.mostly(
                self.pick(valid_indicators + valid_indicators[:1] * 3),
                ["daily icu occupancy", None],
            ),
            self.mostly(day, [None]),
            self.mostly(_format_iso_week(day), BAD_WEEKS),
            self.mostly(float(self.random.randrange(60)), edge_cases),
            self.pick(SOURCES),
            self.pick(["https://health.example/a,b", None]),
        )

    def testing(self) -> tuple:
        return (
            self.pick(COUNTRY_NAMES),
            self.pick(COUNTRY_CODES),
            self.mostly(_format_iso_week(self.pick(OLD_DAYS)), BAD_WEEKS),
            self.mostly(self.random.randrange(500), [None, -4]),
            self.mostly(str(self.random.randrange(9000)), BAD_COUNTS, 0.4),
            self.mostly(2_000_000_000, [None, 0, 17]),
            self.pick([0.1, 1e-7, 12345.678, None]),
            self.pick([2.5, -1.0, None]),
            self.pick(
                [
                    "Survey",
                    "2",
                    " 2.5 ",
                    "2d",
                    "NaN",
                    "Infinity",
                    "1e3",
                    "ü" * 5000,
                    None,
                ]
            ),
        )

    def updates(self, make_record, count: int) -> list[tuple]:
        timestamps = [
            datetime(2021, 3, 1) + timedelta(hours=hours)
            for hours in (0, 0, 5, 48, 96.5, 336, 456, 456.001, 672, 672, 900, 1000)
        ]
        ids = self.random.sample(range(10 * count), count)
        return self.repeated(
            [(id_, *make_record(NEW_DAYS), self.pick(timestamps)) for id_ in ids]
        )

    def population(self) -> tuple:
        age_band = self.mostly(
            self.pick(list(indicators.AGE_BANDS.values())), ["PC_Y65_MAX", ""]
        )
        geo_suffix = self.mostly(
            "," + self.pick(["GB", "AT", "NO", "XX"]), ["", ",", ", GB", ",GB,x"]
        )
        cells = [
            self.mostly(self.pick(POPULATION_CELLS), [None])
            for _ in schemas.POPULATION_YEARS
        ]
        return (self.mostly(age_band + geo_suffix or None, [None], 0.03), *cells)

    def lookup(self) -> tuple:
        return (
            self.pick(
                [
                    name
                    for name in COUNTRY_NAMES
                    if name not in ("norland", "Norlund", "Şøž 東島")
                ]
            ),
            self.pick(["GB", "AT", "NO", "ZZ", None]),
            self.pick(["GBR", "AUT", "ZZZ", None]),
            self.pick(CONTINENTS),
            self.pick([100_000, 100_000, 2_000_000_000, 0, -5, None]),
        )

    def csv_line(self, values: tuple) -> str:
        fields = [
            self.mostly("" if v is None else str(v)[:40], RAW_FIELD_VALUES, 0.06)
            for v in values
        ]
        fields = self.mostly(
            fields, [fields[:-1], fields[:2], [*fields, ""], [*fields, "x", "y"]]
        )
        return ",".join(
            (
                '"' + field.replace('"', '\\"') + '"'
                if '"' in field
                or "," in field
                or (field == "" and self.random.random() < 0.1)
                else field
            )
            for field in fields
        )

    def header(self, columns: list[str], delimiter: str) -> str | None:
        drifted_headers = [
            [name.upper() for name in columns],
            [f" {name}" for name in columns],
            columns[::-1],
            columns[:-1],
            [*columns, "remark", ""],
            ["area", columns[2], *columns[1:]],
        ]
        return self.mostly(
            delimiter.join(self.mostly(columns, drifted_headers, 0.6)), ["", None], 0.15
        )

    def file_text(self, dataset: str) -> list[str | None]:
        num_rows = self.pick([0, 1, 12, 40])
        if dataset == "population_by_age":
            columns = ["indic_de,geo\\time", "2017 ", "2018", " 2019 "]
            cells = self.pick(
                [
                    POPULATION_CELLS,
                    ["1", "-2", ""],
                    ["1", "2.5 ", ""],
                    ["1", "99999999999"],
                ]
            )
            rows = [
                [
                    self.population()[0] or "",
                    *self.random.choices(cells, k=self.pick([3, 3, 1, 5])),
                ]
                for _ in range(num_rows)
            ]
            return [self.header(columns, "\t"), *map("\t".join, rows)]
        make_record = {
            "cases_deaths": lambda: self.case(OLD_DAYS[:3]),
            "hospital_admissions": lambda: self.hospital(OLD_DAYS),
            "testing": self.testing,
            "country_lookup": lambda: (
                self.pick(["Norland", "New", None]),
                *self.lookup()[1:],
            ),
        }.get(dataset, self.lookup)
        columns = schemas.TABLES.get(dataset, schemas.COUNTRY_LOOKUP).names
        lines = [
            self.mostly(self.csv_line(make_record()), ["", " ", ","], 0.05)
            for _ in range(num_rows)
        ]
        return [self.header(columns, ","), *lines]

    def deliveries(self) -> tuple[list, list]:
        datasets = [*list(schemas.TABLES)[:5], "undefined: a/b"]
        contents = [(dataset, self.file_text(dataset)) for dataset in datasets * 9]
        duplicates = self.random.sample(contents, 12)
        contents += (
            duplicates
            + duplicates[:3]
            + [("testing", text) for _, text in duplicates[:4]]
        )
        contents += [(dataset, text[:1] + text[:0:-1]) for dataset, text in duplicates]
        files = []
        lines = [(-1, 1, "header of no file"), (-1, 2, "line of no file")]
        for file_id, (dataset, text) in enumerate(contents):
            folder = self.mostly(
                f"raw/{dataset}/", ["", f"raw/{dataset}x/", "RAW/"], 0.3
            )
            files.append(
                (file_id, dataset, f"{folder}{file_id}.csv", self.pick(DELIVERY_TIMES))
            )
            lines += [
                (file_id, line_no, line)
                for line_no, line in enumerate(text, 1)
                if line is not None
            ]
        self.random.shuffle(lines)
        return files, lines


def _definitions() -> list[tuple]:
    csv_definitions = [
        (
            name,
            "raw",
            name,
            ",",
            '"',
            "\\",
            schema.names,
            [f.dataType.simpleString() for f in schema],
        )
        for name, schema in list(schemas.TABLES.items())[:6]
        if name != "population_by_age"
    ]
    return [
        *csv_definitions,
        ("population_by_age", "raw", "population_by_age", "\t", '"', "\\", [], []),
    ]


def make_calendar_rows(days: list[date]) -> list[dict]:
    return [
        {
            "date_key": f"{day:%Y%m%d}",
            "date": str(day),
            "year": str(day.year),
            "week_of_year": str(day.isocalendar().week),
            "day_name": f"{day:%A}" if day.day != 13 else None,
            "year_month": f"{day:%Y%m}",
        }
        for day in days
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    generator = _RecordGenerator(seed)
    files, lines = generator.deliveries()
    return {
        "cases_deaths": generator.repeated(
            [generator.case(OLD_DAYS + NEW_DAYS[:5]) for _ in range(3000)]
        ),
        "hospital_admissions": generator.repeated(
            [generator.hospital(OLD_DAYS + NEW_DAYS[:5]) for _ in range(3000)]
        ),
        "testing": generator.repeated([generator.testing() for _ in range(300)]),
        "population_by_age": generator.repeated(
            [generator.population() for _ in range(120)]
        ),
        "country_lookup": generator.repeated([generator.lookup() for _ in range(30)]),
        "dim_date": make_calendar_rows(_date_range(date(2020, 12, 3), 110)),
        "case_updates": generator.updates(generator.case, 1200),
        "hospital_updates": generator.updates(generator.hospital, 1200),
        "raw_files": files,
        "raw_lines": lines,
        "dataset_definitions": _definitions(),
    }
