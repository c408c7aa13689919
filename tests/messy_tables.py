"""Generate small input tables with a high rate of every kind of data quality issue.

All data is synthetic, including the deliberately corrupted strings and CSV lines.
"""

import random
from datetime import datetime, timedelta

from climbout.functions.periods import MONTHS
from climbout.model import AIRLINE, ANNUAL, MONTHLY, SOURCES
from tests.support import airport

EDGE_CASE_VALUES = [
    *(
        None,
        None,
        None,
        "",
        "  ",
        "0",
        "0",
        "-0",
        "-7",
        "-0.5",
        " 12 ",
        "007",
        "12.5",
        "0.999999",
    ),
    *(
        "1,234",
        "n/a",
        "1.",
        ".5",
        "+5",
        "1e3",
        "12\n",
        "\t5",
        "1.1234567",
        "1234567890123456",
    ),
    *("999999999999", "١٢", " 12", "- 5"),
]
EDGE_CASE_MONTHS = [
    None,
    "",
    "apr-19",
    "2019-04",
    "Apr-2019",
    "Apr-19 ",
    "Apr-19\n",
    "Foo-19",
    "Apr-1x",
]
EDGE_CASE_YEARS = [
    None,
    "",
    "FY2019",
    "2019 ",
    "2019\n",
    "02019",
    "2019.0",
    "0019",
    "Jan-19",
]
STATUS_FLAGS = [None, "x", "x", "..", "..", "..", "E", "X", "", " x"]

AIRPORTS = [
    airport(1, "Avon Intl", "Avon International"),
    airport(2, "Béla Field", city="Béla"),
    airport(3, "Béla Field", city="Bela", province="South"),
    airport(4, "Corr", "Avon Intl", province="South"),
    airport(5, 'Dune, "Old"', city="", province=""),
    airport(6, "", city="Eyre"),
    airport(-7, "Fell", city="Eyre"),
    airport(2**40, "Gale", city="Gale", province="north"),
    airport(9, "Never Reports", city="Holm"),
    airport(10, "Opens Late", city="Holm"),
    (11, "A1", "Holm", "South", "Closes Early", "Closes Early", "Closes Early"),
]
UNLISTED_AIRPORT_NAMES = [
    None,
    "avon intl",
    "Be\N{COMBINING ACUTE ACCENT}la Field",
    "Bela Field",
    "Gale ",
]
UNLISTED_AIRPORT_NAMES += ["???", "!!", "Canada"]


def generate_messy_tables(seed):
    generator = _MessyDataGenerator(random.Random(seed))
    months = [f"{month}-{year}" for year in range(18, 27) for month in MONTHS][9:-8]
    years = [str(year) for year in range(2015, 2026)]
    airline_months = [
        "Jan-81",
        "Dec-99",
        "Jan-50",
        "Dec-49",
        *months,
        "May-26",
        "Jun-26",
    ]
    staging = {
        ANNUAL: generator.staging(
            ANNUAL, {row[5] for row in AIRPORTS}, years, EDGE_CASE_YEARS
        ),
        MONTHLY: generator.staging(
            MONTHLY, {row[6] for row in AIRPORTS}, months, EDGE_CASE_MONTHS
        ),
        AIRLINE: generator.staging(
            AIRLINE, {"Canada", "canada", "West"}, airline_months, EDGE_CASE_MONTHS
        ),
    }
    return {
        **{f"stg_{source.name}": rows for source, rows in staging.items()},
        "airport_list": AIRPORTS,
        "airport_edits": generator.edits(),
        "monthly_releases": generator.notices(staging[MONTHLY]),
        "source_files": generator.deliveries(staging),
        "report_views": generator.views(),
    }


class _MessyDataGenerator:
    def __init__(self, rng):
        self.rng = rng

    def mostly(self, default, edge_cases, edge_case_rate):
        return (
            self.rng.choice(edge_cases)
            if self.rng.random() < edge_case_rate
            else default
        )

    def reading(self, error_rate=0.15):
        """Return a raw (value, status, unit) tuple. Low cardinality makes ties and boundary values likely."""
        value = self.mostly(
            str(self.rng.choice([10, 20, 30, 30, 40, 85, 100])),
            EDGE_CASE_VALUES,
            error_rate,
        )
        status = self.mostly(
            None, STATUS_FLAGS, 0.05 if value and value.isdigit() else 0.8
        )
        return value, status, self.mostly("units", ["thousands", None, "Units"], 0.1)

    def staging(self, source, places, periods, edge_case_periods):
        reporting_periods = {
            "Never Reports": [],
            "Opens Late": periods[-4:],
            "Closes Early": periods[:-4],
        }
        rows = []
        for place in sorted(places):
            error_rate = 0.003 if place in ("Gale", "Fell", "Béla Field") else 0.15
            for period in reporting_periods.get(place, periods):
                if self.rng.random() < error_rate / 2:
                    continue
                for label in source.metrics.values():
                    for unit in self.mostly(
                        [1], [[], [1, 1], [1, 2], [None, None]], 2 * error_rate
                    ):
                        edge_case_labels = [None, "Other", label.lower(), label + " "]
                        key = (
                            self.mostly(period, edge_case_periods, error_rate / 4),
                            self.mostly(place, UNLISTED_AIRPORT_NAMES, error_rate / 4),
                            unit,
                            self.mostly(label, edge_case_labels, error_rate / 2),
                        )
                        rows += [(*key, *self.reading(error_rate))] * self.mostly(
                            1, [2], error_rate / 4
                        )
        rows += [(None,) * 7] * 3
        self.rng.shuffle(rows)
        return rows

    def moment(self):
        day = datetime(2026, self.rng.choice([8, 9, 11, 12]), self.rng.choice([1, 30]))
        return day + timedelta(
            hours=self.rng.choice([0, 1, 23]), minutes=self.rng.choice([0, 59])
        )

    def notices(self, monthly_rows):
        keys = [row[:4] for row in self.rng.sample(monthly_rows, 150)] + [
            (None,) * 4
        ] * 10
        keys += [
            (month, *key[1:]) for key in keys[:30] for month in ("May-26", "Jul-26")
        ]
        changes = [
            (self.rng.choice(keys), self.rng.random() < 0.25) for _ in range(500)
        ]
        withdrawn_keys = [
            row[:4]
            for row in monthly_rows
            if row[0] == "Feb-21" or row[:2] == ("Mar-19", "Gale")
        ]
        changes += [(key, True) for key in withdrawn_keys]
        delays = [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1, microseconds=1),
            timedelta(40),
        ]
        rows = []
        for notice_id, (key, withdrawn) in zip(
            self.rng.sample(range(-5, 5000), len(changes)), changes
        ):
            released_at = self.moment()
            received_at = released_at + self.rng.choice(delays)
            row = (
                notice_id,
                released_at,
                received_at,
                withdrawn,
                *key,
                *self.reading(0.4),
            )
            rows += [row] * self.mostly(1, [2, 3], 0.15)
        self.rng.shuffle(rows)
        return rows

    def edits(self):
        names = [
            "Fell",
            "FELL!",
            "Gale Two",
            "gale-two",
            "Iona",
            "Jura",
            "Jura ",
            "***",
            "Kew",
        ]
        rows = []
        for edit_id in self.rng.sample(range(100), 30):
            removed = self.rng.random() < 0.3
            airport_id, *attributes = airport(
                self.rng.randint(1, 18), self.rng.choice(names)
            )
            attributes = [
                None if removed else self.mostly(value, [None], 0.06)
                for value in attributes
            ]
            edited_at = datetime(2026, 9, self.rng.randint(1, 3))
            rows.append((edit_id, edited_at, removed, airport_id, *attributes))
        return rows

    def views(self):
        years = [
            None,
            [],
            [None],
            [2020],
            [2024, 2024, None],
            [2018, 2019],
            [1999],
            [2020, 2021],
        ]
        cities = [
            None,
            [],
            [None],
            ["Avon"],
            ["Holm", "Holm", None],
            ["", "Béla", "Eyre"],
            ["x"],
        ]
        filter_combinations = [
            (year_list, city_list) for year_list in years for city_list in cities
        ]
        flags = [True, False, None]
        return [
            (i, *filters, self.rng.choice(flags))
            for i, filters in enumerate(filter_combinations)
        ]

    def csv_line(self, values):
        def format_field(value):
            text = (value or "").replace("\n", "\r")
            unquoted = "," not in text and '"' not in text and self.rng.random() < 0.7
            return text if unquoted else '"' + text.replace('"', '""') + '"'

        return ",".join(map(format_field, values))

    def delivery(self, source, rows):
        header = [
            "REF_DATE",
            "GEO",
            "NOTE",
            source.label_header,
            "VALUE",
            "STATUS",
            "SCALAR_FACTOR",
        ]
        column_order = self.rng.sample(range(7), 7)
        column_order = self.mostly(
            column_order, [column_order[1:], column_order + column_order[:1]], 0.2
        )
        lines = [self.csv_line(header[i] for i in column_order)]
        for row in self.rng.sample(rows, self.rng.choice([0, 5, 60, 120])):
            values = [*row[:2], self.rng.choice(["", "a,b", '"', "\\", " "]), *row[3:]]
            line = self.csv_line(values[i] for i in column_order)
            malformed_lines = [
                line + ",",
                '"' + line,
                line + '"',
                " " + line,
                line[:-3],
                "",
                " ",
                "Source: x",
            ]
            lines.append(self.mostly(line, malformed_lines, 0.15))
        newline = self.rng.choice(["\n", "\r\n"])
        prefix = self.mostly("", ["\ufeff", "\ufeff\n", "\r\n\n", '"'], 0.4)
        return (
            prefix + newline.join(lines) + self.rng.choice(["", newline, newline * 2])
        )

    def deliveries(self, staging):
        files = [
            (s.name, self.delivery(s, staging[s])) for s in SOURCES for _ in range(12)
        ]
        files += self.rng.choices(files, k=8) + [
            ("Annual", files[0][1]),
            ("airline", files[1][1]),
        ]
        files += [("annual", text) for text in (None, None, "", "", "\ufeff", "\n\r\n")]
        ids = self.rng.sample(range(1000), len(files))
        return [
            (i, dataset, f"{dataset}.csv", text)
            for i, (dataset, text) in zip(ids, files)
        ]
