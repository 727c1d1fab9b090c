"""Small edge-case tables. All data is synthetic and deliberately corrupted: values are drawn from
tiny pools so that nulls, ties, duplicates and boundary values are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardloom.schema import DIMENSIONS, FACTS, HEADER_NAMES
from tests.support import HEADER, office_line

# The last two suffixes sort differently by code point than by UTF-16 code unit.
_KEY_SUFFIXES = ["1", "2", "3", "4", "1 ", "я", "ｚ", "𝔘"]
_NAMES = [
    "Ёлкин",
    "Елкин",
    "елкин",
    "Ёлкин",
    "Елкина",
    "Ел  кин",
    "Ли",
    'O"Neil, a|b',
    " ",
]
_EXPIRY_DATES = [
    date(2024, *day) for day in ((2, 13), (2, 14), (2, 22), (3, 9), (3, 31), (4, 1))
]
_AMOUNTS = [900.0, 700.5, 500.0, 300.0, 200.25, 100.0, 50.0, 2.675, 1.005, -1.005, 0.0]
_INVALID_AMOUNTS = [float("nan"), float("inf"), -float("inf"), 1e16, 1e30]
_MALFORMED_CELLS = [
    *("NaN", "4.53E+09", "1,5", "-0", "007", " 1", "1.234", "9" * 19, "٣", "5\r"),
    *(
        "2025-02-29",
        "1899-12-31",
        "2024-3-1",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
    ),
]
_NUMERIC_STRINGS = [
    "4.53E+09",
    "12.0",
    "1.5",
    "-0",
    "1E-30",
    "1E+15",
    "60",
    "60.999999",
    "2958465.999999",
]
_EDGE_CASE_CELLS = [
    *(
        ("number", numeral)
        for numeral in [*_NUMERIC_STRINGS, "45352.503472222219", "9" * 15]
    ),
    *(("text", text) for text in ["", *_MALFORMED_CELLS[:5]]),
    *(None, (None, None), ("error", "#N/A"), ("boolean", "1")),
]
_TIME_OFFSETS = [timedelta(0)] * 6 + [timedelta(seconds=1), timedelta(microseconds=1)]
_TIME_GAPS = [
    timedelta(minutes=minutes) + offset
    for minutes in (0, 10, 60)
    for offset in _TIME_OFFSETS[-3:]
]


def _keys(prefix):
    """Return a skewed key pool in which the first key gets about a third of all draws."""
    return [prefix + suffix for suffix in ["1"] * 3 + _KEY_SUFFIXES]


_VALUE_POOLS = {
    ("client", "client_id"): _keys("C"),
    ("account", "account_num"): _keys("0A"),
    ("card", "card_num"): _keys("0K"),
    ("terminal", "terminal_id"): _keys("T"),
    ("last_name", "first_name", "patronymic"): _NAMES,
    ("date_of_birth",): [date(1900, 1, 1), date(1980, 5, 5)],
    ("account_valid_to", "valid_to", "passport_valid_to"): [
        *_EXPIRY_DATES,
        date(9999, 12, 31),
    ],
    ("passport",): [11, 11, 11, 12, -5, 10**17 + 1],
    ("passport_num",): ["11", "011", "12", "13", "14", "1 1", "15\n", "9" * 19, "000"],
    ("phone",): ["+0 (11)", "+0 (11)", "11", "+022", "n/a"],
    ("oper_type",): ["PAYMENT", "PAYMENT", "WITHDRAWAL", "DEPOSIT", "payment"],
    ("oper_result",): ["REJECT"] * 8 + ["SUCCESS"] * 6 + ["success", "REJECT "],
    ("amount",): _AMOUNTS * 3 + _INVALID_AMOUNTS,
    ("amt",): [Decimal(f"{amount:.2f}") for amount in _AMOUNTS]
    + [Decimal("9" * 16 + ".99")],
    ("terminal_type",): ["POS", "ATM"],
    ("city", "terminal_city"): ["Север", "Север", "Юг", "юг", "Юг "],
    ("address", "terminal_address"): ["a", "<b> & _x000D_\x01", "ж" * 128, "𝔘" * 255],
}
_VALUE_POOL_BY_COLUMN = {
    name: pool for names, pool in _VALUE_POOLS.items() for name in names
}


def generate_edge_case_rows(seed):
    """Return rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    tables = {
        "src_increment": generator.extracts(),
        "extract_lines": generator.office_lines(),
        "fact_transactions": generator.facts(),
        "chargebacks": generator.chargebacks(),
    }
    for dimension in DIMENSIONS:
        tables[dimension.current.name] = generator.current_rows(dimension)
        tables[dimension.history.name] = generator.history_rows(dimension)
    tables["src_increment"] += generator.resent(tables["fact_transactions"][:80])
    tables["workbook_files"], tables["workbook_rows"] = generator.workbooks()
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _RowGenerator(random.Random):
    def maybe(self, value, null_rate=0.05):
        return None if self.random() < null_rate else value

    def pick(self, column, error_rate):
        value = self.choice(_VALUE_POOL_BY_COLUMN[column])
        if self.random() >= error_rate:
            return value
        return self.choice([None, "", "ж" * 256]) if isinstance(value, str) else None

    def time(self, first_day, days):
        offset = timedelta(
            days=self.randrange(days),
            hours=self.choice([0, 1, 2, 3, 12, 23]),
            minutes=self.choice([0, 0, 1, 5, 10, 30, 55]),
        )
        return first_day + offset + self.choice(_TIME_OFFSETS)

    def with_copies(self, rows):
        return rows + [dict(row) for row in self.choices(rows, k=len(rows) // 8)]

    def delivery(self, day, error_rate):
        row = {
            name: self.pick(name, error_rate)
            for name in HEADER_NAMES
            if name in _VALUE_POOL_BY_COLUMN
        }
        lateness = timedelta(days=self.choice([0] * 6 + [1, 1, 2, 3, 4]))
        trans_id = (
            self.randrange(-3, 1200) if self.random() < 0.4 else self.randrange(10**4)
        )
        event_time = self.time(day - lateness, 1)
        return row | {
            "trans_id": self.maybe(trans_id, error_rate),
            "trans_date": self.maybe(event_time, error_rate),
        }

    def extracts(self):
        """Generate extracts. The first has only null timestamps; the third spans a DST change."""
        rows = []
        for day, num_rows in ((7, 3), (9, 200), (10, 200), (11, 150)):
            midnight = datetime(2024, 3, day)
            overrides = {"trans_date": None} if num_rows < 10 else {}
            batch = [
                self.delivery(midnight, 0.015) | overrides for _ in range(num_rows)
            ]
            rows += [
                row | {"extract_date": midnight.date()}
                for row in self.with_copies(batch)
            ]
        row_ids = self.sample(range(-50, 5000), len(rows))
        return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids)]

    def resent(self, facts):
        """Redeliver stored facts in the last extract with an unchanged, changed or null amount."""
        return [
            self.delivery(datetime(2024, 3, 11), 0)
            | {
                name: fact[name]
                for name in ("trans_date", "oper_type", "oper_result", "terminal")
            }
            | {
                "row_id": 10_000 + index,
                "extract_date": date(2024, 3, 11),
                "trans_id": fact["trans_id"] and int(fact["trans_id"]),
                "card": fact["card_num"],
                "amount": self.choice([float(fact["amt"] or 0)] * 2 + [7.0, None]),
            }
            for index, fact in enumerate(facts)
        ]

    def office_file(self, num_rows):
        columns = self.sample(list(HEADER_NAMES), len(HEADER_NAMES))
        lines = [";".join(HEADER_NAMES[name] for name in columns)]
        for _ in range(num_rows):
            row = self.delivery(datetime(2024, 3, 10), 0.01)
            row["trans_date"] = row["trans_date"] and row["trans_date"].replace(
                microsecond=0
            )
            for name in self.sample(columns, self.choice([0, 0, 1, 4])):
                row[name] = self.choice(_MALFORMED_CELLS)
            lines.append(office_line(row, columns))
        return [*lines, "", lines[0], lines[1], lines[1] + ";", ";" * 19, "Total: 1"]

    def office_lines(self):
        base_lines = self.office_file(60)
        files = {
            "b_2024-03-10.csv": base_lines,
            "a [copy] 100%+=.csv": base_lines,
            "c_reordered.csv": [base_lines[0], *reversed(base_lines[1:])],
            "_Офис 2024-13-45.csv": self.office_file(90),
            "A/a.csv": base_lines,
            "upper.CSV": self.office_file(3),
            "unfinished.csv.tmp": self.office_file(3),
            "header only.csv": [HEADER],
            "header only too.csv": [HEADER],
            "named twice.csv": [HEADER.replace("city", "card"), base_lines[1]],
            "one more.csv": [HEADER + ";", base_lines[1]],
            "blank first.csv": ["", *base_lines],
        }
        file_lines = [(name, line) for name, lines in files.items() for line in lines]
        line_ids = sorted(self.sample(range(-100, 10**6), len(file_lines)))
        return [(line_id, *line) for line_id, line in zip(line_ids, file_lines)]

    def sheet(self, num_rows):
        """Generate a worksheet with shuffled columns, one of which has no header."""
        columns = self.sample([*HEADER_NAMES, None], len(HEADER_NAMES) + 1)
        rows = [[name and ("text", HEADER_NAMES[name]) for name in columns]]
        for _ in range(num_rows):
            row = self.delivery(datetime(2024, 3, 10), 0.005) | {None: "a note"}
            row["trans_date"] = row["trans_date"] and row["trans_date"].replace(
                microsecond=0
            )
            row["trans_id"] = self.randrange(150)
            cells = [("text", office_line(row, [name])) for name in columns]
            cells[self.randrange(len(cells))] = self.choice(_EDGE_CASE_CELLS)
            rows.append(cells)
        note_only_row = [None if name else ("text", "only a note") for name in columns]
        return [*rows, [], note_only_row, rows[0], rows[-1], rows[-1][:7]]

    def workbooks(self):
        base_sheet = self.sheet(300)
        other_sheet = self.sheet(60)
        deliveries = [
            ("Книга 2024-02-30.xlsx", False, base_sheet),
            ("Книга 2024-02-30.xlsx", False, base_sheet),
            ("Книга 2024-02-30.xlsx", True, base_sheet),
            (
                "Книга 2024-02-30.xlsx",
                False,
                [base_sheet[0], *reversed(base_sheet[1:])],
            ),
            ("_copy 10032024.XLSX", False, base_sheet),
            ("mended.xlsx", False, [other_sheet[0][2:], *other_sheet[1:]]),
            (
                "mended.xlsx",
                False,
                [[*other_sheet[0], ("text", "city")], *other_sheet[1:]],
            ),
            ("mended.xlsx", False, other_sheet),
            ("mended.xlsx", False, other_sheet),
            ("header only.xlsx", False, other_sheet[:1]),
            ("~$no rows.xlsx", False, []),
            ("old/a.xlsx", False, self.sheet(3)),
            ("a.xlsx.part", False, self.sheet(3)),
        ]
        files, rows = [], []
        for file_id, (name, date1904, sheet) in zip(
            self.sample(range(99), 99), deliveries
        ):
            files.append(
                (file_id, name, datetime(2024, 3, self.choice([11, 12, 14])), date1904)
            )
            rows += [(file_id, 2, cells) for cells in self.sheet(1)]
            rows += [(file_id, 1, cells) for cells in sheet]
        row_ids = sorted(self.sample(range(-100, 10**6), len(rows)))
        return files, [(row_id, *row) for row_id, row in zip(row_ids, rows)]

    def facts(self):
        rows = [
            {
                name: self.pick(name, 0.05)
                for name in FACTS.columns
                if name in _VALUE_POOL_BY_COLUMN
            }
            | {
                "trans_id": self.maybe(
                    self.choice(["", "", "", "0"]) + str(self.randrange(900))
                ),
                "trans_date": self.maybe(
                    self.time(datetime(2024, 2, self.choice([13, 21])), 3)
                ),
                "card_num": self.pick("card_num", 0.05) or "",
            }
            for _ in range(900)
        ]
        near_duplicates = [
            row
            | {
                "trans_id": f"e{index}",
                "trans_date": row["trans_date"] + self.choice(_TIME_GAPS),
            }
            for index, row in enumerate(rows[:200])
            if row["trans_date"]
        ]
        return self.with_copies(rows + near_duplicates)

    def chargebacks(self):
        return [
            {
                "chargeback_id": chargeback_id,
                "trans_id": self.maybe(str(self.randrange(70))),
                "filed_at": self.time(datetime(2024, 2, 16), 12),
                "reason": self.choice(
                    ["FRAUD", "FRAUD", "fraud", "CHARGED_TWICE", None]
                ),
            }
            for chargeback_id in range(80)
        ]

    def attributes(self, dimension):
        return {name: self.pick(name, 0.08) for name in dimension.attributes}

    def current_rows(self, dimension):
        """Generate current dimension rows.

        Most referenced keys have their own parent, one is missing, and many keys are unreferenced.
        """
        pool = _VALUE_POOL_BY_COLUMN[dimension.key]
        foreign_keys = dimension.references
        keys = sorted(set(pool) - {pool[5]}) + [""] + [f"idle {n}" for n in range(40)]
        return [
            self.attributes(dimension)
            | {
                column: _VALUE_POOL_BY_COLUMN[column][pool.index(key)]
                for column in foreign_keys
                if key in pool[:9]
            }
            | {
                dimension.key: key,
                "create_dt": self.maybe(self.time(datetime(2024, 2, 10), 4), 0.2),
                "update_dt": self.maybe(self.time(datetime(2024, 2, 13), 3), 0.4),
            }
            for key in keys
        ]

    def history_rows(self, dimension):
        """Generate dimension history rows with overlapping validity periods.

        The hot key has more periods than fit in one bucket of a temporal join.
        """
        timestamps = [self.time(datetime(2024, 2, 12), 12) for _ in range(25)]
        timestamps += [
            datetime(2024, 2, 15),
            datetime(1900, 1, 1),
            datetime(9999, 12, 30),
        ]
        rows = [
            self.attributes(dimension)
            | {
                dimension.key: self.choice(
                    _VALUE_POOL_BY_COLUMN[dimension.key] + [f"idle {index % 20}"] * 3
                ),
                "start_date": self.maybe(self.choice(timestamps)),
                "end_date": self.maybe(self.choice(timestamps)),
            }
            for index in range(600)
        ]
        unchanged = [
            row | {"start_date": row["end_date"], "end_date": self.choice(timestamps)}
            for row in rows[:100]
        ]
        return self.with_copies(rows + unchanged)
