"""A small, skewed edge-case dataset in which one gage, master and file each account for a third of their tables.

All values, including the deliberately corrupted strings and files, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gageledger import schemas
from gageledger.schemas import (
    ATTRIBUTES,
    MASTER,
    NOMINALS,
    READINGS,
    SHEET_LAYOUT,
    SNAPSHOT_COLUMNS,
    Table,
)
from tests.xlsx_files import build_workbook

TEXTS = [
    None,
    "",
    " ",
    "\t padded\u00a0",
    "\u200bzero width",
    "é" * 20,
    "🔧" * 20,
    'say "x"\\\n',
    "x" * 21,
    "y" * 101,
]
DATES = [
    None,
    "",
    "2/29/2025",
    "2/29/2024",
    "1-2-2026",
    "2026-1-2",
    " 03/04/2026\u3000",
    "6/1/69",
    "6/1/68",
    "2/29/00",
    "1/1/0001",
    "1/1/0000",
    "12/31/9999",
    "1/2-2026",
    "2026-03-04 08:15:00",
    "46183",
    "٣/٤/٢٠٢٦",
    "13/1/2026",
]
NUMBERS = [
    None,
    "",
    " ",
    "0",
    "+1",
    ".5",
    "2.",
    "4E-5",
    "0.000035",
    "-0.000015",
    "\u2003-0.1\n",
    "99999.99999",
    "99999.999995",
    "100000",
    "nan",
    "inf",
    "1d",
    "0x1p3",
    "1_0",
    "1,5",
    "-",
    ".",
    "1.2.3",
    "１",
    "True",
    "1e-30",
]
STATUSES = [
    "PASSED",
    "PASSED",
    "READY",
    "FAILED",
    "failed",
    "Failed",
    " FAILED",
    None,
    "",
    "faıled",
]
SERIALS = ["", " ", "g-1", "G1 ", "#G1", "G\u200b2", "Ä1", "ä1", "--", "0"]


def arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def write_dataset(output_dir: Path, tables: dict[Table, list[dict]]) -> str:
    """Write every input and stored table as Parquet, leaving those not in `tables` empty."""
    for table in (*schemas.INPUT_TABLES, *schemas.STORED_TABLES):
        pq.write_table(
            arrow_table(table, tables.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


class EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[Table, list[dict]]:
        calibrations, measurements = self.history()
        tables = {
            schemas.GAGES: self.gages(),
            schemas.CALIBRATIONS: calibrations,
            schemas.MEASUREMENTS: measurements,
            schemas.SNAPSHOT: self.snapshot(),
            schemas.SHEET_ROWS: self.sheet_rows(calibrations),
            schemas.WORKBOOKS: self.workbooks(),
            schemas.HEADED_ROWS: self.headed_rows(),
            schemas.PAYLOADS: self.delivered(
                "seq", [{"body": body} for body in self.bodies()]
            ),
            schemas.TRIAL_RECORDS: self.trial_records(),
            schemas.MEASUREMENT_EDITS: self.delivered(
                "edit_id", [self.edit() for _ in range(300)]
            ),
            schemas.DELETE_REQUESTS: self.delivered(
                "request_id", [self.request() for _ in range(20)]
            ),
        }
        return tables | dict(
            zip(
                schemas.PUBLISHED_TABLES,
                (self.earlier(tables[table]) for table in schemas.NORMALIZED_TABLES),
            )
        )

    def earlier(self, rows: list[dict]) -> list[dict]:
        """Simulate a previous version of a table by dropping some rows, changing some ids and swapping some values."""
        previous_rows = [
            row | self.mostly({}, [{"id": row["id"] + 1}])
            for row in rows
            if self.random() < 0.95
        ]
        for name in sorted(rows[0].keys() - {"id"}) * 3:
            a, b = self.sample(previous_rows, 2)
            a[name], b[name] = b[name], a[name]
        return previous_rows

    def mostly(self, default, edge_cases: list, probability: float = 0.03):
        return self.choice(edge_cases) if self.random() < probability else default

    def moment(self) -> datetime:
        return datetime(2026, 1, 1) + timedelta(minutes=self.randrange(100 * 24 * 60))

    def gage_number(self, max_number: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(1, max_number)

    def master(self) -> str | None:
        return self.mostly(
            f"G{self.gage_number(25)}", [None, "", "LAB", " G1", "G60"], 0.2
        )

    def attributes(self, number: int) -> dict:
        graduation = self.mostly("0.001", ["1/64", "0", "-1", " 5e-4", "0.002"], 0.15)
        defaults = (
            f"type {number % 3}",
            f"maker {number % 2}",
            f"model {number % 6}",
            graduation,
            "P",
            f"P{number % 3}",
        )
        return {
            name: self.mostly(value, TEXTS) for name, value in zip(ATTRIBUTES, defaults)
        }

    def event(self) -> dict:
        return {
            MASTER: self.master(),
            "calibrated_by": self.mostly(
                self.choice(["AB", "AB", "CD", "EF"]), TEXTS, 0.1
            ),
            **{
                name: self.mostly("2.50", ["2.5", *TEXTS]) for name in NOMINALS.values()
            },
            "status": self.choice(STATUSES),
            "notes": self.mostly(None, [*TEXTS, "long " * 8000], 0.2),
        }

    def gages(self) -> list[dict]:
        serials = [*(f"G{number}" for number in range(1, 61)), *SERIALS]
        return [
            {
                "id": 2 * number,
                "serial_number": serial,
                **self.attributes(number),
                "created_at": self.moment(),
            }
            for number, serial in enumerate(serials, 1)
        ]

    def history(self) -> tuple[list[dict], list[dict]]:
        events = []
        for _ in range(400):
            day = self.mostly(
                date(2022, 1, 1) + timedelta(self.randrange(1400)),
                [date(2024, 2, 29)],
                0.15,
            )
            gage_id = self.mostly(
                2 * self.gage_number(40), [None, 141, 999, 126, 130], 0.08
            )
            events.append(
                (
                    {"gage_id": gage_id, "date_calibrated": day, **self.event()},
                    self.stored_readings(),
                )
            )
        # The current master graph has a long chain, a path into a cycle, a two-node cycle and a self-loop.
        masters = {n: n + 1 for n in (*range(2, 20), *range(41, 50))} | {
            50: 45,
            51: 47,
            52: 53,
            53: 52,
            54: 54,
            55: 54,
        }
        for number, master in masters.items():
            fields = {
                "gage_id": 2 * number,
                "date_calibrated": date(2026, 1, 1 + number % 2),
                MASTER: f"G{master}",
            }
            events.append((self.event() | fields, self.stored_readings()))
        events += [
            (fields, self.choice([readings, readings + readings[:1], readings[1:]]))
            for fields, readings in events[:30]
        ]
        events += [events[0]] * 30

        calibrations, measurements = [], []
        for number, (fields, readings) in enumerate(events, 1):
            calibrations.append(
                {
                    "id": 3 * number,
                    **fields,
                    "created_at": self.mostly(self.moment(), [None], 0.2),
                }
            )
            measurements += [
                {"calibration_id": 3 * number, **reading} for reading in readings
            ]
        for calibration_id in [None, 3 * len(events) + 2, 1] * 3 + [120] * 100:
            measurements += [
                {"calibration_id": calibration_id, **reading}
                for reading in self.stored_readings()
            ]
        return calibrations, [
            {"id": 2 * number, **row} for number, row in enumerate(measurements, 1)
        ]

    def stored_readings(self) -> list[dict]:
        bias = self.gauss(0, 50)
        return [
            {
                "checkpoint": self.mostly(checkpoint, ["a", "D", "", " ", "AB", "A"]),
                "reading_number": self.mostly(number, [0, 1, 4]),
                "value": self.mostly(
                    _decimal(round(self.gauss(bias, 20))),
                    [None, None, _decimal(9_999_999)],
                    0.02,
                ),
            }
            for checkpoint, number in self.mostly(READINGS.values(), [[]], 0.05)
        ]

    def snapshot(self) -> list[dict]:
        rows = []
        for number, serial in enumerate(
            [*(f"G{number}" for number in range(10, 66)), *SERIALS[:4]], 1
        ):
            day = self.choice(
                [None, date(2024, 2, 29), date(2026, 1, 1), date(2026, 12, 1)]
            )
            row = {
                "id": 5 * number,
                "serial_number": serial,
                **self.attributes(number),
                **self.event(),
            }
            rows.append(
                row
                | {
                    "procedure_name": row["procedure"],
                    "date_calibrated": day,
                    "updated_at": self.moment(),
                }
            )
        return rows

    def sheet_row(self) -> dict:
        edge_serials = [
            (None, None),
            ("0", "int"),
            ("0.0", "float"),
            ("False", "bool"),
            ("True", "bool"),
            ("0", None),
        ]
        edge_serials += [
            (text, "text") for text in (*SERIALS, "z" * 51, "g7", "G1x", "Ö1")
        ]
        serial, serial_kind = self.mostly(
            (f"G{self.gage_number(70)}", "text"), edge_serials, 0.15
        )
        day = self.moment()
        valid_date = self.choice(
            [
                (f"{day:%m/%d/%Y}", "text"),
                (str(day), "datetime"),
                (f"{day:%Y-%m-%d}", None),
            ]
        )
        edge_dates = [
            *((text, "text") for text in DATES),
            ("1/2/2026", "datetime"),
            (str(day), None),
        ]
        text, date_kind = self.mostly(valid_date, edge_dates, 0.15)
        return {
            "serial_number": serial,
            "serial_kind": serial_kind,
            "date_calibrated": text,
            "date_kind": date_kind,
            **self.attributes(1),
            **self.event(),
            **{name: self.typed_reading() for name in READINGS},
        }

    def typed_reading(self) -> str | None:
        return self.mostly(f"{self.gauss(0, 0.001):.4f}", NUMBERS, 0.02)

    def sheet_rows(self, calibrations: list[dict]) -> list[dict]:
        files = {
            f"site/{name}.xlsx": [self.sheet_row() for _ in range(self.randint(1, 40))]
            for name in "abcdefgZé"
        }
        files["big.xlsx"] = [self.sheet_row() for _ in range(250)]
        base = [self.sheet_row() for _ in range(30)]
        files |= {
            "copy 1": base,
            "copy 2": base,
            "copy 3": base,
            "reversed": base[::-1],
            "pasted": base + base[:5],
        }
        files |= {
            "revised": base[3:] + [self.sheet_row()],
            "halved": base[:15],
            "blank 1": [{}],
            "blank 2": [{}],
        }
        files["reloaded"] = [
            self.sheet_row()
            | row
            | {"serial_number": "G1", "date_calibrated": str(row["date_calibrated"])}
            for row in calibrations[:40]
        ]
        rows = []
        for step, (name, file_rows) in enumerate(files.items(), 1):
            source = {"src_file": name, "received_at": self.moment()}
            rows += [
                row | source | {"src_row": 2 + step * index}
                for index, row in enumerate(file_rows)
            ]
        return self.sample(rows, len(rows))

    def workbooks(self) -> list[dict]:
        def make_cell_value(name: str, text: str | None):
            if name in READINGS:
                return self.mostly(
                    text, [True, False, 0, 3.5e-05, datetime(2026, 1, 1)], 0.05
                )
            edge_cases = {
                "serial_number": [0, 0.0, False, 95901],
                "date_calibrated": [self.moment(), self.moment(), 46183],
            }
            return self.mostly(text, edge_cases.get(name, [9.1]), 0.15)

        def make_template_rows(width: int = 24) -> list[list]:
            rows = [
                [make_cell_value(name, row[name]) for name in SHEET_LAYOUT]
                for row in (self.sheet_row() for _ in range(15))
            ]
            return [
                (row + ["extra"] * 4)[:width] for row in [list(SHEET_LAYOUT), *rows]
            ]

        def make_register_rows(*serials) -> list[list]:
            header = [" serial_number", None, "notes", "date_calibrated", "notes"]
            notes = [*TEXTS, 2.0, True]
            return [
                header,
                [" "],
                *(
                    [serial, 1, "lost", self.moment(), self.choice(notes)]
                    for serial in serials
                ),
            ]

        template = "calibration_template_v2.xlsx"
        files = {
            template: build_workbook(make_template_rows()),
            f"wide/{template}": build_workbook(make_template_rows(28)),
            "wide/calibration_template_v2 - Copy.xlsx": build_workbook(
                make_template_rows()
            ),
            f"_odd/.. /50%+ä:[x]/{template}": build_workbook(make_template_rows()),
            f"/../outside//{template}": build_workbook(make_template_rows()),
            "numbered/calibration_template_v2_10.xlsx": build_workbook(
                make_template_rows()
            ),
            "numbered/calibration_template_v2_9.xlsx": build_workbook(
                make_template_rows()
            ),
            "numbered/calibration_template_v1.xlsx": build_workbook(
                make_template_rows()
            ),
            "none/Calibration_Template_V2.xlsx": build_workbook(make_template_rows()),
            f"narrow/{template}": build_workbook(make_template_rows(23)),
            f"tiny/{template}": build_workbook(make_template_rows(5)),
            f"renamed/{template}": build_workbook(make_template_rows(), sheet="Sheet1"),
            f"header only/{template}": build_workbook(make_template_rows()[:1]),
            f"no cells/{template}": build_workbook([]),
            f"cut/{template}": build_workbook(make_template_rows())[:500],
            f"empty/{template}": b"",
            "empty/calibration_template_v2_b.xlsx": build_workbook(
                make_template_rows()
            ),
            f"list 1/{template}": build_workbook(make_register_rows("N1", "N2", 7)),
            f"list 2/{template}": build_workbook(
                make_register_rows("N2", "N3"), sheet="Sheet1"
            ),
            f"list 3/{template}": build_workbook(
                make_register_rows("N3", "N4"), sheet="Sheet1"
            ),
        }
        return [
            {"src_file": name, "received_at": self.moment(), "content": body}
            for name, body in files.items()
        ]

    def headed_rows(self) -> list[dict]:
        def make_cell(text: str | None, kind: str | None = "text") -> dict | None:
            return (
                {"kind": kind, "text": text}
                if text is not None or self.random() < 0.5
                else None
            )

        def make_data_cell(
            name: str | None, number: int, row_index: int
        ) -> dict | None:
            if name == "serial_number":
                # Consecutive files share a serial number, so whether a file loads depends on the previous file.
                serial = (
                    f"N{number + row_index}"
                    if row_index < 2
                    else f"N{number}-{row_index}"
                )
                return make_cell(self.mostly(serial, [None, "G12", "N0"]))
            if name == "date_calibrated":
                return self.mostly(
                    make_cell(str(self.moment()), "datetime"),
                    [make_cell(text, None) for text in DATES],
                )
            return make_cell(self.mostly(f"{name} 1"[:12], TEXTS, 0.1))

        rows = [{"src_file": "no header", "src_row": 2, "cells": [make_cell("x")]}]
        rows += [
            {"src_file": "no names", "src_row": row, "cells": [make_cell(" x"[:row])]}
            for row in (1, 2)
        ]
        conflicting_rows = enumerate(["serial_number", "G12", "twice", " twice"], 1)
        rows += [
            {"src_file": "clashes", "src_row": row, "cells": [make_cell(text)]}
            for row, text in conflicting_rows
        ]
        for number in range(50):
            names = [
                "serial_number",
                *self.sample(SNAPSHOT_COLUMNS, 4),
                self.mostly(None, ["Notes", "procedure"], 0.1),
            ]
            self.shuffle(names)
            lines = [
                [
                    make_cell(name and self.mostly(name, [f" {name}\n"], 0.2))
                    for name in names
                ]
            ]
            lines += [
                [make_data_cell(name, number, i) for name in names]
                for i in range(self.mostly(3, [0, 40], 0.08))
            ]
            lines += [[], [make_cell(" "), None]]
            rows += [
                {"src_file": f"f{number:02}", "src_row": row, "cells": line}
                for row, line in enumerate(lines, 1)
            ]
        return rows

    def document(self) -> dict:
        def make_history_entry() -> dict:
            fields = self.event()
            readings = {
                key: [self.typed_reading() for _ in range(self.mostly(3, [0, 5], 0.1))]
                for key in "ABC"
            }
            return {
                "date": self.mostly(f"{self.moment():%m/%d/%Y}", DATES, 0.1),
                "by": fields["calibrated_by"],
                "status": fields["status"],
                "notes": fields["notes"],
                "readings": self.mostly(
                    readings,
                    [None, {"A": []}, readings | {"B": None}, readings | {"D": ["x"]}],
                    0.08,
                ),
            }

        nominals = {key: self.mostly("2.50", TEXTS) for key in "ABC"}
        return {
            "serial_number": self.mostly(
                f"G{self.gage_number(70)}", [None, *SERIALS], 0.1
            ),
            **self.attributes(1),
            MASTER: self.master(),
            "checkpoints": self.mostly(
                nominals, [None, {"A": "1", "b": "2", "C": "3"}], 0.05
            ),
            "history": self.mostly(
                [make_history_entry() for _ in range(self.randint(0, 3))], [None]
            ),
        }

    def bodies(self) -> list[str | None]:
        entry = {
            "date": "1/2/2026",
            "by": None,
            "notes": "{a, 1}",
            "readings": {"A": [], "B": [None], "C": []},
        }
        valid_doc = {
            "serial_number": "P1",
            "checkpoints": dict.fromkeys("ABC"),
            "history": [entry],
            "extra": 5,
        }
        text = json.dumps(valid_doc)
        type_mismatches = [
            {"gage_type": 5},
            {"graduation": {"a": "b"}},
            {"history": "x"},
            {"history": [3]},
            {"checkpoints": []},
        ]
        type_mismatches.append(
            {"history": [entry | {"readings": {"A": [0.1], "B": [], "C": []}}]}
        )
        malformed = [
            None,
            "",
            "null",
            "{}",
            "[]",
            f"[{text}]",
            text[:-9],
            f"{text} x",
            f"{text},{text}",
        ]
        malformed += [text.replace('"', "'"), text + '],"closed":true} junk']
        type_mismatches.append({"checkpoints": valid_doc["checkpoints"] | {"D": 5}})
        documents = [self.document() for _ in range(150)] + [
            valid_doc | override for override in type_mismatches
        ]
        return [*map(json.dumps, documents), *malformed, text, f" {text}\n"]

    def delivered(self, id_column: str, rows: list[dict]) -> list[dict]:
        records = [
            {id_column: 2 * number, "received_at": self.moment(), **row}
            for number, row in enumerate(rows, 1)
        ]
        records += records[:5] + records[:1] * (len(rows) // 2)
        return self.sample(records, len(records))

    def trial_records(self) -> list[dict]:
        nominals = [
            "0_5",
            "0.5",
            "0.50",
            ".5",
            "10",
            "9_5",
            "-4",
            "-5",
            "-4.5",
            "-10",
            "+2",
            "-0",
            "0",
            "0.011",
        ]
        nominals += [
            "1_2_3",
            "",
            "a",
            "B",
            "é",
            "1e3",
            " 7",
            "1.0000000000000000002",
            "1.0000000000000000001",
        ]

        def make_field() -> dict | None:
            name = self.choice(nominals) + self.choice(
                ["_1", "_1", "_2", "_3", "_4", "_1 ", "_1\n", "1"]
            )
            return self.mostly(
                {
                    "name": self.mostly(name, [None]),
                    "text": self.mostly("0.001", NUMBERS, 0.5),
                },
                [None],
            )

        field_lists = [
            None,
            [],
            *([make_field() for _ in range(self.randrange(120))] for _ in range(30)),
        ]
        return [
            {"record_id": number, "trial_fields": fields}
            for number, fields in enumerate(field_lists)
        ]

    def edit(self) -> dict:
        return {
            "calibration_id": self.mostly(
                3 * self.randint(1, 60), [None, 1, 120, 120, 120], 0.5
            ),
            "checkpoint": self.mostly(
                self.choice("AABC"), [None, "", " A\t", "a", "AB", "🔧"], 0.2
            ),
            "reading_number": self.mostly(1, [None, 2, 3, 4, -1], 0.4),
            "value": self.mostly(self.typed_reading(), NUMBERS, 0.3),
        }

    def request(self) -> dict:
        return {
            "gage_id": self.choice([None, None, 999, 2 * self.randint(2, 70)]),
            "calibration_id": self.choice([None, 1, 3 * self.randint(1, 60)]),
        }


def _decimal(unscaled_value: int) -> Decimal:
    return Decimal(unscaled_value).scaleb(-5)
