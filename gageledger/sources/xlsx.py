"""Per-file parser for the workbook scan that reads an .xlsx sheet as rows of typed cells."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

Cell = tuple[str, str] | None

# Exceptions raised by the zip and XML readers for corrupt, encrypted or non-xlsx files.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)

# IDs of the built-in date number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_MAX_COLUMNS = 16_384


class Workbook:
    """An open .xlsx file. Formula cells return the values cached when the file was saved."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_part = self._relations("")["officeDocument"]
        self._parts = self._relations(workbook_part)
        root = ElementTree.fromstring(self._archive.read(workbook_part))
        self._ns = root.tag.removesuffix("workbook")
        self._sheet_ids = {
            sheet.attrib["name"]: value
            for sheet in root.iter(f"{self._ns}sheet")
            for key, value in sheet.items()
            if key.endswith("}id")
        }
        self.sheet_names = list(self._sheet_ids)
        view = next(root.iter(f"{self._ns}workbookView"), {})
        self.active_sheet = self.sheet_names[
            min(int(view.get("activeTab", 0)), len(self.sheet_names) - 1)
        ]
        self._from_1904 = next(root.iter(f"{self._ns}workbookPr"), {}).get(
            "date1904"
        ) in ("1", "true")

    def rows(self, sheet: str) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and cells of each non-empty row, omitting trailing empty cells."""
        shared_strings = [
            ("text", self._string(item))
            for item in self._elements("sharedStrings", "si")
        ]
        date_styles = self._date_styles()
        row_number = 0
        for row in self._elements(self._sheet_ids[sheet], "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number < 2**31:
                raise ValueError(f"No such row: {row_number}")
            cells, column = {}, 0
            for element in row:
                column = _column_number(element.get("r", "")) or column + 1
                if cell := self._cell(element, shared_strings, date_styles):
                    cells[column] = cell
            if cells:
                yield row_number, [
                    cells.get(column) for column in range(1, max(cells) + 1)
                ]

    def _relations(self, part: str) -> dict[str, str]:
        """Return the relationship targets of `part`, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in ElementTree.fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets

    def _elements(self, rel_key: str, name: str) -> Iterator[Element]:
        if rel_key not in self._parts:
            return
        tag = self._ns + name
        with self._archive.open(self._parts[rel_key]) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _string(self, item: Element) -> str:
        runs = (item, *item.findall(f"{self._ns}r"))
        return "".join(run.findtext(f"{self._ns}t", "") for run in runs)

    def _date_styles(self) -> set[str]:
        is_date = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
        for custom_format in self._elements("styles", "numFmt"):
            is_date[custom_format.get("numFmtId")] = _is_date_format(
                custom_format.get("formatCode", "")
            )
        return {
            str(index)
            for styles in self._elements("styles", "cellXfs")
            for index, style in enumerate(styles)
            if is_date.get(style.get("numFmtId"))
        }

    def _cell(
        self, element: Element, shared_strings: list[Cell], date_styles: set[str]
    ) -> Cell:
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            item = element.find(f"{self._ns}is")
            return None if item is None else ("text", self._string(item))
        value = element.findtext(f"{self._ns}v")
        if not value:
            return None
        match cell_type:
            case "s":
                return shared_strings[int(value)]
            case "n" if element.get("s", "0") in date_styles:
                return self._moment(float(value))
            case "n" if value.lstrip("+-").isdigit():
                return "int", str(int(value))
            case "n":
                return "float", repr(float(value))
            case "b":
                return "bool", str(value in ("1", "true"))
            case "d":
                return "datetime", str(
                    datetime.fromisoformat(value).replace(tzinfo=None)
                )
        return "text", value

    def _moment(self, days: float) -> Cell:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        whole_days, fraction = divmod(days, 1)
        try:
            return "datetime", str(
                epoch
                + timedelta(days=whole_days, milliseconds=round(fraction * 86_400_000))
            )
        except OverflowError:
            return "text", "#VALUE!"


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"No such cell: {cell_ref}")
    return number


def _is_date_format(format_code: str) -> bool:
    """Return whether a number format contains a day, month or year. With hours or seconds, `m` means minutes."""
    letters = set(
        _FORMAT_LITERALS.sub("", format_code.lower().replace("[h]", "h")).split(";")[0]
    )
    return bool(letters & {"d", "y"}) or ("m" in letters and not letters & {"h", "s"})
