"""Builders for small .xlsx test files, and a naive reference reader for validating the production reader."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Style 0 is general, 1 to 3 are dates, 4 is a length in mm and 5 is a time of day.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="0.0000&quot; mm&quot;"/></numFmts><cellXfs>'
    + "".join(
        f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 22, 164, 165, 21)
    )
    + "</cellXfs>"
)


def build_xlsx_package(
    sheets: dict[str, str],
    shared_strings: str = "",
    active: int = 0,
    from_1904: bool = False,
) -> bytes:
    """Build an .xlsx archive from each sheet's row XML and the shared strings XML."""

    def build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships, 1)
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(sheets, 1)
    )
    sheet_rels = [
        ("worksheet", f"worksheets/sheet{n}.xml") for n in range(1, len(sheets) + 1)
    ]
    parts = {
        "_rels/.rels": build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            [
                *sheet_rels,
                ("styles", "/xl/styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ]
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for n, rows_xml in enumerate(sheets.values(), 1):
        parts[f"xl/worksheets/sheet{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_workbook(rows: list[list], sheet: str = "MAIN_INPUT") -> bytes:
    """Build a workbook with the given rows of Python values in its second (active) sheet."""
    row_elements = (
        f'<row r="{row_num}">{"".join(_cell(row_num, col_index, value) for col_index, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, 1)
    )
    return build_xlsx_package({"Cover": "", sheet: "".join(row_elements)}, active=1)


def _cell(row_num: int, col_index: int, value) -> str:
    col_letters = ("", "A", "B")[col_index // 26] + chr(ord("A") + col_index % 26)
    tag_prefix = f'<c r="{col_letters}{row_num}"'
    match value:
        case None:
            return ""
        case bool():
            return f'{tag_prefix} t="b"><v>{int(value)}</v></c>'
        case str():
            return f'{tag_prefix} t="inlineStr"><is><t xml:space="preserve">{html.escape(value)}</t></is></c>'
        case datetime():
            return f'{tag_prefix} s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    return f"{tag_prefix}><v>{value}</v></c>"


def naive_read_workbook(content: bytes) -> tuple[dict[str, dict], str] | None:
    """Return each sheet as {(row, column): (kind, text)} and the active sheet name, or None for an invalid ZIP."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    workbook_xml = parts["xl/workbook.xml"]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )
    shared_strings = [
        _extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    sheets = {}
    targets = dict(
        re.findall(r'Id="(\w+)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    for name, rel_id in re.findall(r'<sheet name="(.*?)".*?r:id="(\w+)"', workbook_xml):
        cells = sheets[name] = {}
        sheet = re.sub(r"<c [^>]*/>", "", parts[f"xl/{targets[rel_id]}"])
        for col_letters, row, attributes, body in re.findall(
            r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', sheet, re.S
        ):
            value = html.unescape("".join(re.findall(r"<v[^>]*>(.*?)</v>", body, re.S)))
            if 't="s"' in attributes:
                cell = ("text", shared_strings[int(value)])
            elif 't="b"' in attributes:
                cell = ("bool", str(value == "1"))
            elif "t=" in attributes:
                cell = ("text", value or _extract_text(body))
            elif re.search('s="[123]"', attributes):
                cell = (
                    "datetime",
                    str(
                        epoch + timedelta(milliseconds=round(float(value) * 86_400_000))
                    ),
                )
            else:
                cell = (
                    ("float", str(float(value)))
                    if re.search("[.eE]", value)
                    else ("int", str(int(value)))
                )
            cells[
                int(row),
                sum(
                    26**i * (ord(letter) - 64)
                    for i, letter in enumerate(col_letters[::-1])
                ),
            ] = cell
    return sheets, list(sheets)[int(re.search(r'activeTab="(\d+)"', workbook_xml)[1])]


def _extract_text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"<t\b[^>]*>(.*?)</t>", xml, re.S)))
