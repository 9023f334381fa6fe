"""End-to-end CLI tests, from workbook import to report output."""

import json

import pytest

from gageledger.catalog import QUERIES
from gageledger.cli import main
from gageledger.schemas import SHEET_LAYOUT
from gageledger.sources.workbooks import TEMPLATE_FILENAME
from tests.records import event, make_payload, sheet_row
from tests.xlsx_files import build_workbook


def test_imports_workbooks_and_writes_report(spark, tmp_path, capsys):
    landing, store, report = (
        tmp_path / name for name in ("landing", "store", "report")
    )
    landing.mkdir()
    cells = sheet_row(2, "G1", b2=0.5)
    (landing / TEMPLATE_FILENAME).write_bytes(
        build_workbook([list(SHEET_LAYOUT), [cells.get(name) for name in SHEET_LAYOUT]])
    )

    for _ in range(2):
        main(["import-workbooks", str(landing), str(store), "--load-id", "first"])
        assert json.loads(capsys.readouterr().out)["imported"] == 1
    main(["query", "calibration_summary", str(store), "--output", str(report)])
    assert spark.read.parquet(str(report)).select("serial_number", "b2").collect() == [
        ("G1", 0.5)
    ]


@pytest.mark.parametrize("command", ["import-workbooks", "export", "publish"])
def test_missing_input_path_fails_without_writing(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="There is no .* at .*typo"):
        main([command, str(tmp_path / "typo"), str(tmp_path / "output")])
    assert not list(tmp_path.iterdir())


def test_publish_without_jdbc_url_reports_missing_config(spark, tmp_path):
    main(["reset", str(tmp_path / "store")])
    with pytest.raises(SystemExit, match="spark.gageledger.jdbc.url"):
        main(["publish", str(tmp_path / "store"), str(tmp_path / "held")])


def test_imports_payload_files_and_queries_as_of_date(spark, tmp_path, capsys):
    # The second line is deliberately truncated.
    line = json.dumps(
        {"seq": 1, "body": make_payload(1, "G1", event("6/10/2020"))["body"]}
    )
    (tmp_path / "in.json").write_text(f"{line}\n{line[:-9]}\n\n")
    main(["import-payload-files", str(tmp_path / "in.json"), str(tmp_path / "store")])
    assert json.loads(capsys.readouterr().out) == {
        "found": 2,
        "rejected": 1,
        "imported": 1,
    }
    for as_of, expected_count in {"2021-01-01": 0, "2022-01-01": 1}.items():
        main(
            [
                "query",
                "overdue_gages",
                str(tmp_path / "store"),
                "--as-of",
                as_of,
                "--output",
                str(tmp_path / as_of),
            ]
        )
        assert spark.read.parquet(str(tmp_path / as_of)).count() == expected_count


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())
