import json

import pytest

from lapsewatch.catalog import JOBS
from lapsewatch.cli import build_parser, main
from lapsewatch.sinks.versions import PUBLISHED
from tests.support import parse_ts, collect_tuples


def run(command, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([command, *flags])


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_applies_code_overrides_corrections_and_job_options(spark, handmade, tmp_path):
    codes_path = tmp_path / "codes.json"
    codes_path.write_text(json.dumps({"staff_prefixes": ["AO"]}))
    run(
        "contracts_ending_within",
        source=handmade,
        now="2024-01-01",
        days=121,
        codes=codes_path,
        correct="fix_addendum_account",
        output=tmp_path / "report",
    )
    report_df = spark.read.parquet(str(tmp_path / "report")).select(
        "account_code", "group_emails"
    )
    assert set(collect_tuples(report_df)) == {
        ("ACC-1", None),
        ("ACC-2", None),
        ("ACC-3", "l@example.org"),
    }


def test_exports_selected_report_for_date_range(spark, handmade, tmp_path):
    paths = {
        "source": handmade,
        "target": tmp_path / "files",
        "output": tmp_path / "rows",
    }
    run(
        "labelled_report_export",
        now="2024-01-01",
        report="contracts",
        days=120,
        **paths,
    )
    exported_df = spark.read.parquet(str(paths["output"])).orderBy("line_no")
    assert collect_tuples(exported_df.select("doc_code")) == [("C10",), ("A20",)]


def test_ledger_job_records_only_the_current_run(spark, handmade, tmp_path):
    paths = {
        "source": handmade,
        "target": tmp_path / "ledger",
        "output": tmp_path / "rows",
    }
    run("notice_ledger_run", now="2024-01-05", **paths)
    ledger_df = spark.read.parquet(str(paths["output"])).select(
        "subscription_id", "last_run"
    )
    assert sorted(collect_tuples(ledger_df)) == [
        (7, parse_ts("2024-01-05").date()),
        (9, parse_ts("2024-01-05").date()),
    ]


def test_stale_folders_lists_superseded_versions(spark, tmp_path, capsys):
    for version in (0, 1):
        (tmp_path / f"v{version:010d}-full-0a").mkdir()
        (tmp_path / f"v{version:010d}-full-0a" / PUBLISHED).touch()
    main(["stale_folders", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [str(min(tmp_path.iterdir()))]


@pytest.mark.parametrize(
    ("command", "flags"),
    [
        ("missed_days_backfill", "--first-run, --last-run"),
        ("notice_ledger_merge", "--later-now"),
    ],
)
def test_exits_when_required_arguments_are_missing(capsys, command, flags):
    with pytest.raises(SystemExit):
        run(command, source="somewhere")
    assert capsys.readouterr().err.endswith(f"{flags}\n")
