import pytest

from martwright import Warehouse, cli
from martwright.operators.quality import AuditError
from martwright.plans import refresh
from martwright.plans.census.staging import PROFILES
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    frame,
    count_scanned_rows,
    stopping_at_publication,
)

# Synthetic input: two names for the same location, one malformed line, and one census percentage per profile.
REPORT_CSV = """Header
1,Travis,Texas,US,2020-12-31 04:00:00,30.5,-97.5,10,4,0,6,"Travis, Texas, US",1,1
,,"Austin, TX",US,12/31/20 4:00,30.5,-97.5,9,2,0,7,,1,1
too short
"""
CENSUS_CSV = """ Label ,United States!!Estimate,United States!!Margin of Error,United States!!Percent
ANCESTRY,,,
  Dutch,250,±5,25%
"""
RULES_CSV = """Header
1,social,subcategory,ancestry,Dutch,,,,,,false
"""


@pytest.fixture
def command(tmp_path, warehouse):
    for subdir in ("reports", "census"):
        (tmp_path / subdir).mkdir()
    (tmp_path / "reports" / "12-31-2020.csv").write_text(REPORT_CSV)
    (tmp_path / "rules.csv").write_text(RULES_CSV)
    for profile in PROFILES:
        (tmp_path / "census" / f"{profile}.csv").write_text(
            CENSUS_CSV, encoding="utf-8"
        )
    options = {
        "reports": tmp_path / "reports",
        "census": tmp_path / "census",
        "rules": tmp_path / "rules.csv",
        "warehouse": warehouse.root.location,
        "name": warehouse.name,
        "run-id": "first",
    }
    return ["refresh", *[f"--{name}={value}" for name, value in options.items()]]


def test_interrupted_refresh_resumes_and_skips_completed_stages(
    spark, warehouse, command, capsys
):
    with stopping_at_publication(after=3), pytest.raises(SimulatedCrash):
        cli.main(command)
    committed_tables = warehouse.tables()
    assert "mart.cases" in committed_tables and "resolved.cases" not in committed_tables

    cli.main(command)
    assert committed_tables.items() <= warehouse.tables().items()
    row_counts = {
        stage: warehouse.read(table).count()
        for stage, table in refresh.STAGE_TABLES.items()
    }
    assert row_counts == dict(
        staged=2,
        rejected_lines=1,
        locations=2,
        cases=2,
        resolved_locations=1,
        resolved_cases=1,
        profiles=4,
    )
    assert_rows_equal(
        spark.table("test_reports.deaths_by_ancestry"), [("Dutch", 25, 150.0)]
    )

    cli.main(["show", "--warehouse", warehouse.root.location])
    cli.main(
        ["show", "--warehouse", warehouse.root.location, "quarantine.report_lines"]
    )
    cli.main(["history", "--warehouse", warehouse.root.location])
    stdout = capsys.readouterr().out
    assert "resolved.crosswalk\n" in stdout and "too_short" in stdout
    assert stdout.count("first/mart: {") == 1


def test_single_day_view_scans_one_month_after_refresh(spark, command, tmp_path):
    (tmp_path / "reports" / "01-31-2021.csv").write_text(
        REPORT_CSV.replace("2020-12-31", "2021-01-31")
    )
    cli.main(command)
    view_df = spark.table("test_reports.deaths_by_ancestry")
    assert view_df.collect() and (
        count_scanned_rows(view_df, "mart/cases"),
        spark.table("test_mart.cases").count(),
    ) == (2, 3)


def test_views_are_not_published_after_failed_audit(spark, tmp_path, monkeypatch):
    def failing_build_mart(draft, reports):
        raise AuditError("cases_foreign_key")

    monkeypatch.setattr(refresh, "build_mart", failing_build_mart)
    warehouse = Warehouse(spark, str(tmp_path), "unsound")
    input_dfs = [
        frame(spark, name, [])
        for name in ("report_lines", "census_profiles", "profile_rules")
    ]
    with pytest.raises(AuditError):
        refresh.refresh(warehouse, "first", *input_dfs)
    assert not spark.catalog.databaseExists("unsound_reports")


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "The 10 apps with the most reviews" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "most_reviewed_apps",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
