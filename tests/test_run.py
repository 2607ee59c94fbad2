"""End-to-end tests for a pricing run on a CSV scrape: outputs, failure recovery and the CLI."""

import csv
import shutil
from dataclasses import fields
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farefence.analyses.reports import REPORT_TITLES
from farefence.cli import main
from farefence.config import PricingConfig
from farefence.plans import publishing
from farefence.plans.run import STAGES, StageError, run_pricing, run_stage
from farefence.schema import LISTING_COLUMNS
from farefence.sources.files import read_scrape, with_listing_ids
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages.ingest import MissingColumnsError
from tests.builders import csv_text, make_df, ours, rivals, make_raw_listing
from tests.comparing import index_by_key

LISTINGS = [
    ours("20:00", 710, bus_type="Sleeper\n(2+1)"),
    ours("21:00", 1000, available_seats=30),
    ours("21:00", 5),
    ours("22:00", 400, available_seats=2),
    ours("22:10", 900),
    *rivals(680, 710, 750),
]
SCRAPED_CSV = csv_text(
    (make_raw_listing(row, remark=f"note {n}") for n, row in enumerate(LISTINGS)),
    [*LISTING_COLUMNS, "remark"],
)


def read_csv(folder, name: str) -> list[dict]:
    part_files = sorted(Path(folder, f"{name}.csv").glob("part-*"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def written(report) -> list[str]:
    return [stage.table for stage in report.stages if stage.status == "written"]


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    scrape_path = tmp_path_factory.mktemp("run") / "scrape.csv"
    scrape_path.write_text(SCRAPED_CSV)
    assert main(["run", str(scrape_path), str(scrape_path.parent / "out")]) == 0
    return str(scrape_path), OutputFolder(spark, str(scrape_path.parent / "out"))


@pytest.fixture
def scrape(first_run, folder) -> str:
    """Copy a completed run's outputs into ``folder`` and return the input CSV path."""
    shutil.copytree(first_run[1].path, folder.path)
    return first_run[0]


def test_writes_all_output_tables(scrape, folder):
    final_rows = read_csv(folder.path, "final_output")
    assert [(row["listing_id"], row["urgency_label"]) for row in final_rows] == [
        ("2", "URGENT"),
        ("4", "OPPORTUNITY"),
        ("5", "HIGH"),
        ("1", "OPTIMAL"),
    ]
    expected_counts = {
        "peer_groups": 12,
        "peer_summary": 4,
        "flags": 4,
        "executive_summary": 1,
    }
    assert {
        name: len(read_csv(folder.path, name)) for name in expected_counts
    } == expected_counts

    assert [row["status"] for row in read_csv(folder.path, "run_report")] == [
        "written"
    ] * 7

    stored_cols = folder.read_table("validated").columns
    assert {"remark", "doj", "is_seater"} <= set(
        stored_cols
    ) and "bp_count" not in stored_cols
    log = read_csv(folder.path, "ingestion_log")
    warnings = " ".join(entry["message"] for entry in log if entry["level"] == "WARN")
    assert (
        "remark" in warnings
        and "bp_count" in warnings
        and "1 rows dropped as rep" in warnings
    )


def test_missing_columns_fail_before_anything_is_written(spark, tmp_path, folder):
    scrape_path = tmp_path / "narrow.csv"
    scrape_path.write_text(csv_text([make_raw_listing(ours())], LISTING_COLUMNS[1:]))
    with pytest.raises(MissingColumnsError, match="route_number"):
        run_pricing(spark, str(scrape_path), folder.path)
    assert main(["run", str(scrape_path), folder.path]) == 1
    assert not Path(folder.path).exists()


def test_warns_if_no_own_listing_remains(spark, folder, caplog):
    raw_df = make_df(spark, "raw_listings", map(make_raw_listing, rivals(700)))
    publishing.publish_validated(raw_df, folder, PricingConfig())
    assert "No listing of 'Ownline' remains; most are of ['Rival 0']" in caplog.messages


def test_run_reports_data_quality_findings(scrape, folder, caplog):
    findings = read_csv(folder.path, "run_findings")
    counts = {
        (row["check_name"], row["detail"]): int(row["row_count"]) for row in findings
    }
    assert counts["peer_pairs", ""] == 12 and counts["urgency_label", "URGENT"] == 1
    assert {row["level"] for row in findings} == {"INFO"}

    invalid_time_cols = {
        "departure_time": lit("9 pm"),
        "departure_mins": lit(None).cast("int"),
    }
    features_df = materialize(
        folder.read_table("featured").withColumns(invalid_time_cols)
    )
    folder.write_table("featured", features_df)
    publishing.publish_findings(folder, PricingConfig())
    assert caplog.messages[-1] == "7 listings have a departure time that cannot be read"
    assert (
        folder.read_table("run_findings").filter("detail = '9 pm'").first().row_count
        == 7
    )


def test_threshold_change_reruns_only_affected_stages(spark, scrape, folder):
    assert written(run_pricing(spark, scrape, folder.path)) == []
    report = run_pricing(spark, scrape, folder.path, PricingConfig(occupancy_low=0.6))
    assert written(report) == ["final_output", "executive_summary"]
    assert folder.read_table("executive_summary").first().urgent == 2


def test_input_change_reruns_affected_stages(spark, scrape, folder, tmp_path):
    truncated_path = tmp_path / "shorter.csv"
    truncated_path.write_text(SCRAPED_CSV.rsplit("\n", 2)[0])
    report = run_pricing(spark, str(truncated_path), folder.path, stages=STAGES[:2])
    assert written(report) == ["validated", "featured"]


def test_config_fields_are_tracked_by_stages():
    tracked_settings = {name for stage in STAGES for name in stage.settings}
    assert {field.name for field in fields(PricingConfig)} - tracked_settings == {
        "rating_band_width"
    }


def test_partially_written_table_is_not_reused(spark, scrape, folder, first_run):
    def fail_after_partial_write(summary_df, output_folder, config):
        publishing.publish_flags(summary_df.limit(1), output_folder, config)
        raise OSError("disk full")

    failing_stage = STAGES[4]._replace(publish=fail_after_partial_write, settings=())
    with pytest.raises(StageError) as exc_info:
        run_pricing(
            spark, scrape, folder.path, stages=[*STAGES[:4], failing_stage, *STAGES[5:]]
        )
    assert [stage.status for stage in exc_info.value.report.stages] == [
        *["reused"] * 4,
        "failed",
    ]
    with pytest.raises(RuntimeError, match="never completed"):
        run_stage(spark, folder.path, "final_output")

    report = run_pricing(spark, scrape, folder.path)
    assert [stage.attempt for stage in report.stages] == [1, 1, 1, 1, 3, 3, 3]
    expected_df = first_run[1].read_table("final_output")
    assert index_by_key(folder.read_table("final_output")) == index_by_key(expected_df)


def test_stage_runs_standalone_without_context_columns(first_run, folder):
    context_cols = ["available_seats", "days_to_departure", "dtd_bucket"]
    folder.write_table("flags", first_run[1].read_table("flags").drop(*context_cols))
    assert main(["stage", folder.path, "final_output"]) == 0
    final_df = folder.read_table("final_output")
    assert not set(context_cols) & set(final_df.columns)
    assert final_df.agg(F.max("revenue_impact_est")).first()[0] == 310


def test_report_uses_display_headers_and_sorts_high_before_opportunity(
    scrape, folder, capsys
):
    assert main(["report", folder.path]) == 0
    report_rows = read_csv(folder.path, "flagging_report")
    assert (
        list(report_rows[0]) == list(REPORT_TITLES.values())
        and len(report_rows[0]) == 27
    )
    assert [row["Urgency"] for row in report_rows] == [
        "URGENT",
        "HIGH",
        "OPPORTUNITY",
        "OPTIMAL",
    ]
    assert read_csv(folder.path, "report_kpis")[0]["market_stance"] == "dearer"
    assert len(read_csv(folder.path, "peer_detail_sample")) == 12
    assert len(read_csv(folder.path, "label_distribution_report")) == 7
    assert folder.read_table("dashboard_peers").count() == 3 * 4

    main(["show", folder.path, "dashboard_listings"])
    assert capsys.readouterr().out.startswith("4 rows")


def test_cli_runs_job_by_name_with_config_file(spark, odd_dir, folder, tmp_path):
    config_path = tmp_path / "alder.json"
    config_path.write_text('{"our_operator": "Alder"}')
    assert (
        main(
            ["--config", str(config_path), "job", "top_operators", odd_dir, folder.path]
        )
        == 0
    )
    top_operators_df = folder.read_table("top_operators")
    assert top_operators_df.filter("is_own <> (operator_name = 'Alder')").isEmpty()


def test_listing_ids_follow_file_order_across_splits(spark, tmp_path):
    for name, start_id in (("a.csv", 1), ("b.csv", 21)):
        num_rows = 20 if start_id == 1 else 200
        rows = (
            make_raw_listing(ours(), route_number=n)
            for n in range(start_id, start_id + num_rows)
        )
        (tmp_path / name).write_text(csv_text(rows))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    scrape_df = with_listing_ids(
        read_scrape(small_split_session, str(tmp_path), "csv", multi_line=False)
    )
    assert sorted(scrape_df.select("listing_id", "route_number").collect()) == [
        (n, str(n)) for n in range(1, 221)
    ]
