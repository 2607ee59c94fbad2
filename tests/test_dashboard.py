from collections import Counter

from farefence.analyses.dashboard import BREAKDOWNS, LABEL_COLOURS
from farefence.definitions import sql_definitions
from farefence.plans.reports import dashboard_dataset_refresh
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_dashboard_tables_reconcile_with_executive_summary(spark, odd_dir, folder):
    facts = collect_rows(
        dashboard_dataset_refresh(spark, odd_dir, output_dir=folder.path)
    )
    summary = run_sql(sql_definitions()["executive_summary"], odd_dir)
    measures_df = folder.read_table("dashboard_measures")
    overall_df = measures_df.filter("breakdown = 'all'").select(*summary.column_names)
    assert_same_rows(collect_rows(overall_df), collect_rows(summary))

    totals = Counter()
    for row in collect_rows(measures_df):
        totals[row["breakdown"]] += row["total_listings"]
    for row in collect_rows(folder.read_table("dashboard_labels")):
        totals[row["label_kind"]] += row["listings"]
    assert +totals == dict.fromkeys(["all", *BREAKDOWNS, "flag", "urgency"], len(facts))

    for row in facts:
        assert row["flag_colour"] == LABEL_COLOURS.get(row["final_flag"], "#757575")
        assert (row["occupancy_band"] == "Unknown") == (row["occupancy_pct"] is None)
        deviation = row["price_deviation_pct"]
        is_within_band = deviation is not None and -5 <= deviation < 5
        assert (row["deviation_band"] == "In line") == is_within_band
