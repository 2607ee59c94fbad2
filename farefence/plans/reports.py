"""Reporting and dashboard jobs for the pricing team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farefence.analyses import dashboard, matching, reports
from farefence.analyses.benchmarks import filter_by_similarity
from farefence.config import DEFAULTS, PricingConfig
from farefence.plans import archive, publishing
from farefence.sources import tables
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize
from farefence.stages.markets import Markets
from farefence.stages.peers import pair_with_peers
from farefence.stages.urgency import rank_by_priority


def publish_report(folder: OutputFolder, legend: DataFrame) -> DataFrame:
    """Write the report CSVs from a completed run's tables and return the main report table."""
    final_df = folder.read_table("final_output")
    kpis_df = folder.publish("report_kpis", reports.compute_headline_metrics(final_df))
    summary_total = folder.read_csv("executive_summary").first().total_listings
    if int(summary_total) != kpis_df.first().total_listings:
        raise RuntimeError(
            f"The summary and final table in {folder.path} are of different runs"
        )
    folder.write_csv(
        "label_distribution_report", reports.count_labels(final_df, legend)
    )
    folder.write_csv(
        "peer_detail_sample", reports.get_detail_pairs(folder.read_table("peer_groups"))
    )

    report_df = folder.write_table(
        "flagging_report", reports.build_report_table(final_df)
    )
    display_columns = (
        col(name).alias(title) for name, title in reports.REPORT_TITLES.items()
    )
    folder.write_csv(
        "flagging_report", report_df.orderBy("report_position").select(*display_columns)
    )
    return report_df


def publish_dashboard(
    final_df: DataFrame,
    legend: DataFrame,
    folder: OutputFolder,
    config: PricingConfig = DEFAULTS,
) -> DataFrame:
    """Overwrite the dashboard's fact, label and measure tables, and return the fact table."""
    facts_df = folder.write_table(
        "dashboard_listings", dashboard.build_listing_facts(final_df, config)
    )
    folder.write_table(
        "dashboard_labels", dashboard.build_label_dimension(facts_df, legend)
    )
    folder.write_table("dashboard_measures", dashboard.compute_measures(facts_df))
    return facts_df


def publish_peer_filter(markets: Markets, folder: OutputFolder) -> DataFrame:
    """Overwrite and return the dashboard's peer counts and benchmarks by similarity score."""
    return folder.write_table("dashboard_peers", filter_by_similarity(markets))


def export_flagging_report(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the archive, write its tables and publish the report from them in priority order."""
    folder = OutputFolder.for_job(spark, "report", output_dir)
    scored_df = materialize(archive.scored(spark, data_dir, config))
    folder.write_table("final_output", rank_by_priority(scored_df))
    pairs_df = pair_with_peers(
        archive.load_markets_with_operator_sizes(spark, data_dir, config)
    )
    folder.write_table("peer_groups", pairs_df)
    publishing.publish_executive_summary(scored_df, folder)
    return publish_report(folder, tables.report_labels(spark, data_dir))


def dashboard_dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the dashboard's typed, banded and colour-coded tables and its measures."""
    folder = OutputFolder.for_job(spark, "dashboard", output_dir)
    legend = tables.report_labels(spark, data_dir)
    return publish_dashboard(
        archive.scored(spark, data_dir, config), legend, folder, config
    )


def dashboard_peer_filter(
    spark: SparkSession,
    data_dir: str,
    config: PricingConfig = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the dashboard's peer counts and median prices for each similarity threshold."""
    folder = OutputFolder.for_job(spark, "dashboard-peers", output_dir)
    return publish_peer_filter(archive.markets(spark, data_dir, config), folder)


def report_kpis(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Compute the report's headline KPIs."""
    return reports.compute_headline_metrics(archive.scored(spark, data_dir, config))


def label_distribution_report(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Count listings per flag and urgency label, including each label's description."""
    legend = tables.report_labels(spark, data_dir)
    return reports.count_labels(archive.scored(spark, data_dir, config), legend)


def peer_detail_sample(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Return the first 5,000 peer pairs for the report's detail page."""
    return reports.build_detail_pairs_from_markets(
        archive.load_markets_with_operator_sizes(spark, data_dir, config)
    )


def actionable_worklist(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Return each route's mispriced listings in priority order."""
    return reports.build_work_lists(archive.scored(spark, data_dir, config))


def route_scorecard(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Rank routes by revenue at stake."""
    return reports.score_routes(archive.scored(spark, data_dir, config))


def investigate_diagnosis(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Suggest likely causes of low occupancy on low-priced listings."""
    return reports.diagnose_slow_sellers(archive.markets(spark, data_dir, config))


def verification_sample(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Sample low-confidence flags from each route for manual review."""
    return reports.sample_for_verification(archive.scored(spark, data_dir, config))


def peer_match_funnel(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Count the candidate pairs remaining after each matching step, per route."""
    return matching.build_match_funnel(archive.markets(spark, data_dir, config))


def thin_peer_listings(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Return our listings that needed the relaxed window, and why some still lack peers."""
    return matching.explain_sparse_peer_groups(archive.markets(spark, data_dir, config))


def unmatched_own_listings(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Return our listings that have no peers and must be priced manually."""
    return matching.find_unmatched(archive.markets(spark, data_dir, config))


def closest_competitors(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULTS
) -> DataFrame:
    """Return the five most frequently matched competitors on each route."""
    return matching.get_top_competitors(archive.markets(spark, data_dir, config))
