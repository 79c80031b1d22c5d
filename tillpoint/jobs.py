"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A job reads the exported tables it needs from `data_dir` (see
`tillpoint.sources.tables`) and hands them to the report or operator that does
the work.  Jobs that persist a result write it under a fresh folder in the
shared working folder (`tillpoint.session.shared_dir`) and return the table
read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.functions.rules import REPORT_DATE
from tillpoint.operators.catalog import open_database, quote, replace_rows, run_script
from tillpoint.operators.current import current_rows
from tillpoint.plans import (
    anonymous,
    approx,
    behaviour,
    changes,
    demand,
    identity,
    journal,
    membership,
    models,
    persons,
    products,
    quality,
    sales,
    scripts,
    upload_export,
    upload_repairs,
    uploads,
)
from tillpoint.session import new_run_dir
from tillpoint.sources.tables import Tables, table_path
from tillpoint.streaming import daily_revenue, incremental, member_updates, takeover_alerts, upload_import


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- sales -----------------------------------------------------------------

def segment_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.segment_purchase_totals(t.purchases, t.members)


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.brand_revenue(_t(spark, data_dir).purchases)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue(_t(spark, data_dir).purchases)


def industry_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.industry_monthly_revenue(t.purchases, t.members)


def members_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.members_without_purchases(t.members, t.purchases)


def offline_only_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.offline_only_members(t.members, t.purchases)


def top_members_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.top_members_by_revenue(t.purchases, t.members)


def revenue_concentration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_concentration_deciles(_t(spark, data_dir).purchases)


def member_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.member_purchase_summary(_t(spark, data_dir).purchases)


def revenue_rollup_brand_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_rollup_brand_line(_t(spark, data_dir).purchases)


def revenue_cube_gender_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.revenue_cube_gender_segment(t.purchases, t.members)


def repeat_buyer_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.repeat_buyer_rate_by_segment(t.purchases, t.members)


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.state_revenue(t.purchases, t.members, t.postal_areas)


def class_size_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.class_size_margin(_t(spark, data_dir).purchases)


def median_price_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.median_price_by_brand(_t(spark, data_dir).purchases)


def channel_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.channel_by_brand(_t(spark, data_dir).purchases)


def late_arrival_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.late_arrival_daily(_t(spark, data_dir).purchases)


def cancellation_rate_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cancellation_rate_by_brand(_t(spark, data_dir).purchases)


def brand_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.brand_monthly_share(_t(spark, data_dir).purchases)


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.orphan_purchases(t.purchases, t.members)


def member_lifetime_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.member_lifetime_margin(t.purchases, t.members)


# --- member sequences --------------------------------------------------------

def purchase_rank_in_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.purchase_rank_in_member(_t(spark, data_dir).purchases)


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.running_spend(_t(spark, data_dir).purchases)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.purchase_gaps(_t(spark, data_dir).purchases)


def price_vs_member_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.price_vs_member_range(_t(spark, data_dir).purchases)


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.purchase_sessions(_t(spark, data_dir).purchases)


def session_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.session_basket_pairs(_t(spark, data_dir).purchases)


def purchase_interval_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return behaviour.purchase_interval_by_segment(t.purchases, t.members)


def member_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.member_reactivations(_t(spark, data_dir).purchases)


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.rolling_active_buyers(_t(spark, data_dir).purchases)


def first_brand_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.first_brand_per_member(_t(spark, data_dir).purchases)


def brand_switching_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.brand_switching_matrix(_t(spark, data_dir).purchases)


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.monthly_cohort_retention(_t(spark, data_dir).purchases)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.rfm_scores(_t(spark, data_dir).purchases)


def brand_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.brand_pair_affinity(_t(spark, data_dir).purchases)


# --- members -----------------------------------------------------------------

def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.age_band_counts(_t(spark, data_dir).members)


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.registrations_by_month(_t(spark, data_dir).members)


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return membership.time_to_first_purchase(t.members, t.purchases)


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.email_domain_counts(_t(spark, data_dir).members)


def job_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.job_title_counts(_t(spark, data_dir).members)


def segment_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return membership.segment_mix_by_state(t.members, t.postal_areas)


def member_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return membership.member_localities(t.members, t.postal_areas)


def state_postcode_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return membership.state_postcode_mismatch(t.members, t.postal_areas)


def interest_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return membership.interest_revenue(t.members, t.purchases)


def online_share_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return membership.online_share_by_age_band(t.purchases, t.members)


def find_members_by_name(spark: SparkSession, data_dir: str, q: str = "ma") -> DataFrame:
    return membership.find_members_by_name(_t(spark, data_dir).members, q)


# --- upload files ------------------------------------------------------------

def _persist(spark: SparkSession, df: DataFrame, database: str, name: str) -> DataFrame:
    table = f"{quote(database)}.{name}"
    df.write.format("parquet").saveAsTable(table)
    return spark.table(table)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "uploads")
    return uploads.create_upload_tables(spark, _t(spark, data_dir).upload_lines, database)


def read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.read_upload_files(_t(spark, data_dir).upload_lines)


def infer_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.infer_upload_columns(_t(spark, data_dir).upload_lines)


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "uploads")
    report = uploads.upload_file_report(_t(spark, data_dir).upload_lines)
    return _persist(spark, report, database, "upload_file_report")


def quarantine_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "uploads")
    bad = uploads.quarantine_upload_lines(_t(spark, data_dir).upload_lines)
    return _persist(spark, bad, database, "quarantined_lines")


def import_member_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "uploads")
    table = uploads.import_uploads(
        spark, _t(spark, data_dir).upload_lines, "members", f"{quote(database)}.members_import"
    )
    return uploads.ordered_columns(spark.table(table), uploads.MEMBER_IMPORT_COLUMNS)


def import_purchase_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "uploads")
    table = uploads.import_uploads(
        spark, _t(spark, data_dir).upload_lines, "purchases", f"{quote(database)}.purchases_import"
    )
    return uploads.ordered_columns(spark.table(table), uploads.PURCHASE_IMPORT_COLUMNS)


def add_upload_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "uploads")
    return uploads.add_upload_columns(spark, _t(spark, data_dir).upload_lines, database)


def resume_member_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import member files two per commit and stop after the first commit, then restart and finish.

    The restarted run loads every file the stopped run did not record, in one
    commit; a further run finds nothing left to load.
    """
    database = open_database(spark, "uploads")
    lines = _t(spark, data_dir).upload_lines
    table, ledger = f"{quote(database)}.members_import", f"{quote(database)}.loaded_files"
    uploads.resume_import(spark, lines, table, ledger, files_per_commit=2, stop_after_commits=1)
    while uploads.resume_import(spark, lines, table, ledger) > 0:
        pass
    return uploads.ordered_columns(spark.table(table), uploads.MEMBER_IMPORT_COLUMNS)


def reimport_uploads_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-import once, then re-import in overwrite mode twice; the table holds each row once."""
    database = open_database(spark, "uploads")
    lines = _t(spark, data_dir).upload_lines
    table = uploads.import_uploads(spark, lines, "members", f"{quote(database)}.members_import")
    for _ in range(2):
        uploads.reimport_uploads_overwrite(spark, lines, table)
    return uploads.ordered_columns(spark.table(table), uploads.MEMBER_IMPORT_COLUMNS)


def import_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "uploads")
    return uploads.import_and_report(spark, _t(spark, data_dir).upload_lines, database)


def new_member_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return uploads.new_member_uploads(spark, t.upload_lines, t.members)


def upsert_member_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    database = open_database(spark, "uploads")
    merged = uploads.upsert_member_uploads(spark, t.upload_lines, t.members)
    return _persist(spark, merged, database, "members")


def upload_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_delivery_delay(spark, _t(spark, data_dir).upload_lines)


def upload_member_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.upload_member_conflicts(spark, _t(spark, data_dir).upload_lines)


def upload_changes_vs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return uploads.upload_changes_vs_table(spark, t.upload_lines, t.members)


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that repeat an earlier one, written as the list that imports take as `skip`."""
    database = open_database(spark, "uploads")
    return _persist(spark, upload_repairs.redelivered_files(_t(spark, data_dir).upload_lines), database, "repeated_files")


def repair_rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected files, load those that now pass, and keep a log of every repaired value."""
    return repair_uploads_into(spark, _t(spark, data_dir).upload_lines, open_database(spark, "uploads"))


def repair_uploads_into(spark: SparkSession, lines: DataFrame, database: str) -> DataFrame:
    """`repair_rejected_uploads` with the tables of `database`; files that a run before loaded aren't loaded again."""
    report = _replaced(spark, uploads.upload_file_report(lines), database, "first_report")
    repaired, log = upload_repairs.repair_lines(lines, report.where("not accepted"))
    repaired = _replaced(spark, repaired, database, "repaired_lines")
    _replaced(spark, log, database, "repaired_values")
    for target in uploads.DECLARED_KEYS:
        table, ledger = f"{quote(database)}.{target}_import", f"{quote(database)}.repaired_{target}_files"
        uploads.resume_import(spark, repaired, table, ledger, target=target)
    return upload_repairs.repair_report(report, uploads.upload_file_report(repaired))


def _replaced(spark: SparkSession, df: DataFrame, database: str, name: str) -> DataFrame:
    """Write a table in place of the one that an earlier run may have left."""
    table = f"{quote(database)}.{name}"
    df.write.format("parquet").mode("overwrite").saveAsTable(table)
    return spark.table(table)


def export_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write members and current purchases as CSV upload files; return the lines of the files."""
    t = _t(spark, data_dir)
    return export_files_into(spark, t.members, t.purchases, open_database(spark, "exports"))


def export_files_into(spark: SparkSession, members: DataFrame, purchases: DataFrame, database: str) -> DataFrame:
    """`export_upload_files` with the table of `database`, which from then on points to the new files."""
    date = f"{REPORT_DATE:%Y%m%d}"
    lines = upload_export.upload_lines_of(members, "members", date)
    lines = lines.unionByName(upload_export.upload_lines_of(current_rows(purchases), "purchases", date))
    return upload_export.export_files(spark, lines, new_run_dir(spark, "upload_files"), f"{quote(database)}.upload_files")


def withdraw_member_upload(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Take back the import of a member file, by default the newest; return what became of the members in it."""
    t = _t(spark, data_dir)
    database = open_database(spark, "uploads")
    table = uploads.import_uploads(spark, t.upload_lines, "members", f"{quote(database)}.members_import")
    return withdraw_upload_from(spark, t.upload_lines, t.members, table, database, file_name)


def withdraw_upload_from(
    spark: SparkSession, lines: DataFrame, members: DataFrame, table: str, database: str, file_name: str | None = None
) -> DataFrame:
    """`withdraw_member_upload` for rows imported into `table`.

    Later imports take the table `withdrawn_files` as `skip`.
    """
    withdrawn = _persist(spark, upload_repairs.files_to_withdraw(lines, file_name), database, "withdrawn_files")
    imported = uploads.ordered_columns(spark.table(table), uploads.MEMBER_IMPORT_COLUMNS)
    touched = upload_repairs.members_in_files(imported, withdrawn)
    before = uploads.merge_member_rows(imported.join(touched, "member_id", "left_semi"), lines, members.join(touched, "member_id", "left_semi"))
    before = _persist(spark, before, database, "members_before")
    kept = spark.table(table).join(withdrawn, "file_name", "left_anti")
    replace_rows(spark, kept, table)
    left = uploads.ordered_columns(spark.table(table), uploads.MEMBER_IMPORT_COLUMNS)
    restored = _persist(spark, uploads.merge_member_rows(left, lines, members), database, "members")
    return upload_repairs.withdrawal_report(before, restored)


def merge_purchase_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase log and the imported uploads as one table with a row per purchase."""
    t = _t(spark, data_dir)
    database = open_database(spark, "purchases")
    imported = uploads.import_uploads(spark, t.upload_lines, "purchases", f"{quote(database)}.purchases_import")
    merged = upload_repairs.merge_purchase_uploads(upload_repairs.log_versions(t.purchases), spark.table(imported))
    return _persist(spark, merged, database, "merged_purchases")


# --- purchase log maintenance --------------------------------------------------

DEFAULT_AS_OF = "2026-01-01 00:00:00"


def current_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "purchases")
    return _persist(spark, quality.current_purchases(_t(spark, data_dir).purchases), database, "current_purchases")


def purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.purchase_corrections(_t(spark, data_dir).purchases)


def resent_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_purchase_rows(_t(spark, data_dir).purchases)


def purchase_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.purchase_quality_issues(t.purchases, t.members)


def profile_purchase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_purchase_columns(_t(spark, data_dir).purchases)


def enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    database = open_database(spark, "purchases")
    wide = quality.enrich_purchases(t.purchases, t.members, t.postal_areas)
    return _persist(spark, wide, database, "enriched_purchases")


def purchases_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return quality.purchases_as_of(_t(spark, data_dir).purchases, as_of)


def export_purchases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "purchases_by_month")
    return quality.export_purchases_by_month(_t(spark, data_dir).purchases, out_dir)


def post_revenue_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revenue journal of the purchase log; return it by month of sale and booking."""
    database = open_database(spark, "journal")
    return journal.journal_by_month(journal.post_journal(spark, _t(spark, data_dir).purchases, f"{quote(database)}.revenue_journal"))


# --- member records ------------------------------------------------------------

def member_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    database = open_database(spark, "members")
    issues = membership.member_quality_issues(t.members, t.postal_areas)
    return _persist(spark, issues, database, "member_quality_issues")


def standardize_members(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    database = open_database(spark, "members")
    return _persist(spark, membership.standardize_members(t.members, t.postal_areas), database, "members_clean")


def _members_table(spark: SparkSession, data_dir: str, database: str) -> str:
    """A catalog copy of the member master to apply changes to."""
    table = f"{quote(database)}.members"
    _t(spark, data_dir).members.select("member_id", *changes.FIELDS).write.format("parquet").saveAsTable(table)
    return table


def apply_member_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a members table and return the current records."""
    t = _t(spark, data_dir)
    database = open_database(spark, "members")
    table = _members_table(spark, data_dir, database)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (last_change_id BIGINT)")
    merged = changes.apply_member_updates(t.members, t.member_updates)
    replace_rows(spark, merged, table)
    return spark.table(table)


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    database = open_database(spark, "members")
    return _persist(spark, changes.member_history(t.members, t.member_updates), database, "member_history")


def member_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return changes.member_segment_migration(changes.member_history(t.members, t.member_updates))


def segment_upgrade_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return changes.segment_upgrade_rate(changes.member_history(t.members, t.member_updates))


def members_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, data_dir)
    return changes.members_as_of(changes.member_history(t.members, t.member_updates), as_of)


# --- products ------------------------------------------------------------------

def build_product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "products")
    return _persist(spark, products.product_catalogue(_t(spark, data_dir).purchases), database, "products")


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    database = open_database(spark, "products")
    return _persist(spark, products.recommend_products(_t(spark, data_dir).purchases), database, "recommendations")


def build_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write member versions, products and purchase facts as tables; return the facts once their references hold."""
    t = _t(spark, data_dir)
    database = open_database(spark, "sales_star")
    versions = _persist(spark, changes.member_history(t.members, t.member_updates), database, "member_versions")
    catalogue = _persist(spark, products.product_catalogue(t.purchases), database, "products")
    facts = _persist(spark, products.purchase_facts(t.purchases, versions), database, "purchase_facts")
    products.check_references(facts, catalogue, product_id="product_id")
    products.check_references(facts, versions, member_id="member_id", member_version="version")
    return facts


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.forecast_product_demand(_t(spark, data_dir).purchases)


# --- identity ------------------------------------------------------------------

def duplicate_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.duplicate_member_pairs(_t(spark, data_dir).members)


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.member_identity_clusters(_t(spark, data_dir).members)


def similar_name_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.similar_name_members(_t(spark, data_dir).members)


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per person, the map from members to persons, and the purchases by person."""
    t = _t(spark, data_dir)
    database = open_database(spark, "persons")
    of_members = _persist(spark, identity.member_identity_clusters(t.members).select("member_id", "person_id"), database, "person_of_member")
    _persist(spark, persons.purchases_of_persons(t.purchases, of_members), database, "purchases")
    return _persist(spark, persons.merged_members(t.members, of_members, t.purchases), database, "persons")


def erase_deleted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all tables without the members deleted through the change feed; return what was erased."""
    t = _t(spark, data_dir)
    database = open_database(spark, "erasure")
    erased = persons.erased_members(t.member_updates, changes.apply_member_updates(t.members, t.member_updates))
    erased = _persist(spark, erased, database, "erased_members")
    staged = {
        target: uploads.import_uploads(spark, t.upload_lines, target, f"{quote(database)}.{target}_staged") for target in ("members", "purchases")
    }
    uploaded_members, uploaded_purchases = spark.table(staged["members"]), spark.table(staged["purchases"])
    counts = persons.erasure_report(erased, n_purchase_rows=t.purchases, n_upload_rows=uploaded_members, n_uploaded_purchases=uploaded_purchases)
    report = _persist(spark, counts, database, "erasure_report")
    written = {
        "members": persons.without_members(t.members, erased),
        "members_import": persons.without_members(uploaded_members, erased),
        "purchases": persons.without_buyers(t.purchases, erased),
        "purchases_import": persons.without_buyers(uploaded_purchases, erased),
    }
    persons.check_erased(erased, **{name: _persist(spark, df, database, name) for name, df in written.items()})
    # The tables as first imported still hold the erased members.
    for table in staged.values():
        spark.sql(f"DROP TABLE {table}")
    return report


def publish_anonymous_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write members and purchases under pseudonyms for analysis; return the published groups."""
    t = _t(spark, data_dir)
    private, public = open_database(spark, "pseudonyms"), open_database(spark, "anonymous_sales")
    described = _persist(spark, anonymous.with_pseudonyms(anonymous.described_members(t.members)), private, "members")
    published = _persist(spark, described.select("pseudonym", *anonymous.DESCRIPTION), public, "members")
    anonymous.check_group_sizes(published)
    _persist(spark, anonymous.published_purchases(t.purchases, described), public, "purchases")
    groups = _persist(spark, anonymous.published_groups(described, t.purchases), public, "groups")
    # Nobody needs to know which pseudonym is whose.
    spark.sql(f"DROP TABLE {quote(private)}.members")
    return groups


# --- approximate and sampled -----------------------------------------------------

def approx_distinct_buyers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_monthly(_t(spark, data_dir).purchases)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(_t(spark, data_dir).purchases)


def heavy_hitter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_members(_t(spark, data_dir).purchases)


def sample_purchases_by_segment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    t = _t(spark, data_dir)
    return approx.sample_purchases_by_segment(t.purchases, t.members, seed=seed)


# --- SQL scripts -------------------------------------------------------------------

def run_sql_script(spark: SparkSession, data_dir: str, script=None) -> DataFrame:
    """Register members and purchases as catalog tables and run a SQL script over them."""
    database = open_database(spark, "sql")
    for name in ("members", "purchases"):
        spark.sql(
            f"CREATE TABLE {quote(database)}.{name} USING parquet LOCATION '{table_path(data_dir, name)}'"
        )
    return run_script(spark, script or scripts.segment_revenue_script(database))


# --- streams and incremental batches ------------------------------------------------

def _stream_source(data_dir: str, name: str) -> str:
    """A glob matching the table's Parquet files, usable as a file-stream source (file or folder)."""
    return table_path(data_dir, name) + "*"

def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_daily_revenue")
    return daily_revenue.run_daily_revenue(
        spark, _stream_source(data_dir, "purchases"), f"{run}/days", f"{run}/checkpoint", files_per_batch=None
    )


def stream_apply_member_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_member_updates")
    return member_updates.run_member_updates(
        spark, _t(spark, data_dir).members, _stream_source(data_dir, "member_updates"), f"{run}/state",
        f"{run}/checkpoint", files_per_batch=None,
    )


def stream_import_purchase_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_uploads")
    database = open_database(spark, "uploads")
    return upload_import.run_upload_import(
        spark, _stream_source(data_dir, "upload_lines"), f"{run}/state", f"{run}/checkpoint",
        f"{quote(database)}.purchases_import", files_per_batch=None,
    )


def stream_account_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both streams to their end and write the alerts as a table."""
    run = new_run_dir(spark, "stream_takeover_alerts")
    alerts = takeover_alerts.run_takeover_alerts(
        spark, _stream_source(data_dir, "purchases"), _stream_source(data_dir, "member_updates"), f"{run}/state", f"{run}/checkpoint",
        files_per_batch=None,
    )
    return _persist(spark, alerts, open_database(spark, "alerts"), "takeover_alerts")


def incremental_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the purchase log one recorded day at a time, then restart once to show nothing is redone."""
    run = new_run_dir(spark, "incremental_monthly_revenue")
    purchases = _t(spark, data_dir).purchases
    incremental.run_incremental(spark, purchases, f"{run}/state")
    return incremental.run_incremental(spark, purchases, f"{run}/state")


# --- models --------------------------------------------------------------------------

def member_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return models.member_behaviour_clusters(t.purchases, t.members)


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return models.churn_risk_scores(t.purchases, t.members)
