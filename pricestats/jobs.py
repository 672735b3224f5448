"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, runs one survey query over the whole tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestats.functions.numbers import pct_change
from pricestats.operators import aggregate, clean as clean_ops, compare, quality, reports
from pricestats.plans.flow import KEPT_COLUMNS, SurveyFlow
from pricestats.sources.tables import SurveyTables


def _flow(spark: SparkSession, base_dir: str, due_only: bool = False) -> SurveyFlow:
    return SurveyFlow.from_tables(SurveyTables(spark, base_dir), due_only=due_only)


def _only(df: DataFrame, module: str | None = None, period: dt.date | None = None, column: str = "period") -> DataFrame:
    """Rows of one module and period where they are given."""
    if module is not None:
        df = df.filter(F.col("module") == module)
    return df if period is None else df.filter(F.col(column) == F.lit(period))


# -- cleaning -----------------------------------------------------------------

def clean_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted quotes with a usable price, codes and pack fields cleaned."""
    return _flow(spark, base_dir).clean.select(*clean_ops.CLEAN_COLUMNS)


def rejected_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes failing the status or price test, with the first failing test."""
    return _flow(spark, base_dir).rejected


def build_article_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog lookup key of every raw quote by its module's key mode."""
    t = SurveyTables(spark, base_dir)
    return clean_ops.build_article_key(t.price_quotes, t.survey_modules)


def quote_contract_violations(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Every contract rule that each clean quote breaks; a strict check fails if there are any."""
    violations = clean_ops.quote_contract_violations(_flow(spark, base_dir).clean)
    clean_ops.enforce_contract(violations, strict)
    return violations


def geography_contract_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken rules of the municipality table."""
    return clean_ops.geography_contract_violations(SurveyTables(spark, base_dir).municipalities)


def workbook_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean quotes from the data sheets of delivered survey workbooks."""
    from pricestats.operators import workbooks

    t = SurveyTables(spark, base_dir)
    return workbooks.workbook_import(t.workbook_rows, t.survey_modules)


# -- lookups and quality ----------------------------------------------------------

def enrich_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean quotes matched to geography, group and product."""
    from pricestats.operators.enrich import ENRICHED_COLUMNS

    return _flow(spark, base_dir).enriched.select(*ENRICHED_COLUMNS)


def unmatched_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean quotes leaving the flow at a lookup, with the first failed one."""
    return _flow(spark, base_dir).unmatched


def deduplicate_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched quotes marked as first occurrence or duplicate."""
    from pricestats.session import materialise

    # The quotes are cleaned once: what tells duplicates apart is stored in place of their texts.
    quotes = quality.with_digest(_flow(spark, base_dir).enriched).select("row_id", "module", "period", *quality.DIGEST)
    return quality.mark_duplicates(materialise(quotes)).select("row_id", "module", "period", "is_duplicate", "kept_row_id")


def quote_cv_annotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept quotes with their cell's quote count and CV."""
    return quality.quote_cv_annotation(_flow(spark, base_dir).storing("kept").kept)


def cell_dispersion_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, range, mean and CV per cell and CPC."""
    return quality.cell_dispersion_report(_flow(spark, base_dir).kept_with("dept_name", "muni_name"))


def high_dispersion_alert(spark: SparkSession, base_dir: str, threshold: float = 30.0) -> DataFrame:
    """Dispersion rows with CV above the threshold."""
    return quality.high_dispersion_alert(quality.cell_dispersion_report(_flow(spark, base_dir).kept_with("dept_name", "muni_name")), threshold)


def outlier_review_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept quotes stamped with the review code of their cell."""
    return _flow(spark, base_dir).storing("kept").review_codes


# -- cells and comparison -------------------------------------------------------

def cell_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell averages with modal CPC and the disclosure flag."""
    return _flow(spark, base_dir).cells.select(*aggregate.CELL_COLUMNS)


def modal_cpc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent CPC per product, module and period."""
    return aggregate.modal_cpc(_flow(spark, base_dir).kept)


def disclosure_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published and suppressed cells, listed separately."""
    return aggregate.disclosure_listings(_flow(spark, base_dir).cells)


def compare_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published cells compared with one module step earlier."""
    return _flow(spark, base_dir).compared.select(*compare.COMPARED_COLUMNS)


def all_cell_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell compared with the previous published cells."""
    return compare.compared_with_previous(_flow(spark, base_dir).with_previous)


def dropped_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market prices published one survey step ago but not now, with the cause."""
    from pricestats.operators import dropped, enrich
    from pricestats.plans.flow import due_quotes

    f = _flow(spark, base_dir).storing("cells")
    refused = f.tagged.filter(F.col("reject_reason").isNotNull())
    refused = enrich.enrich_quotes(enrich.match_lookups(refused, f.municipalities, f.group_catalog, f.product_catalog))
    return dropped.dropped_markets(f.cells, refused, due_quotes(f.raw, f.modules), f.modules)


def disclosure_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published market prices that rest on too few different outlets."""
    from pricestats.operators import disclosure

    f = _flow(spark, base_dir)
    return disclosure.disclosure_audit(f.kept_with("source"), f.modules)


# -- publication ----------------------------------------------------------------

def group_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compared cells per group, with whether the module reports the group."""
    f = _flow(spark, base_dir)
    return reports.group_selection(f.compared, f.modules)


def municipal_price_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported markets' current and previous means with change and trend."""
    return reports.municipal_price_report(_flow(spark, base_dir).reported)


def grouped_report_files(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The municipal price report written to a folder for each module, period and
    product group, in publication order, and read back."""
    from pricestats.operators.ranking import numbered_within

    f, store = _flow(spark, base_dir), _store(spark, "reports", store_dir)
    rows = numbered_within(reports.municipal_price_report(f.reported), ["module", "period", "product_group"], reports.REPORT_ORDER)
    # The folder's name can't tell every text apart, so the group stays a column too.
    rows = rows.withColumn("folder", F.concat(F.lit("group "), "product_group"))
    run = store.new_run()
    stored = store.write(rows, "municipal_prices", run, within=["folder"], order=["position"])
    store.publish(f.raw.select("module", "period").distinct(), ["municipal_prices"], run)
    return (store.read("municipal_prices") or stored).select(
        "module", "period", "product_group", "position", "dept_code", "dept_name", "muni_code", "muni_name", "market", "cpc",
        "product", "prev_mean", "mean_price", "change_pct", "coverage", "trend",
    )


def publish_all_reports(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, module: str | None = None, period: dt.date | None = None
) -> DataFrame:
    """Every report of every module and period, or of those given, written in one run; returns the rows of each sheet."""
    from pricestats.plans import publishing

    return publishing.publish_reports(_flow(spark, base_dir), _store(spark, "publication", store_dir), lambda df: _only(df, module, period))


def group_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained price index per product group from markets priced in successive periods."""
    f = _flow(spark, base_dir)
    return reports.group_price_index(reports.municipal_price_report(f.reported), f.modules)


def trend_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported markets per product by trend."""
    return reports.trend_table(_flow(spark, base_dir).reported)


def annex_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipal price report with product name and presentation."""
    return reports.annex_report(_flow(spark, base_dir).reported)


def publication_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: markets up, down, stable, without data, and the range of means."""
    return reports.publication_summary(_flow(spark, base_dir).reported)


def product_name_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog products split into name and presentation."""
    return reports.product_name_split(SurveyTables(spark, base_dir).product_catalog)


# -- history and reviews --------------------------------------------------------

def latest_four_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review slots of the four latest periods for every report period."""
    from pricestats.operators import history

    return history.latest_four_periods(_flow(spark, base_dir).enriched)


def rolling_history(
    spark: SparkSession, base_dir: str, module: str | None = None, report_period: dt.date | None = None
) -> DataFrame:
    """Enriched quotes of the four latest periods up to ``report_period``, by
    default each module's newest; of all modules or of one."""
    from pricestats.operators import history

    enriched = _flow(spark, base_dir).enriched
    if module is not None:
        enriched = enriched.filter(F.col("module") == module)
    if report_period is not None:
        enriched = enriched.filter(F.col("period") <= F.lit(report_period))
    slots = history.slots_for(enriched, history.latest_report_periods(enriched))
    return history.rolling_history(enriched, slots)


def four_period_review(
    spark: SparkSession, base_dir: str, module: str | None = None, report_period: dt.date | None = None
) -> DataFrame:
    """Four-period review of outlets and products, by default for every module and report period."""
    from pricestats.operators import history
    from pricestats.session import materialise

    # The review reads the quotes several times, but only a few of their columns.
    enriched = materialise(_only(_flow(spark, base_dir).enriched, module).select(*history.REVIEWED_COLUMNS))
    return history.four_period_review(enriched, _only(history.latest_four_periods(enriched), None, report_period, "report_period"))


def four_period_wide_tables(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The four-period review as three tables with a column for each slot, stored apart."""
    from pricestats.operators import history

    # The review is dealt out by module and period once; the tables are written as it is read.
    review, store = _store(spark, "four-period-review", None), _store(spark, "four-periods", store_dir)
    run = store.new_run()
    rows = review.write(four_period_review(spark, base_dir).withColumnRenamed("report_period", "period"), "review", run)
    rows = history.four_period_wide_tables(rows.withColumnRenamed("period", "report_period")).withColumnRenamed("report_period", "period")
    counts, means, cvs = [
        store.write(rows.filter(F.col("table_name") == name), stage, run, clustered=True) for name, stage in history.WIDE_TABLES.items()
    ]
    wide = counts.unionByName(means).unionByName(cvs)
    store.publish(wide.select("module", "period").distinct(), list(history.WIDE_TABLES.values()), run)
    return wide.withColumnRenamed("period", "report_period").select(
        "module", "report_period", "table_name", "cpc", "source", "product", *[f"slot_{s}" for s in history.SLOTS], *history.CHANGES
    )


def gap_candidates(spark: SparkSession, base_dir: str, module: str | None = None, period: dt.date | None = None) -> DataFrame:
    """Reviewed outliers to check against history, by default of all modules and periods."""
    from pricestats.operators import review

    t = SurveyTables(spark, base_dir)
    return review.gap_candidates(_only(t.reviewed_outliers, module, period), t.survey_modules)


def series_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series identifier of every history row and reviewed outlier."""
    from pricestats.operators import review

    t = SurveyTables(spark, base_dir)
    return review.series_ids(t.price_history, t.reviewed_outliers)


def last_price_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last price per series and month from the long history."""
    from pricestats.operators import review

    return review.last_price_per_month(SurveyTables(spark, base_dir).price_history)


def gap_review(spark: SparkSession, base_dir: str, module: str | None = None, period: dt.date | None = None) -> DataFrame:
    """Gap candidates against every other month of their series' history."""
    from pricestats.operators import review

    t = SurveyTables(spark, base_dir)
    candidates = gap_candidates(spark, base_dir, module, period)
    return review.gap_review(candidates, review.last_price_per_month(t.price_history))


def gap_review_wide(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The gap review as sheets, one for each module and period, with aligned months."""
    from pricestats.operators import review
    from pricestats.session import materialise
    from pricestats.sources.sinks import write_sheets

    t = SurveyTables(spark, base_dir)
    candidates = review.gap_candidates(t.reviewed_outliers, t.survey_modules)
    wide = materialise(review.gap_review_wide(candidates, review.last_price_per_month(t.price_history)))
    write_sheets(review.gap_review_lines(wide), _store(spark, "gap-review", store_dir).path("sheets"))
    return wide


def last_known_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last earlier price of the same series for every quote without a previous published price."""
    from pricestats.operators import review
    from pricestats.session import materialise

    t, f = SurveyTables(spark, base_dir), _flow(spark, base_dir)
    # Modules without gap review look up no prices, so their quotes are left out before they are cleaned.
    reviewed = f.modules.filter("gap_review").select("module")
    f = f.with_raw(f.raw.join(reviewed, "module", "left_semi"))
    monthly = review.last_price_per_month(t.price_history.join(reviewed, "module", "left_semi"))
    # Stored first: with the next step, the cleaning would be more code than the JVM compiles.
    quotes = materialise(f.matched.select(*dict.fromkeys([*KEPT_COLUMNS, *quality.DUPLICATE_KEY, "unmatched_reason"])))
    # Repetitions of a quote are of its series, so both steps share one exchange.
    quotes = quality.with_digest(quotes)
    known = review.last_known_prices(quotes, quotes, monthly, [*KEPT_COLUMNS, *quality.DIGEST, "unmatched_reason"])
    f = f.with_stage("kept", materialise(quality.kept_quotes(known.filter("unmatched_reason IS NULL"), [*KEPT_COLUMNS, "series_id", *review.REFERENCE])))
    unpriced = materialise(compare.market_products(f.with_previous).filter("prev_sum IS NULL").select(*quality.QUOTE_CELL))
    return f.kept.join(unpriced, quality.QUOTE_CELL, "left_semi").select(
        "row_id", "module", "period", "series_id", "price", *review.REFERENCE, pct_change("price", "ref_price").alias("change_pct")
    )


# -- thematic review ------------------------------------------------------------

def _thematic_inputs(spark: SparkSession, base_dir: str):
    from pricestats.operators import thematic
    from pricestats.plans.calendar import due_periods

    f = _flow(spark, base_dir)
    return f, thematic.previous_national_range(f.cells, f.modules, due_periods(f.modules, f.raw))


def multi_level_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote statistics at national, department and municipal level."""
    from pricestats.operators import thematic

    return thematic.multi_level_benchmarks(_flow(spark, base_dir).enriched)


def previous_national_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous period's national range of published market means."""
    _, prev_range = _thematic_inputs(spark, base_dir)
    return prev_range.select("module", "period", "product", "prev_mean", "prev_min", "prev_max")


def price_band_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes of thematic modules outside the previous national band."""
    from pricestats.operators import thematic

    # Without benchmarks, only what tells cells and repeated quotes apart is needed.
    quotes, prev_range = _thematic_quotes(spark, base_dir, [*KEPT_COLUMNS, *quality.DUPLICATE_KEY])
    return thematic.price_band_flags(quotes, prev_range)


def _thematic_quotes(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The enriched quotes of the thematic modules, or some of their columns, and their previous national range.

    Both are stored, so the raw quotes are cleaned once, and the range, one row
    for each product and period, can be sent to the quotes.  Quotes of other
    modules are left out before they are cleaned.
    """
    from pricestats.operators import thematic
    from pricestats.plans.calendar import due_periods
    from pricestats.session import materialise

    f = _flow(spark, base_dir)
    quotes = f.with_raw(thematic.thematic_quotes(f.raw, f.modules)).enriched
    f = f.with_stage("enriched", materialise(quotes.select(*dict.fromkeys(columns or quotes.columns))))
    return f.enriched, materialise(thematic.previous_national_range(f.cells, f.modules, due_periods(f.modules, f.raw)))


def thematic_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes of thematic modules with benchmarks, range, flag and deviations."""
    from pricestats.operators import thematic

    return thematic.thematic_review(*_thematic_quotes(spark, base_dir))


# -- catalogs ---------------------------------------------------------------------

def short_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup key cut from every catalog-master key."""
    from pricestats.operators import catalogs

    return catalogs.short_keys(SurveyTables(spark, base_dir).catalog_master)


def catalog_derivation(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Group and product lookups derived from the catalog master and stored as two key/value tables."""
    from pricestats.operators import catalogs
    from pricestats.session import materialise

    derived = materialise(catalogs.catalog_derivation(SurveyTables(spark, base_dir).catalog_master))
    _store(spark, "catalogs", store_dir).replace(catalogs.key_values(derived.withColumnRenamed("short_key", "article_key")))
    return derived


def _merged_catalogs(t: SurveyTables, groups: DataFrame, products: DataFrame) -> DataFrame:
    from pricestats.operators import catalogs

    return catalogs.catalog_upsert(groups, products, t.catalog_updates, t.survey_modules)


def catalog_upsert(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Catalogs with the characteristic-module updates merged in; both stored tables switch at once.

    A store that holds catalogs already is updated, so the same updates again change nothing.
    """
    from pricestats.operators import catalogs
    from pricestats.session import materialise

    t, store = SurveyTables(spark, base_dir), _store(spark, "catalogs", store_dir)
    groups, products = store.table("group_catalog"), store.table("product_catalog")
    merged = materialise(_merged_catalogs(t, t.group_catalog if groups is None else groups, t.product_catalog if products is None else products))
    store.replace(catalogs.key_values(merged))
    return merged


def catalog_update_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market cells that appear, disappear or change with the updated catalogs."""
    from pricestats.operators import catalogs
    from pricestats.operators.enrich import geography_lookup

    t, f = SurveyTables(spark, base_dir), _flow(spark, base_dir)
    quotes = quality.kept_quotes(f.clean.join(geography_lookup(f.municipalities).select("muni_code"), "muni_code", "left_semi"))
    return catalogs.update_impact(quotes, f.group_catalog, f.product_catalog, _merged_catalogs(t, f.group_catalog, f.product_catalog), f.modules)


def catalog_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update keys per module already held by the product catalog."""
    from pricestats.operators import catalogs

    t = SurveyTables(spark, base_dir)
    return catalogs.catalog_overlap(t.catalog_updates, t.product_catalog)


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean quotes and keys each catalog misses, per module and period."""
    from pricestats.operators import catalogs

    f = _flow(spark, base_dir)
    return catalogs.catalog_coverage(f.clean, f.group_catalog, f.product_catalog)


def top_missing_article_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 keys per module most often missing a catalog."""
    from pricestats.operators import catalogs

    f = _flow(spark, base_dir)
    return catalogs.top_missing_article_keys(f.clean, f.group_catalog, f.product_catalog)


def catalog_key_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest catalog key for every article key that the product catalog lacks."""
    from pricestats.operators import suggestions

    f = _flow(spark, base_dir)
    return suggestions.key_suggestions(f.clean, f.product_catalog)


# -- reconciliation ---------------------------------------------------------------

def _normalised(spark: SparkSession, base_dir: str) -> DataFrame:
    from pricestats.operators import reconcile

    return reconcile.normalise_report_rows(SurveyTables(spark, base_dir).parity_cells)


def normalise_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported report rows of both sides, normalised for comparison."""
    return _normalised(spark, base_dir)


def report_shape_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per report and side, and reports on one side only."""
    from pricestats.operators import reconcile

    return reconcile.report_shape_diff(_normalised(spark, base_dir))


def report_value_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value mismatches per column of reports with equal row counts."""
    from pricestats.operators import reconcile

    norm = _normalised(spark, base_dir)
    return reconcile.report_value_diff(norm, reconcile.report_shape_diff(norm))


def reconciliation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parity results per module."""
    from pricestats.operators import reconcile

    norm = _normalised(spark, base_dir)
    shape = reconcile.report_shape_diff(norm)
    return reconcile.reconciliation_summary(shape, reconcile.report_value_diff(norm, shape))


def worst_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five columns with most mismatches per module."""
    from pricestats.operators import reconcile

    norm = _normalised(spark, base_dir)
    return reconcile.worst_columns(reconcile.report_value_diff(norm, reconcile.report_shape_diff(norm)))


def reconcile_cells_vs_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Our published cells against the legacy published-cell export."""
    from pricestats.operators import reconcile

    return reconcile.reconcile_cells(_flow(spark, base_dir).cells, _normalised(spark, base_dir))


# -- monitoring -------------------------------------------------------------------

def outlet_gap_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outlet, kept quotes without a previous published price."""
    from pricestats.operators import monitoring
    from pricestats.session import materialise

    f = _flow(spark, base_dir)
    f = f.with_stage("kept", materialise(f.kept_with("source")))
    return monitoring.outlet_gap_rates(quality.outlier_review_codes(f.kept, compare.market_products(f.with_previous), ["source"]))


def dispersion_top_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most dispersed cells per module and period."""
    from pricestats.operators import monitoring

    return monitoring.dispersion_top_cells(quality.cell_dispersion_report(_flow(spark, base_dir).kept_with("dept_name", "muni_name")))


def change_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compared cells per size of price change."""
    from pricestats.operators import monitoring

    return monitoring.change_band_counts(_flow(spark, base_dir).compared)


def national_product_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly national series per product from published market means."""
    from pricestats.operators import monitoring

    f = _flow(spark, base_dir).storing("cells")
    return monitoring.national_product_series(f.cells, f.modules)


def approx_market_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of distinct outlets, markets and keys."""
    from pricestats.operators import monitoring

    return monitoring.approx_market_counts(_flow(spark, base_dir).enriched)


def late_quote_impact(spark: SparkSession, base_dir: str, cutoff_days: int = 45) -> DataFrame:
    """Cells that change when quotes loaded after the cut-off are included."""
    from pricestats.operators import monitoring
    from pricestats.session import materialise

    f = _flow(spark, base_dir)
    # All copies of a quote share its cell and price, so it is on time if one of them is.
    kept = materialise(quality.kept_quotes(f.enriched, KEPT_COLUMNS, F.min("loaded_at").alias("loaded_at")))
    on_time = f.with_stage("kept", monitoring.on_time_quotes(kept, cutoff_days))
    return monitoring.late_quote_impact(on_time.cells, f.with_stage("kept", kept).cells)


def survey_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modules due in each month of the survey span."""
    from pricestats.plans import calendar

    t = SurveyTables(spark, base_dir)
    return calendar.survey_calendar(t.survey_modules, t.price_quotes)


def run_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at every stage per module and period."""
    from pricestats.plans.manifest import run_manifest as manifest

    return manifest(_flow(spark, base_dir))


# -- runs with stored stage tables ------------------------------------------------

def _store(spark: SparkSession, name: str, store_dir: str | None):
    from pricestats.session import new_run_dir
    from pricestats.sources.store import StageStore

    return StageStore(spark, store_dir or new_run_dir(spark, name))


def period_run(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, module: str | None = None, period: dt.date | None = None
) -> DataFrame:
    """The period run of one module or of all, writing all stage tables; returns the compared cells.

    Without ``period`` each module runs its latest due period with quotes.
    """
    from pricestats.plans import runs

    t = SurveyTables(spark, base_dir)
    targets = runs.current_periods(t) if period is None else t.survey_modules.select("module", F.lit(period).alias("period"))
    out = runs.run_partitions(spark, t, _only(targets, module), _store(spark, "period-run", store_dir))
    return out.select("module", "period", "muni_code", "product_group", "product", "cpc", "n_quotes",
                      "mean_price", "prev_mean", "change_pct", "trend")


def backfill_all_periods(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every due module and period in one job, writing all stage tables."""
    from pricestats.plans import runs

    t = SurveyTables(spark, base_dir)
    out = runs.backfill_all_periods(spark, t, _store(spark, "backfill", store_dir))
    return out.select("module", "period", "muni_code", "product_group", "product", "n_quotes",
                      "mean_price", "prev_mean", "change_pct", "trend")


def module_run_status(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Missing stages and balance of the latest run of every module and period:
    from the table of logged runs, or of the runs stored in ``store_dir``."""
    from pricestats.operators import run_status
    from pricestats.plans import runs
    from pricestats.plans.flow import due_quotes

    t = SurveyTables(spark, base_dir)
    if store_dir:
        return runs.stored_run_status(t, _store(spark, "", store_dir))
    return run_status.run_status(t.run_stage_log, due_quotes(t.price_quotes, t.survey_modules))


def replaced_run_cleanup(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored runs that a later complete run has replaced, so that their tables can be
    deleted: from the table of logged runs, or of the runs stored in ``store_dir``."""
    from pricestats.operators import run_status

    log = _store(spark, "", store_dir).logged() if store_dir else SurveyTables(spark, base_dir).run_stage_log
    return run_status.replaced_runs(log)


def history_append(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored four-period histories of all report periods, run in date order."""
    from pricestats.plans import rolling
    from pricestats.session import materialise

    store = _store(spark, "history", store_dir)
    # Every run reads the quotes, so they are cleaned once for all runs.
    rolling.append_all(store, materialise(_flow(spark, base_dir).enriched.select(*rolling.QUOTE_COLUMNS)))
    return rolling.stored_history(spark, store)


def incremental_clean_quotes(spark: SparkSession, base_dir: str, runs: int = 4,
                             store_dir: str | None = None) -> DataFrame:
    """Load the raw table in ``runs`` arrival slices through the incremental
    loader and return the resulting clean table."""
    from pricestats.streaming.incremental import IncrementalCleanLoader
    from pricestats.streaming.landing import load_cuts

    t = SurveyTables(spark, base_dir)
    store = _store(spark, "incremental", store_dir)
    loader = IncrementalCleanLoader(spark, store)
    for cut in load_cuts(t.price_quotes, runs) + [None]:
        until = None if cut is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=cut)
        loader.run(t.price_quotes, t.survey_modules, until=until)
    table = loader.table_df()
    return table.select("row_id", "module", "period", "muni_code", "article_key", "price")


def _replay(spark: SparkSession, base_dir: str, name: str, slices: int):
    """The quotes as a stream of about ``slices`` batches, however many files hold them."""
    from pricestats.streaming import landing

    t = SurveyTables(spark, base_dir)
    root = _store(spark, name, None).root
    folders = landing.stage_arrivals(t.price_quotes, f"{root}/landing", slices)
    files = len(spark.read.parquet(*folders).inputFiles())
    return t, root, landing.quote_stream(spark, f"{root}/landing", files_per_trigger=max(1, -(-files // slices)))


def streaming_cell_averages(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Cell averages kept by a streaming query over quotes replayed in
    arrival order."""
    from pricestats.streaming import cells as sc

    t, root, stream = _replay(spark, base_dir, "stream-cells", slices)
    agg = sc.streaming_cells(stream, t.survey_modules, t.municipalities, t.group_catalog, t.product_catalog)
    return sc.run_to_table(spark, agg, f"{root}/cells", f"{root}/checkpoint", sc.publish_flag(t.survey_modules))


def streaming_unmatched_monitor(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Rejected and unmatched quote counts kept by a streaming query."""
    from pricestats.streaming import cells as sc

    t, root, stream = _replay(spark, base_dir, "stream-monitor", slices)
    agg = sc.streaming_reasons(stream, t.survey_modules, t.municipalities, t.group_catalog, t.product_catalog)
    return sc.run_to_table(spark, agg, f"{root}/reasons", f"{root}/checkpoint")


def display_projection(
    spark: SparkSession, base_dir: str, module: str | None = None, period: dt.date | None = None
) -> DataFrame:
    """Municipal price report with publication headers.

    For one module and period the columns carry them.  By default all modules
    and periods are returned, whose headers differ, in columns beside the values.
    """
    from pricestats.operators import display

    report = reports.municipal_price_report(_flow(spark, base_dir).reported)
    modules = SurveyTables(spark, base_dir).survey_modules
    if module is None or period is None:
        for name, value in (("module", module), ("period", period)):
            if value is not None:
                report = report.filter(F.col(name) == F.lit(value))
        return display.with_headers(report, modules)
    from pricestats.functions.periods import add_months_to_date

    step = modules.filter(F.col("module") == module).select("step_months").first()
    return display.display_projection(report, module, period, add_months_to_date(period, -((step[0] if step else None) or 1)))
