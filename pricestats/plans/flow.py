"""The survey flow as one lazily built chain of DataFrames.

raw quotes -> tagged (clean | rejected) -> matched (enriched | unmatched)
-> duplicates marked -> kept quotes -> cell averages -> compared cells

Each stage is a property built on first use.  Nothing runs until an action, so
a query that needs only the clean quotes plans only the scan and the cleaning,
and Catalyst prunes the columns it does not use down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricestats.operators import aggregate, clean, compare, enrich, quality
from pricestats.session import materialise
from pricestats.sources.tables import SurveyTables


def due_quotes(raw: DataFrame, modules: DataFrame) -> DataFrame:
    """Quotes whose period month is one of the module's active months.

    The module table is exploded to (module, month) pairs and joined on equal
    keys, so no nested-loop join is needed.
    """
    due = modules.select("module", F.explode("active_months").alias("_month")).distinct()
    return raw.join(due, (raw["module"] == due["module"]) & (F.month(raw["period"]) == due["_month"]),
                    "left_semi")


#: What cells and review codes need of a kept quote.
KEPT_COLUMNS = ["row_id", *aggregate.CELL_KEY, "cpc", "price"]


class SurveyFlow:
    """All stages of the survey flow over one raw-quote table."""

    def __init__(
        self,
        raw_quotes: DataFrame,
        modules: DataFrame,
        municipalities: DataFrame,
        group_catalog: DataFrame,
        product_catalog: DataFrame,
    ):
        self.raw = raw_quotes
        self.modules = modules
        self.municipalities = municipalities
        self.group_catalog = group_catalog
        self.product_catalog = product_catalog

    @classmethod
    def from_tables(cls, tables: SurveyTables, due_only: bool = False) -> "SurveyFlow":
        raw = tables.price_quotes
        if due_only:
            raw = due_quotes(raw, tables.survey_modules)
        return cls(raw, tables.survey_modules, tables.municipalities,
                   tables.group_catalog, tables.product_catalog)

    def with_raw(self, raw_quotes: DataFrame) -> "SurveyFlow":
        return SurveyFlow(raw_quotes, self.modules, self.municipalities,
                          self.group_catalog, self.product_catalog)

    def with_stage(self, name: str, df: DataFrame, **more: DataFrame) -> "SurveyFlow":
        """The same flow with stage ``name`` replaced by ``df`` (for example a
        materialised copy), and likewise for each stage in ``more``; later
        stages are then built from them."""
        flow = self.with_raw(self.raw)
        flow.__dict__[name] = df
        flow.__dict__.update(more)
        return flow

    def storing(self, name: str) -> "SurveyFlow":
        """The same flow with a stored copy of stage ``name``, for queries that use it more than once."""
        return self.with_stage(name, materialise(getattr(self, name)))

    @cached_property
    def tagged(self) -> DataFrame:
        return clean.tag_raw_quotes(self.raw, self.modules)

    @cached_property
    def clean(self) -> DataFrame:
        return self.tagged.filter(F.col("reject_reason").isNull()).select(*clean.CLEAN_COLUMNS, "loaded_at")

    @cached_property
    def rejected(self) -> DataFrame:
        return self.tagged.filter(F.col("reject_reason").isNotNull()).select(
            "row_id", "module", "period", F.col("reject_reason").alias("reason"), "raw_status", "raw_price"
        )

    @cached_property
    def matched(self) -> DataFrame:
        return enrich.match_lookups(self.clean, self.municipalities, self.group_catalog, self.product_catalog)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_quotes(self.matched)

    @cached_property
    def unmatched(self) -> DataFrame:
        return enrich.unmatched_quotes(self.matched)

    @cached_property
    def duplicates_marked(self) -> DataFrame:
        return quality.mark_duplicates(self.enriched)

    @cached_property
    def kept(self) -> DataFrame:
        return self.kept_with()

    def kept_with(self, *columns: str) -> DataFrame:
        """The kept quotes with further ``columns`` of the enriched ones."""
        return quality.kept_quotes(self.enriched, [*KEPT_COLUMNS, *columns])

    @cached_property
    def cells(self) -> DataFrame:
        return aggregate.cell_averages(self.kept, self.modules, enrich.geography_lookup(self.municipalities))

    @cached_property
    def with_previous(self) -> DataFrame:
        """All cells with previous and pooled values (see compare.with_previous).

        The names of department and municipality are looked up afterwards, so
        they are not dealt out with the cells.
        """
        cells = compare.with_previous(self.cells.drop(*aggregate.GEO_COLUMNS), self.modules)
        named = cells.join(enrich.geography_lookup(self.municipalities), "muni_code", "left")
        return named.select(*aggregate.CELL_COLUMNS, *[c for c in cells.columns if c not in aggregate.CELL_COLUMNS])

    @cached_property
    def compared(self) -> DataFrame:
        """Published cells with previous mean, change and trend (all columns)."""
        return self.with_previous.filter("published")

    @cached_property
    def review_codes(self) -> DataFrame:
        return quality.outlier_review_codes(self.kept, compare.market_products(self.with_previous))

    @cached_property
    def reported(self) -> DataFrame:
        """Compared cells of groups the module reports, with market and coverage."""
        from pricestats.operators import reports

        return reports.reported_cells(self.compared, self.modules, self.municipalities)
