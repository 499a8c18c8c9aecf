"""Ready-made jobs over a folder of raw deliveries.

Each job takes a session and the folder that holds the raw tables
(`regions_case`, `stores_case`, `sales_case` and their `_updates` second batch,
as Parquet) and returns a DataFrame. Jobs that describe a warehouse table build
it lazily from the raw inputs, so one job is one Spark plan from the raw files to
its answer; jobs that maintain a stored warehouse write under a fresh folder of
the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import average_check
from storelens.operators import alerts, cleaning, forecast, loading, marts, quality, reporting, segments, star, store_history
from storelens.operators.stats import anova, mixed, nested, outliers, pca, regression, resampling
from storelens.plans import analyses, build
from storelens.session import ensure_checkpoint_dir, keep, release_kept, scratch_folder
from storelens.sources.warehouse import Warehouse
from storelens.operators.loading import first_load
from storelens.sources.inputs import read_batch, read_untyped


@dataclass
class FirstBatch:
    """Lazy first-batch warehouse: raw inputs, dimensions and fact, plus the anchor."""

    spark: SparkSession
    raw: dict[str, DataFrame]
    tables: dict[str, DataFrame]
    _anchor: star.Anchor | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "FirstBatch":
        """Read the first delivery; the two dimensions are cached, since every
        later step joins them, until the next job starts."""
        release_kept()
        ensure_checkpoint_dir(spark)
        raw = read_batch(spark, data_dir, "first")
        dim_regions = keep(loading.load_dim_regions(cleaning.normalise_regions(raw["regions"])))
        dim_stores = keep(loading.load_dim_stores(cleaning.normalise_stores(raw["stores"]), dim_regions))
        return cls(spark, raw, first_load(spark, raw, dim_regions=dim_regions, dim_stores=dim_stores))

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact"]

    @property
    def dim_stores(self) -> DataFrame:
        return self.tables["dim_stores"]

    @property
    def dim_regions(self) -> DataFrame:
        return self.tables["dim_regions"]

    @property
    def anchor(self) -> star.Anchor:
        if self._anchor is None:
            self._anchor = star.anchor_of(self.tables["fact_spans"], "last_day")
        return self._anchor

    def star(self, fact: DataFrame | None = None) -> DataFrame:
        return star.sales_star(self.fact if fact is None else fact, self.dim_stores, self.dim_regions)

    def yearly_periods(self) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]]:
        """First and last day of the trailing 90-day window, and the same days a year earlier."""
        now = self.anchor.window_90_start, self.anchor.anchor
        return now, (star.add_months(now[0], -12), star.add_months(now[1], -12))

    def window_90(self) -> DataFrame:
        return star.trailing_window(self.fact, self.anchor.window_90_start)

    def window_year(self) -> DataFrame:
        return star.trailing_window(self.fact, self.anchor.window_year_start)

    def store_regions(self) -> DataFrame:
        """Region name and opening date of each store."""
        return self.dim_stores.join(self.dim_regions, "region_id").select("store_id", "region", "opening_date")

    def star_90(self) -> DataFrame:
        return self.star(self.window_90())

    def star_year(self) -> DataFrame:
        return self.star(self.window_year())

    def star_new_stores(self) -> DataFrame:
        """The star from the first month in which a new store can have sold."""
        return self.star(star.trailing_window(self.fact, self.anchor.window_year_start.replace(day=1)))


# Staging --------------------------------------------------------------------

def clean_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned first-batch regions."""
    return cleaning.clean_regions(read_batch(spark, data_dir)["regions"])


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned first-batch stores."""
    return cleaning.clean_stores(read_batch(spark, data_dir)["stores"])


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned first-batch daily sales."""
    return cleaning.clean_sales(read_batch(spark, data_dir)["sales"])


# Dimensions and fact ----------------------------------------------------------

def load_dim_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension of the first load."""
    return FirstBatch.read(spark, data_dir).dim_regions


def load_dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension of the first load."""
    return FirstBatch.read(spark, data_dir).dim_stores


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store sales fact of the first load."""
    return FirstBatch.read(spark, data_dir).fact


def fact_anchor_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor date and window starts of the first-batch fact."""
    return star.anchor_frame(spark, FirstBatch.read(spark, data_dir).anchor)


def trailing_90_day_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the trailing 90-day window."""
    return FirstBatch.read(spark, data_dir).window_90()


def trailing_year_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the trailing one-year window."""
    return FirstBatch.read(spark, data_dir).window_year()


def region_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income class of each region of the dimension."""
    return star.region_groups(FirstBatch.read(spark, data_dir).dim_regions)


def store_age_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age class of each store at the anchor."""
    wh = FirstBatch.read(spark, data_dir)
    return star.store_ages(wh.dim_stores, wh.anchor)


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined with their store and region."""
    return FirstBatch.read(spark, data_dir).star()


# Marts ------------------------------------------------------------------------

def sales_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly region sales over all history."""
    return marts.sales_region_month(FirstBatch.read(spark, data_dir).star())


def approx_region_month_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly region sales with an approximate count of selling stores."""
    return marts.approx_sales_region_month(FirstBatch.read(spark, data_dir).star())


def avg_check_ci_region_last90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average check per region over the last 90 days with a 95% interval."""
    return marts.avg_check_ci(FirstBatch.read(spark, data_dir).star_90())


def cohort_revenue_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort mart over the last year."""
    return marts.cohort_revenue(FirstBatch.read(spark, data_dir).star_year())


def revenue_decomposition_last90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic and average check per region over the last 90 days."""
    return marts.revenue_decomposition(FirstBatch.read(spark, data_dir).star_90())


def aov_by_store_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and store-age cells of the last 90 days: the regression input."""
    wh = FirstBatch.read(spark, data_dir)
    return marts.aov_by_store_age(wh.star_90(), wh.anchor.window_year_start)


def revenue_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day revenue rows of the last 90 days: the mixed-model input."""
    wh = FirstBatch.read(spark, data_dir)
    return marts.revenue_observations(wh.star_90(), wh.anchor.window_year_start)


def aov_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day average checks of the last 90 days: the variance-analysis input."""
    return marts.aov_observations(FirstBatch.read(spark, data_dir).star_90())


# Dashboard and store follow-ups ---------------------------------------------------

def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain revenue and transactions over the last 90 days."""
    return reporting.kpi_totals(FirstBatch.read(spark, data_dir).window_90())


def aov_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest and ten lowest regions by average check, with intervals."""
    return reporting.aov_extremes(marts.avg_check_ci(FirstBatch.read(spark, data_dir).star_90()))


def traffic_vs_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, average check and revenue per region over the last 90 days."""
    return reporting.traffic_vs_check(marts.revenue_decomposition(FirstBatch.read(spark, data_dir).star_90()))


def cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue by income group, cohort and month over the last year."""
    return reporting.cohort_curves(FirstBatch.read(spark, data_dir).star_year())


def cohort_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month growth of cohort revenue by region."""
    return reporting.cohort_growth(marts.cohort_revenue(FirstBatch.read(spark, data_dir).star_year()))


def underperforming_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores whose mean average check lies below their region's interval."""
    wh = FirstBatch.read(spark, data_dir)
    star_90 = wh.star_90()
    return reporting.underperforming_stores(star_90, marts.avg_check_ci(star_90), wh.store_regions())


def underperforming_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underperforming stores of Rich regions with their traffic and check against the region."""
    wh = FirstBatch.read(spark, data_dir)
    star_90 = wh.star_90()
    return reporting.underperforming_store_audit(star_90, marts.avg_check_ci(star_90), wh.store_regions())


def cohort_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """New stores against new-store peers of the same income group and age.

    New stores opened within the last year, so no month before its first one is read."""
    wh = FirstBatch.read(spark, data_dir)
    return reporting.cohort_benchmark(wh.star_new_stores(), wh.anchor.window_year_start)


def store_lifecycle_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly growth of new stores for each income group, against established stores."""
    wh = FirstBatch.read(spark, data_dir)
    return reporting.store_lifecycle(wh.star_new_stores(), wh.anchor.window_year_start)


# Audits -----------------------------------------------------------------------------

def read_regions_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw regions with the declared schema."""
    return read_batch(spark, data_dir)["regions"]


def read_stores_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stores with the declared schema."""
    return read_batch(spark, data_dir)["stores"]


def read_sales_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily sales with the declared schema."""
    return read_batch(spark, data_dir)["sales"]


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required raw columns."""
    return quality.audit_not_null(read_batch(spark, data_dir))


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key audit of the raw and clean layers."""
    return quality.audit_keys(read_batch(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan references in the clean layer."""
    return quality.audit_foreign_keys(spark, read_batch(spark, data_dir))


def audit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative revenue and transactions in raw sales."""
    return quality.audit_rules(read_batch(spark, data_dir))


def audit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values exceeding declared lengths and precisions."""
    return quality.audit_types(read_untyped(spark, data_dir))


def audit_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined audit report of the first delivery, stored and returned. A build writes the
    same report first and stops if a clean key repeats with different values."""
    warehouse = Warehouse(spark, scratch_folder(spark, "audit"))
    return build.write_audit(spark, read_untyped(spark, data_dir), warehouse)


def load_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows reaching each warehouse layer."""
    wh = FirstBatch.read(spark, data_dir)
    return quality.load_loss_report(wh.raw, wh.tables)


def rejected_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows that do not reach the fact, with the reason."""
    wh = FirstBatch.read(spark, data_dir)
    return quality.rejected_sales_rows(wh.raw["sales"], wh.dim_stores)


# Statistics -------------------------------------------------------------------------

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region and store-age cells, cached because every fit reads them
    several times."""
    ensure_checkpoint_dir(spark)
    wh = FirstBatch.read(spark, data_dir)
    return keep(marts.aov_by_store_age(wh.star_90(), wh.anchor.window_year_start))


def store_age_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and store-age cells with store age as a 0/1 indicator."""
    return regression.store_age_dummies(_cells(spark, data_dir))


def ols_aov_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept regression of cell average check: coefficients."""
    return regression.ols_aov_income(store_age_dummies(spark, data_dir)).coefficients(spark)


def ols_aov_income_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept regression of cell average check: fit statistics."""
    return regression.ols_aov_income(store_age_dummies(spark, data_dir)).fit_statistics(spark)


def ols_aov_income_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept regression of cell average check: residual tests."""
    return regression.ols_aov_income(store_age_dummies(spark, data_dir)).residual_tests(spark)


def loglog_aov_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log regression of cell average check on income: coefficients."""
    return regression.loglog_aov_income(store_age_dummies(spark, data_dir)).coefficients(spark)


def loglog_aov_income_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log regression of cell average check on income: fit statistics."""
    return regression.loglog_aov_income(store_age_dummies(spark, data_dir)).fit_statistics(spark)


def loglog_aov_income_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log regression of cell average check on income: residual tests."""
    return regression.loglog_aov_income(store_age_dummies(spark, data_dir)).residual_tests(spark)


def income_elasticity_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change in average check for 10% more income, with a 95% interval."""
    return regression.elasticity_effect(loglog_aov_income(spark, data_dir))


def _aov_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    obs = marts.aov_observations(FirstBatch.read(spark, data_dir).star_90())
    return keep(anova.group_moments(obs, "aov", "region"))


def anova_aov_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way analysis of variance of store-day average check across regions."""
    return anova.anova_from_moments(_aov_moments(spark, data_dir))


def tukey_aov_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey comparison of mean average check for every pair of regions."""
    return anova.tukey_hsd(None, "aov", "region", 0.05, moments=_aov_moments(spark, data_dir))


def _revenue_fit(spark: SparkSession, data_dir: str, method: str):
    ensure_checkpoint_dir(spark)
    wh = FirstBatch.read(spark, data_dir)
    obs = marts.revenue_observations(wh.star_90(), wh.anchor.window_year_start)
    return mixed.revenue_model(obs, method)


def random_intercept_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-intercept model of store-day revenue (REML): fixed effects."""
    return _revenue_fit(spark, data_dir, "reml")[0].fixed_effects(spark)


def random_intercept_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-intercept model of store-day revenue (REML): variance components."""
    return _revenue_fit(spark, data_dir, "reml")[0].variance_components(spark)


def random_intercept_region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-intercept model of store-day revenue (REML): predicted region intercepts."""
    return _revenue_fit(spark, data_dir, "reml")[1]


def random_intercept_revenue_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-intercept model of store-day revenue fitted by full maximum likelihood."""
    return _revenue_fit(spark, data_dir, "ml")[0].parameters(spark)


def store_random_intercept_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random intercepts for regions and the stores within them: do stores of a region differ?"""
    wh = FirstBatch.read(spark, data_dir)
    obs = marts.revenue_observations(wh.star_90(), wh.anchor.window_year_start, "store_id")
    return nested.nested_intercepts(obs, "revenue", ["avg_income"], {"store_age": "new"}, "region", "store_id")


def income_effect_outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income effect with and without store-days of outlying average check, which are
    written as the report `outlying_store_days`."""
    wh = FirstBatch.read(spark, data_dir)
    days = keep(outliers.flag_outlying_checks(wh.star_90(), wh.store_regions()))
    report = Warehouse(spark, scratch_folder(spark, "outlier-check"))
    report.write("outlying_store_days", days.filter("outlier").select("store_id", "date_id", "region", "aov", "lower", "upper"))
    return outliers.income_effect_by_sample(days, wh.anchor.window_year_start)


def _demand_z(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    decomposition = marts.revenue_decomposition(FirstBatch.read(spark, data_dir).star_90())
    return pca.standardize_demand_features(keep(decomposition))


def standardize_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of regional traffic and average check."""
    return _demand_z(spark, data_dir)


def pca_demand_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of standardised traffic and average check."""
    return pca.pca_loadings(spark, _demand_z(spark, data_dir))


def pca_demand_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal component scores of each region."""
    z = _demand_z(spark, data_dir)
    return pca.pca_scores(z, pca.pca_loadings(spark, z))


def market_types_pc2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom ten regions on PC2, labelled price- or volume-driven."""
    z = _demand_z(spark, data_dir)
    return pca.market_types(pca.pca_scores(z, pca.pca_loadings(spark, z)), z)


# Second batch (lazy) ------------------------------------------------------------------

@dataclass
class TwoBatches:
    """The first-batch warehouse and the second delivery applied to it, lazily."""

    first: FirstBatch
    batch: dict[str, DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "TwoBatches":
        return cls(FirstBatch.read(spark, data_dir), read_batch(spark, data_dir, "second"))

    def dim_regions(self) -> DataFrame:
        return loading.load_dim_regions(cleaning.normalise_regions(self.batch["regions"]), self.first.dim_regions)

    def dim_stores(self) -> DataFrame:
        return loading.load_dim_stores(cleaning.normalise_stores(self.batch["stores"]), self.dim_regions(),
                                       self.first.dim_stores)

    def fact(self) -> DataFrame:
        return loading.load_fact_sales(cleaning.normalise_sales(self.batch["sales"]), self.dim_stores(),
                                       self.first.tables["dim_date"], self.first.fact)


def assign_region_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable region ids over the first and second loads."""
    first = cleaning.clean_regions(read_batch(spark, data_dir)["regions"])
    second = cleaning.clean_regions(read_batch(spark, data_dir, "second")["regions"])
    ids = loading.assign_keys(None, first, "region", "region_id")
    return loading.assign_keys(ids, second, "region", "region_id")


def upsert_dim_regions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension after the second batch of regions."""
    return TwoBatches.read(spark, data_dir).dim_regions()


def upsert_dim_stores_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension after the second batch of regions and stores."""
    return TwoBatches.read(spark, data_dir).dim_stores()


def upsert_fact_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact after merging the second batch of daily sales."""
    return TwoBatches.read(spark, data_dir).fact()


# Stored warehouse -----------------------------------------------------------------------

def _built(spark: SparkSession, data_dir: str) -> Warehouse:
    release_kept()
    root = scratch_folder(spark, "warehouse")
    return build.build_warehouse(spark, read_batch(spark, data_dir), root, read_untyped(spark, data_dir))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the warehouse from the first batch; returns the stored fact."""
    return _built(spark, data_dir).read_fact()


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, then rerun the build over the finished warehouse; returns the stored fact."""
    wh = _built(spark, data_dir)
    return build.restart_warehouse(spark, read_batch(spark, data_dir), wh.root, read_untyped(spark, data_dir)).read_fact()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the first batch, apply the second; returns the merged stored fact."""
    wh = _built(spark, data_dir)
    return build.incremental_load(spark, read_batch(spark, data_dir, "second"), wh).read_fact()


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second delivery loaded, then loaded again as after a stop; returns the star of the stored fact."""
    wh, second = _built(spark, data_dir), read_batch(spark, data_dir, "second")
    build.incremental_load(spark, second, wh)
    build.incremental_load(spark, second, wh)
    return star.sales_star(wh.read_fact(), wh.read("dim_stores"), wh.read("dim_regions"))


def refresh_sales_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the stored region-month mart; returns the stored mart."""
    return build.refresh_sales_region_month(_built(spark, data_dir))


def incremental_region_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second batch applied with only the affected region-months rewritten; returns the mart."""
    wh = _built(spark, data_dir)
    return build.incremental_region_month_refresh(spark, read_batch(spark, data_dir, "second"), wh)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the dashboard datasets; returns the KPI totals."""
    return build.dashboard_refresh(_built(spark, data_dir))


def region_aov_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA of average check across regions (Tukey pairs written beside it)."""
    return analyses.region_aov_tests(_built(spark, data_dir))


def income_effect_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of 10% more income on average check (both fits written beside it)."""
    return analyses.income_effect_analysis(_built(spark, data_dir))


def regional_variance_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-intercept model of revenue (variances and region effects written beside it)."""
    return analyses.regional_variance_analysis(_built(spark, data_dir))


def demand_profile_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price- and volume-driven regions (loadings and scores written beside it)."""
    return analyses.demand_profile_analysis(_built(spark, data_dir))


def weekday_profile_last90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue, traffic and check per region and ISO weekday, last 90 days."""
    wh = FirstBatch.read(spark, data_dir)
    return marts.weekday_profile(wh.star_90(), wh.tables["dim_date"])


def region_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of revenue and transactions per region and month."""
    return reporting.region_yoy_growth(marts.sales_region_month(FirstBatch.read(spark, data_dir).star()))


def region_revenue_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and traffic per head of population and region, last 90 days."""
    wh = FirstBatch.read(spark, data_dir)
    return reporting.region_revenue_per_capita(marts.revenue_decomposition(wh.star_90()), wh.dim_regions)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the last 90 days over a year earlier, from stores trading in both periods."""
    wh = FirstBatch.read(spark, data_dir)
    return reporting.like_for_like_growth(wh.fact, wh.store_regions(), *wh.yearly_periods())


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each region's revenue over a year earlier, split into stores, traffic and check."""
    wh = FirstBatch.read(spark, data_dir)
    return store_history.revenue_change_drivers(wh.star(), *wh.yearly_periods())


def region_difference_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each region's average check and its rank move when stores are resampled."""
    days = FirstBatch.read(spark, data_dir).star_90()
    return resampling.difference_stability(days.select("region", "store_id", average_check().alias("aov")))


def store_decline_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of the last year from which each store fell behind the others of its region."""
    return store_history.store_declines(FirstBatch.read(spark, data_dir).star_year())


def new_store_time_to_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new stores that have reached established stores' revenue, by income group and age."""
    wh = FirstBatch.read(spark, data_dir)
    first_day = wh.tables["fact_spans"].agg(F.min("first_day")).first()[0]
    return store_history.time_to_norm(wh.star(), first_day)


def opening_impact_on_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether new stores took sales from those of their city, against the rest of the region."""
    wh = FirstBatch.read(spark, data_dir)
    first_day, last_day = wh.tables["fact_spans"].agg(F.min("first_day"), F.max("last_day")).first()
    if first_day is None:
        raise ValueError("the fact is empty: no openings to compare")
    return store_history.opening_impact(wh.fact, wh.dim_stores, wh.dim_regions, first_day, last_day)


def income_segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly growth of new stores in three income segments that are found from the regions' incomes."""
    wh = FirstBatch.read(spark, data_dir)
    return segments.income_segment_growth(wh.dim_regions, wh.star_new_stores(), wh.anchor.window_year_start)


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of each store for the seven days after the latest loaded one."""
    wh = FirstBatch.read(spark, data_dir)
    return forecast.store_revenue_forecast(wh.fact, wh.anchor.anchor)


def check_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days whose average check is far from the store's four weeks before."""
    return alerts.check_alerts(FirstBatch.read(spark, data_dir).fact)


def sales_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days for which a store's sales are missing, and how many of them were rejected."""
    wh = FirstBatch.read(spark, data_dir)
    return store_history.delivery_gaps(wh.fact, wh.raw["sales"])


def month_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-months whose reported totals the second delivery changes, before and after."""
    both = TwoBatches.read(spark, data_dir)
    after = star.sales_star(both.fact(), both.dim_stores(), both.dim_regions())
    return reporting.month_restatement(marts.sales_region_month(both.first.star()), marts.sales_region_month(after))
