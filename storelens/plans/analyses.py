"""Analyses over a stored warehouse, each writing its side outputs as report tables.

* region_aov_tests: does store-day average check differ across regions? ANOVA,
  then Tukey pairs (always produced, significant or not).
* income_effect_analysis: how regional income drives average check, from the
  region and store-age cells: a no-intercept fit and a log-log fit, ending in the
  effect of 10% more income.
* regional_variance_analysis: random-intercept model of store-day revenue on
  income and store age with regions as groups (REML).
* demand_profile_analysis: price- against volume-driven regions from principal
  components of standardised traffic and average check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelens.operators import marts
from storelens.operators.stats import anova, mixed, pca, regression
from storelens.plans.build import mart_inputs
from storelens.session import keep
from storelens.sources.warehouse import Warehouse


def region_aov_tests(wh: Warehouse, alpha: float = 0.05) -> DataFrame:
    inputs = mart_inputs(wh)
    observations = marts.aov_observations(inputs.star_90)
    moments = keep(anova.group_moments(observations, "aov", "region"))
    wh.write("anova_aov_region", anova.anova_from_moments(moments).coalesce(1))
    wh.write("tukey_aov_region", anova.tukey_hsd(None, "aov", "region", alpha, moments=moments))
    return wh.read("anova_aov_region")


def income_effect_analysis(wh: Warehouse) -> DataFrame:
    spark = wh.spark
    inputs = mart_inputs(wh)
    cells = keep(marts.aov_by_store_age(inputs.star_90, inputs.anchor.window_year_start))
    wh.write("aov_by_store_age", cells)
    dummies = regression.store_age_dummies(wh.read("aov_by_store_age"))
    plain_fit = regression.ols_aov_income(dummies)
    log_fit = regression.loglog_aov_income(dummies)
    for name, fit in (("ols_aov_income", plain_fit), ("loglog_aov_income", log_fit)):
        wh.write(name, fit.coefficients(spark).coalesce(1))
        wh.write(f"{name}_fit", fit.fit_statistics(spark).coalesce(1))
        wh.write(f"{name}_residuals", fit.residual_tests(spark).coalesce(1))
    effect = regression.elasticity_effect(wh.read("loglog_aov_income"))
    wh.write("income_elasticity_effect", effect.coalesce(1))
    return wh.read("income_elasticity_effect")


def regional_variance_analysis(wh: Warehouse) -> DataFrame:
    spark = wh.spark
    inputs = mart_inputs(wh)
    observations = marts.revenue_observations(inputs.star_90, inputs.anchor.window_year_start)
    fit, effects = mixed.revenue_model(observations, "reml")
    wh.write("random_intercept_variance", fit.variance_components(spark).coalesce(1))
    wh.write("random_intercept_region_effects", effects)
    wh.write("random_intercept_revenue", fit.fixed_effects(spark).coalesce(1))
    return wh.read("random_intercept_revenue")


def demand_profile_analysis(wh: Warehouse, k: int = 10) -> DataFrame:
    spark = wh.spark
    z = pca.standardize_demand_features(wh.read("sales_region_last90"))
    wh.write("standardize_demand_features", z)
    z = wh.read("standardize_demand_features")
    loadings = pca.pca_loadings(spark, z)
    wh.write("pca_demand_loadings", loadings.coalesce(1))
    scores = pca.pca_scores(z, wh.read("pca_demand_loadings"))
    wh.write("pca_demand_scores", scores)
    types = pca.market_types(wh.read("pca_demand_scores"), z, k)
    wh.write("market_types_pc2", types.coalesce(1))
    return wh.read("market_types_pc2")
