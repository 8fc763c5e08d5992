"""Queries that impute missing values."""

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from dialworth import presets
from dialworth.features.imputers import ConstantImputer, GroupMedianImputer
from dialworth.functions.columns import col
from dialworth.functions.splits import TRAIN
from dialworth.operators import fill
from dialworth.operators.fill import ImputationStep
from dialworth.plans.comparables import with_comparable_price
from dialworth.plans.preparation import with_split
from dialworth.queries.shared_sql import (
    DEFAULT_TEXT_FILLS,
    ENTRIES,
    LISTINGS,
    SPLIT,
    render_per_column,
    group_median_fill_sql,
)
from dialworth.schemas import KEY, MEASURES, NUMERIC_COLUMNS, PRICE
from dialworth.sources.tables import read_listings, read_table

_MODE_COLUMNS = ("strap_color", "mechanism", "water_resistance", "warranty_years")


def _apply_fill_step(
    listings: DataFrame, columns: Sequence[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return fill.with_fill_count(listings, columns, step).select(
        KEY, *columns, "n_filled"
    )


def _apply_fill_method(
    listings: DataFrame, columns: Sequence[str], method: str
) -> DataFrame:
    return _apply_fill_step(
        listings, columns, lambda df: fill.fill_missing(df, columns, method)
    )


def _fill_sql(columns: Sequence[str], fill_exprs: str) -> str:
    fill_count_expr = render_per_column(
        "(before.{c} IS NULL AND after.{c} IS NOT NULL)::INT", columns, " + "
    )
    return f"""
    WITH before AS {LISTINGS}, after AS (SELECT listing_id, {fill_exprs} FROM before)
    SELECT after.*, {fill_count_expr} AS n_filled FROM before JOIN after USING (listing_id)
    """


def _mode_sql(column: str, table: str) -> str:
    return f"(SELECT {column} FROM {table} GROUP BY 1 ORDER BY count({column}) DESC, 1 LIMIT 1)"


def fill_constants(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values in three text columns with their default constants."""
    defaults = presets.TEXT_FILL_DEFAULTS
    return _apply_fill_step(
        read_listings(spark, folder),
        list(defaults),
        ConstantImputer(defaults).transform,
    )


DEFAULT_TEXT_FILL_SQL = _fill_sql(list(presets.TEXT_FILL_DEFAULTS), DEFAULT_TEXT_FILLS)


def fill_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each measure with its mean."""
    return _apply_fill_method(read_listings(spark, folder), MEASURES, "mean")


MEAN_FILL_SQL = _fill_sql(
    MEASURES, render_per_column("coalesce({c}, avg({c}) OVER ()) AS {c}", MEASURES)
)


def fill_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each numeric column with its exact median."""
    return _apply_fill_method(read_listings(spark, folder), NUMERIC_COLUMNS, "median")


MEDIAN_FILL_SQL = _fill_sql(
    NUMERIC_COLUMNS,
    render_per_column("coalesce({c}, median({c}) OVER ()) AS {c}", NUMERIC_COLUMNS),
)


def fill_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute selected text and discrete numeric columns with their mode."""
    return _apply_fill_method(read_listings(spark, folder), _MODE_COLUMNS, "mode")


MODE_FILL_SQL = _fill_sql(
    _MODE_COLUMNS,
    render_per_column(
        "coalesce({c}, " + _mode_sql("{c}", "before") + ") AS {c}", _MODE_COLUMNS
    ),
)


def fill_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Impute weight by case material using each statistic, plus a steel-only mean variant."""
    imputed_df = read_listings(spark, folder).select(KEY, "case_material", "weight_g")
    variants = {f"weight_by_{method}": (method, None) for method in fill.STATISTICS}
    variants["weight_steel_only"] = ("mean", "Steel")
    for output_col, (method, category_value) in variants.items():
        imputed_df = fill.fill_by_category(
            imputed_df,
            "case_material",
            "weight_g",
            method,
            category_value,
            into=output_col,
        )
    return imputed_df.drop("weight_g")


CATEGORY_FILL_SQL = f"""
WITH rows AS {LISTINGS}, statistics AS (
    SELECT case_material, avg(weight_g) AS mean, median(weight_g) AS middle FROM rows GROUP BY 1
), modes AS (
    SELECT case_material, weight_g AS commonest FROM rows GROUP BY 1, 2
    QUALIFY row_number() OVER (
        PARTITION BY case_material ORDER BY count(weight_g) DESC, weight_g) = 1
)
SELECT listing_id, case_material, coalesce(weight_g, mean) AS weight_by_mean,
       coalesce(weight_g, middle) AS weight_by_median,
       coalesce(weight_g, commonest) AS weight_by_mode,
       coalesce(weight_g, if(case_material = 'Steel', mean, NULL)) AS weight_steel_only
FROM rows LEFT JOIN statistics USING (case_material) LEFT JOIN modes USING (case_material)
"""


def fill_group_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Impute diameter, weight and price with the exact medians of comparable listings."""
    listings = read_listings(spark, folder)
    group_keys = presets.MEASURE_GROUPS | presets.PRICE_GROUPS
    return _apply_fill_step(
        listings,
        list(group_keys),
        GroupMedianImputer(group_keys).fit(listings).transform,
    )


GROUP_MEDIAN_FILL_SQL = _fill_sql(
    ["case_diameter", "weight_g", "price_usd"],
    f"""{group_median_fill_sql("case_diameter", "gender")} AS case_diameter,
        {group_median_fill_sql("weight_g", "gender, case_material")} AS weight_g,
        {group_median_fill_sql("price_usd", "gender, case_material, brand")} AS price_usd""",
)


def approx_group_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute prices with the approximate medians of comparable listings."""
    listings = read_listings(spark, folder)
    imputed_df = (
        GroupMedianImputer(presets.PRICE_GROUPS, exact=False)
        .fit(listings)
        .transform(listings)
    )
    is_imputed = col(f"{PRICE}_source").eqNullSafe("group")
    return imputed_df.select(KEY, PRICE, is_imputed.alias("price_filled"))


def chained_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply five missing-value steps in sequence, each to the output of the previous step."""
    steps = [
        ImputationStep(PRICE, "drop"),
        ImputationStep("weight_g", "median", category="gender", only="Female"),
        ImputationStep("weight_g", "mean"),
        ImputationStep("case_diameter", "median"),
        ImputationStep("mechanism", "mode"),
    ]
    imputed_df = fill.apply_imputation_steps(read_listings(spark, folder), steps)
    return imputed_df.select(KEY, PRICE, "weight_g", "case_diameter", "mechanism")


CHAINED_FILL_SQL = f"""
WITH priced AS (
    SELECT * REPLACE ({group_median_fill_sql("weight_g", "gender", "gender = 'Female'")} AS weight_g)
    FROM {LISTINGS} WHERE price_usd IS NOT NULL
)
SELECT listing_id, price_usd, coalesce(weight_g, avg(weight_g) OVER ()) AS weight_g,
       coalesce(case_diameter, median(case_diameter) OVER ()) AS case_diameter,
       coalesce(mechanism, {_mode_sql("mechanism", "priced")}) AS mechanism
FROM priced
"""


def fitted_group_imputer(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the train and test splits with group medians fitted on the training split."""
    listings = with_split(read_listings(spark, folder))
    stages = [
        GroupMedianImputer(presets.MEASURE_GROUPS),
        ConstantImputer(presets.TEXT_FILL_DEFAULTS),
    ]
    model = Pipeline(stages=stages).fit(listings.filter(col("split") == TRAIN))
    return model.transform(listings).select(
        KEY, "split", *presets.MEASURE_GROUPS, *presets.TEXT_FILL_DEFAULTS
    )


TRAINED_FILL_SQL = f"""
SELECT listing_id, split,
       {group_median_fill_sql("case_diameter", "gender", "split = 'train'")} AS case_diameter,
       {group_median_fill_sql("weight_g", "gender, case_material", "split = 'train'")} AS weight_g,
       {DEFAULT_TEXT_FILLS}
FROM (SELECT *, {SPLIT} AS split FROM {LISTINGS})
"""


def fitted_imputer_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Impute app entries from complete-case listings, using overall medians for unseen groups."""
    imputer = GroupMedianImputer(
        presets.MEASURE_GROUPS, complete_cases=True, on_unseen="overall"
    )
    stages = [imputer, ConstantImputer(presets.TEXT_FILL_DEFAULTS)]
    model = Pipeline(stages=stages).fit(read_listings(spark, folder))
    return model.transform(read_table(spark, folder, "app_entries")).selectExpr(
        "entry_id",
        "case_diameter",
        "case_diameter_source AS diameter_source",
        "weight_g",
        "weight_g_source AS weight_source",
        *presets.TEXT_FILL_DEFAULTS,
    )


FALLBACK_FILL_SQL = f"""
WITH complete AS (FROM {LISTINGS} WHERE case_diameter IS NOT NULL AND weight_g IS NOT NULL),
diameters AS (SELECT gender, median(case_diameter) AS diameter FROM complete GROUP BY ALL),
weights AS (SELECT gender, case_material, median(weight_g) AS weight FROM complete GROUP BY ALL)
SELECT entry_id,
       coalesce(e.case_diameter, diameter, (SELECT median(case_diameter) FROM complete))
           AS case_diameter,
       if(e.case_diameter IS NULL, if(diameter IS NULL, 'overall', 'group'), 'given')
           AS diameter_source,
       coalesce(e.weight_g, weight, (SELECT median(weight_g) FROM complete)) AS weight_g,
       if(e.weight_g IS NULL, if(weight IS NULL, 'overall', 'group'), 'given') AS weight_source,
       {DEFAULT_TEXT_FILLS}
FROM {ENTRIES} AS e
LEFT JOIN diameters USING (gender) LEFT JOIN weights USING (gender, case_material)
"""


def lookup_comparable_price(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each app entry's median comparable price, falling back to the overall median."""
    entries = read_table(spark, folder, "app_entries")
    priced_df = with_comparable_price(entries, read_listings(spark, folder))
    return priced_df.select(
        "entry_id", "n_comparables", "comparable_price", "used_default"
    )


COMPARABLE_PRICES_SQL = """
WITH priced AS (FROM listings WHERE isfinite(price_usd)), medians AS (
    SELECT gender, case_material, brand, count(*) AS n, median(price_usd) AS price
    FROM priced GROUP BY ALL
)
SELECT entry_id, coalesce(n, 0) AS n_comparables,
       coalesce(price, (SELECT median(price_usd) FROM priced)) AS comparable_price,
       n IS NULL AS used_default
FROM app_entries LEFT JOIN medians USING (gender, case_material, brand)
"""
