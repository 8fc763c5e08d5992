"""Queries that validate requests, web forms and app entries."""

from pyspark.sql import DataFrame, SparkSession

from dialworth import presets
from dialworth.operators import validation
from dialworth.plans import requests
from dialworth.queries.shared_sql import (
    DEFAULT_TEXT_FILLS,
    ENTRIES,
    REQUEST_FEATURES,
    REQUESTS,
    decimal,
    render_per_column,
    unpivot_sql,
)
from dialworth.schemas import FEATURES, MEASURES, TEXT_FEATURES, WEB_FORM_FIELDS
from dialworth.sources.published import read_published
from dialworth.sources.scratch import create_scratch_dir
from dialworth.sources.tables import read_table, stream_table
from dialworth.streaming.requests import start_counting_outcomes


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each request based on whether it contains all required keys."""
    parsed_df = requests.read_requests(read_table(spark, folder, "price_requests"))
    return parsed_df.select("request_id", "missing_fields", "error")


REQUIRED_FIELDS_SQL = f"SELECT request_id, missing_fields, error FROM {REQUESTS}"


def parse_request_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse accepted requests into typed feature rows."""
    return requests.extract_request_features(
        read_table(spark, folder, "price_requests")
    ).drop("sent_at")


REQUEST_RECORDS_SQL = (
    f"SELECT request_id, {render_per_column('{c}', FEATURES)} FROM {REQUEST_FEATURES}"
)


def audit_request_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Report web form validation warnings for accepted requests without rejecting them."""
    return requests.validate_requests(
        read_table(spark, folder, "price_requests"),
        read_table(spark, folder, "form_options"),
    )


REQUEST_WARNINGS_SQL = f"""
WITH accepted AS (FROM {REQUESTS} WHERE error IS NULL),
cells AS (
    SELECT *, {decimal("value")} / if(column_name IN ('case_diameter', 'weight_g'), 0.1, 1) AS steps
    FROM {unpivot_sql("accepted", FEATURES, "request_id")}
)
SELECT request_id, column_name AS field_name,
       CASE WHEN coalesce(value, '') = '' THEN 'blank'
            WHEN column_name NOT IN {MEASURES} THEN if(EXISTS (
                FROM form_options AS o
                WHERE form_name = 'web' AND o.field_name = column_name AND option_text = value
            ), NULL, 'not_offered')
            WHEN steps IS NULL THEN 'unreadable'
            WHEN abs(steps - round(steps)) > 1e-6 THEN 'off_step' END AS warning
FROM cells WHERE warning IS NOT NULL
"""


def unseen_level_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report categorical values that appear in requests but not in the listings."""
    return requests.find_unseen_levels(
        read_table(spark, folder, "price_requests"),
        read_table(spark, folder, "listings"),
    )


UNSEEN_LEVELS_SQL = f"""
WITH accepted AS {REQUEST_FEATURES}, known AS (SELECT * REPLACE ({DEFAULT_TEXT_FILLS}) FROM listings)
SELECT column_name AS field_name, value AS field_value, count(*) AS n_requests,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {unpivot_sql("accepted", TEXT_FEATURES, "sent_at")}
ANTI JOIN {unpivot_sql("known", TEXT_FEATURES)} USING (column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
"""


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log into hourly counts of outcomes, and return the final counts."""
    scratch_dir = create_scratch_dir(spark, "outcome-stream")
    request_stream = stream_table(spark, folder, "price_requests")
    start_counting_outcomes(
        request_stream, f"{scratch_dir}/counts", f"{scratch_dir}/progress"
    ).awaitTermination()
    return read_published(spark, f"{scratch_dir}/counts", "outcomes")


HOURLY_OUTCOMES_SQL = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (missing_fields IS NULL) AS n_no_json,
       count(*) FILTER (len(missing_fields) > 0) AS n_missing_fields,
       count(*) FILTER (error IS NULL) AS n_accepted,
       count(*) FILTER (
           error IS NULL AND ({render_per_column(decimal("{c}") + " IS NULL", MEASURES, " OR ")})
       ) AS n_with_gaps
FROM {REQUESTS} GROUP BY 1
"""


def check_blank_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return web form submissions blocked by blank fields, with the first blank field of each."""
    forms = read_table(spark, folder, "web_forms")
    return validation.check_blank(forms, WEB_FORM_FIELDS, ["submission_id"])


BLANK_FIELDS_SQL = f"""
SELECT submission_id, arg_min(column_name, column_pos) AS first_blank, count(*)::INT AS n_blank
FROM {unpivot_sql("web_forms", WEB_FORM_FIELDS, "submission_id")}
WHERE coalesce(value, '') = '' GROUP BY 1
"""


def coerce_form_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast web form measures to numbers, converting unparseable values to null."""
    typed_df = validation.coerce_numbers(
        read_table(spark, folder, "web_forms"), MEASURES
    )
    return typed_df.select("submission_id", *MEASURES, "n_unreadable")


_UNREADABLE_SQL = "(coalesce({c}, '') != '' AND " + decimal("{c}") + " IS NULL)::INT"

FORM_NUMBERS_SQL = f"""
SELECT submission_id, {render_per_column(decimal("{c}") + " AS {c}", MEASURES)},
       {render_per_column(_UNREADABLE_SQL, MEASURES, " + ")} AS n_unreadable
FROM web_forms
"""


def check_entry_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return text values in app entries that are not among the app's allowed options."""
    options = read_table(spark, folder, "form_options").filter("form_name = 'app'")
    entries = read_table(spark, folder, "app_entries")
    return validation.check_options(entries, TEXT_FEATURES, options, ["entry_id"])


INVALID_OPTIONS_SQL = f"""
SELECT entry_id, column_name AS field_name, value AS field_value
FROM {unpivot_sql("app_entries", TEXT_FEATURES, "entry_id")}
ANTI JOIN form_options AS o
    ON form_name = 'app' AND o.field_name = column_name AND option_text = value
WHERE value IS NOT NULL
"""


def check_entry_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return app entry measures that violate the range, step size or allowed-value constraints."""
    entries = read_table(spark, folder, "app_entries")
    return validation.check_limits(entries, presets.APP_LIMITS, ["entry_id"])


ENTRY_LIMITS_SQL = f"""
WITH limits(column_name, low, high, step) AS (
    VALUES ('case_diameter', 28, 70, 0.1), ('weight_g', 46.7, 500, NULL),
           ('warranty_years', 1, 3, 0.5)
)
SELECT entry_id, column_name AS field_name, value AS field_value,
       CASE WHEN low IS NULL AND value NOT IN (3, 5, 10, 20, 50, 100, 200) THEN 'not_offered'
            WHEN value < low THEN 'below_min'
            WHEN value > high THEN 'above_max'
            WHEN abs((value - low) / step - round((value - low) / step)) > 1e-6 THEN 'off_step'
       END AS problem
FROM {unpivot_sql(ENTRIES, MEASURES, "entry_id")} LEFT JOIN limits USING (column_name)
WHERE problem IS NOT NULL
"""


def reconcile_form_options(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the app and web form options with the values found in the listings."""
    listings = read_table(spark, folder, "listings")
    options = read_table(spark, folder, "form_options")
    report = validation.reconcile_options(
        listings, TEXT_FEATURES, options, ["app", "web"]
    )
    return report.withColumnRenamed("n_rows", "n_listings")


OPTION_COVERAGE_SQL = f"""
WITH used AS (
    SELECT column_name AS field_name, value AS option_text, count(*) AS n
    FROM {unpivot_sql("listings", TEXT_FEATURES)} WHERE value IS NOT NULL GROUP BY ALL
), offered AS (
    SELECT field_name, option_text, list(form_name) AS forms FROM form_options
    WHERE form_name IN ('app', 'web') AND field_name IN {TEXT_FEATURES} GROUP BY ALL
)
SELECT field_name, option_text, coalesce(n, 0) AS n_listings,
       coalesce(list_contains(forms, 'app'), false) AS in_app,
       coalesce(list_contains(forms, 'web'), false) AS in_web
FROM used FULL JOIN offered USING (field_name, option_text)
"""
