"""Parse and audit JSON requests to the pricing endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth import presets
from dialworth.functions.columns import col, cols, count_true
from dialworth.operators.fill import fill_constant
from dialworth.operators.shape import ensure_min_partitions
from dialworth.operators.validation import coerce_numbers, unpivot_fields, validate_form
from dialworth.schemas import FEATURE_LABELS, FEATURES, MEASURES, TEXT_FEATURES
from dialworth.sources.json_records import NO_JSON, parse_records


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Replace ``request_body`` with string feature columns, ``missing_fields`` and ``error``."""
    return parse_records(requests, "request_body", FEATURE_LABELS)


def read_requests(request_log: DataFrame) -> DataFrame:
    """Parse the request log with :func:`parse_bodies` and deduplicate by ``request_id``.

    Parsing first shuffles only the required fields instead of whole bodies. Streaming input has
    no watermark because duplicates can arrive arbitrarily late, so the state retains every ID.
    """
    return parse_bodies(ensure_min_partitions(request_log)).dropDuplicates(
        ["request_id"]
    )


def extract_request_features(request_log: DataFrame) -> DataFrame:
    """Return accepted requests with typed features. Unparseable numbers become null."""
    accepted = read_requests(request_log).filter("error IS NULL")
    return coerce_numbers(accepted, MEASURES).select("request_id", "sent_at", *FEATURES)


def validate_requests(request_log: DataFrame, form_options: DataFrame) -> DataFrame:
    """Validate each accepted request against the web form's rules."""
    accepted = read_requests(request_log).filter("error IS NULL")
    options = form_options.filter("form_name = 'web'")
    return validate_form(
        accepted, TEXT_FEATURES, options, presets.WEB_LIMITS, ["request_id"]
    )


def find_unseen_levels(request_log: DataFrame, listings: DataFrame) -> DataFrame:
    """Find categorical values in requests but not listings, which a model would silently ignore."""
    known_levels = unpivot_fields(
        fill_constant(listings, presets.TEXT_FILL_DEFAULTS), TEXT_FEATURES
    ).distinct()
    request_levels = (
        unpivot_fields(
            extract_request_features(request_log), TEXT_FEATURES, keep=["sent_at"]
        )
        .groupBy(known_levels.columns)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    # An anti join would be pushed below the aggregate, where frequent values cause data skew.
    joined = request_levels.join(
        known_levels.withColumn("is_known", F.lit(True)), known_levels.columns, "left"
    )
    return joined.filter("is_known IS NULL").drop("is_known")


def count_hourly_outcomes(request_log: DataFrame) -> DataFrame:
    """Count requests per UTC hour: rejected, accepted, and accepted with a null numeric feature."""
    requests = coerce_numbers(read_requests(request_log), MEASURES)
    is_accepted = col("error").isNull()
    has_null_measure = count_true(measure.isNull() for measure in cols(MEASURES)) > 0
    return requests.groupBy(
        F.window("sent_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_if(col("error") == NO_JSON).alias("n_no_json"),
        F.count_if(col("error") != NO_JSON).alias("n_missing_fields"),
        F.count_if(is_accepted).alias("n_accepted"),
        F.count_if(is_accepted & has_null_measure).alias("n_with_gaps"),
    )
