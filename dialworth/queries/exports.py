"""Queries on the CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from dialworth.plans.ingest import export_quality, ingest_exports
from dialworth.queries.shared_sql import (
    RULES,
    VALUE_COLUMNS,
    decimal,
    render_per_column,
)
from dialworth.schemas import EXPORT_SCHEMA, NUMERIC_COLUMNS
from dialworth.sources.csv_exports import GAP_TOKENS, infer_types
from dialworth.sources.published import read_published
from dialworth.sources.scratch import create_scratch_dir
from dialworth.sources.tables import read_table, stream_table
from dialworth.streaming.exports import read_valid_listings, start_cleaning

# A line's quoting is valid if rejoining its raw fields reproduces the original line.
_SPLIT_LINES_SQL = f"""(
    SELECT *, list_transform(fields, lambda f: if(f IN {GAP_TOKENS}, NULL, f)) AS texts
    FROM (
        SELECT *, if(array_to_string(raw, ',') = line_text,
                     list_transform(raw, lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)),
                     NULL) AS fields
        FROM (SELECT *,
                     regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
              FROM listing_lines))
)"""

_UNREADABLE_SQL = "{c} IS NOT NULL AND " + decimal("{c}") + " IS NULL"

_RECORDS_SQL = f"""(
    SELECT * REPLACE ({render_per_column(decimal("{c}") + " AS {c}", NUMERIC_COLUMNS)}),
           CASE WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) > 18 THEN 'too_many_fields'
                WHEN {render_per_column(_UNREADABLE_SQL, NUMERIC_COLUMNS, " OR ")} THEN 'bad_number' END AS error
    FROM (SELECT line_id, file_name, line_no, fields, {render_per_column("texts[{i}] AS {c}", VALUE_COLUMNS)}
          FROM {_SPLIT_LINES_SQL} WHERE line_no != 1 AND line_text != '')
)"""


def ingest_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the exports and return the union of parsed and quarantined records."""
    location = create_scratch_dir(spark, "ingest")
    ingest_exports(read_table(spark, folder, "listing_lines"), location)
    rejected = read_published(spark, location, "quarantine").select("line_id", "error")
    listings = read_published(spark, location, "listings")
    return listings.unionByName(rejected, allowMissingColumns=True)


INGESTED_LINES_SQL = f"""
SELECT line_id, {render_per_column("if(error IS NULL, {c}, NULL) AS {c}", VALUE_COLUMNS)}, error
FROM {_RECORDS_SQL}
"""


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each export's column types to find numeric columns that would load as strings."""
    return infer_types(read_table(spark, folder, "listing_lines"), len(EXPORT_SCHEMA))


CSV_TYPES_SQL = f"""
WITH lines AS {_SPLIT_LINES_SQL},
cells AS (
    SELECT file_name, column_pos::INT AS column_pos, texts[column_pos] AS text
    FROM (SELECT *, unnest(range(1, 19)) AS column_pos FROM lines)
    WHERE line_no != 1 AND line_text != '' AND len(fields) <= 18
),
headers AS (
    SELECT file_name, fields FROM lines WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
)
SELECT file_name, column_pos, nullif(fields[column_pos], '') AS header_name,
       count(*) AS n_records, count(*) - count(text) AS n_null,
       count(text) - count({decimal("text")}) AS n_text,
       CASE WHEN n_text > 0 THEN 'string'
            WHEN bool_and(TRY_CAST(text AS BIGINT) IS NOT NULL AND text !~ '.*[.eE].*')
            THEN 'bigint' ELSE 'double' END AS inferred_type
FROM cells LEFT JOIN headers USING (file_name)
GROUP BY 1, 2, 3
"""


def stream_clean_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the exports as a stream, apply the plausibility rules and return the valid listings."""
    work_dir = create_scratch_dir(spark, "clean-stream")
    lines = stream_table(spark, folder, "listing_lines")
    start_cleaning(
        lines, f"{work_dir}/records", f"{work_dir}/progress"
    ).awaitTermination()
    return read_valid_listings(spark, f"{work_dir}/records")


_OUTCOME_SQL = f"""coalesce(error, (
    SELECT arg_min(rule_name, step_no) FROM {RULES} AS rule WHERE rule.gender = record.gender
    AND if(column_name = 'weight_g', weight_g, case_diameter) NOT BETWEEN low AND high
), 'kept')"""

PLAUSIBLE_LINES_SQL = f"""
SELECT * EXCLUDE (line_no, fields, error) FROM {_RECORDS_SQL} AS record
WHERE {_OUTCOME_SQL} = 'kept'
"""


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each export's records by outcome to show how many are excluded from training and why."""
    return export_quality(read_table(spark, folder, "listing_lines"))


EXPORT_QUALITY_SQL = f"""
SELECT file_name, outcome, count(*) AS n_records, min(line_no) AS first_line_no,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS record_share
FROM (SELECT *, {_OUTCOME_SQL} AS outcome FROM {_RECORDS_SQL} AS record) GROUP BY 1, 2
"""
