"""Main text extraction for a DataFrame of HTML pages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialworth.llm.corpus import text_or_empty
from dialworth.llm.html.density import extract_main_text
from dialworth.llm.html.tree import parse_page
from dialworth.session import register_module_by_value

register_module_by_value(__name__)


def with_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as ``output_col``, replacing that column if it exists.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Menus, headers, footers, sidebars, notices, ads, forms, scripts and
    user comments are removed.

    Requires no shuffle, and only the HTML column is sent to Python. All rows are preserved
    regardless of their other columns, and duplicate rows get the same text. Null or empty HTML and
    pages without content yield an empty string. Pages are parsed in full regardless of length or
    nesting depth. Empty input returns no rows.
    """
    return pages.withColumn(
        output_col, F.arrow_udf(_extract, "string")(text_or_empty(html_col))
    )


def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array(
            (extract_main_text(parse_page(page.as_py())) for page in pages), pa.string()
        )
