"""Packing of records into JSON pages, and unpacking of pages into their elements."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from gatehouse.functions.json_text import array_elements
from gatehouse.operators.messages import record_to_json
from gatehouse.operators.ordered import OrderedGroups, count_before

# The number of records in a full page.
PAGE_SIZE = 1000


def _concat_page_json(
    by_page: GroupedData, n_records: Column, last_line_id_col: str
) -> DataFrame:
    """Concatenate the ``json`` of each page's records or fragments in ``line_id`` order."""
    sorted_json = sort_array(collect_list(struct("line_id", "json")))["json"]
    aggs = {
        "n_records": n_records.cast("int"),
        "line_id": F.min("line_id"),
        "last_line_id": F.max(last_line_id_col),
        "json": array_join(sorted_json, ","),
    }
    pages = by_page.agg(*(value.alias(name) for name, value in aggs.items()))
    return pages.select("page_no", *aggs)


def pack_pages(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate records into JSON arrays in ``line_id`` order. Only the last page may be partial.

    ``page_no`` is consecutive from 0. The records are shuffled once, into blocks of consecutive
    lines. Only the few pages that span a block boundary are shuffled again.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be positive, not {page_size}")
    encoded = records.select("line_id", record_to_json().alias("json"))
    indexed = OrderedGroups.of(encoded, [], ["line_id"]).with_running(
        place=count_before()
    )
    by_page = indexed.group_within_blocks(
        expr(f"place DIV {page_size:d}").alias("page_no")
    )
    fragments = _concat_page_json(by_page, count("*"), "line_id")
    is_full_page = col("n_records") == page_size
    merged = _concat_page_json(
        fragments.where(~is_full_page).groupBy("page_no"),
        F.sum("n_records"),
        "last_line_id",
    )
    pages = fragments.where(is_full_page).union(merged).sortWithinPartitions("page_no")
    pages = pages.withColumn("json", concat(lit("["), "json", lit("]")))
    return pages.withColumnsRenamed({"line_id": "first_line_id", "json": "body"})


def explode_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """Explode each page into one row per element, as a JSON string, preserving page order.

    A body that is not a complete JSON array (a failed request, the end marker, an error page, a
    truncated response) produces no rows.
    """
    elements = posexplode(array_elements(col("body")))
    return pages.select("page_no", *keep, elements.alias("element_no", "msg_json"))
