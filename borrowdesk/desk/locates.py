"""Locate request screening: check eligibility and borrow availability before a short sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, last, lit

from borrowdesk.operators.numbering import running_total
from borrowdesk.operators.skew import broadcast_or_salted_join
from borrowdesk.panel.eligibility import short_eligibility
from borrowdesk.sources.scratch import scratch_table

_REQUEST_COLUMNS = ("request_id", "symbol", "request_date", "requested_qty")
_QUOTE_COLUMNS = ("quote_date", "borrow_fee_bps", "hard_to_borrow_flag")

_REJECTION_REASON_SQL = """CASE
    WHEN available_borrow_qty IS NULL THEN 'no_quote'
    WHEN NOT short_eligible THEN 'not_eligible'
    WHEN (requested_qty > 0) IS NOT TRUE THEN 'no_quantity'
END"""
_OUTCOME_SQL = "CASE granted_qty WHEN requested_qty THEN 'full' WHEN 0 THEN 'exhausted' ELSE 'partial' END"


def screen_requests(
    requests: DataFrame, metrics: DataFrame, short_sale_lists: DataFrame
) -> DataFrame:
    """Validate locate requests and allocate the available stock to them.

    ``requests`` must have ``request_id``, ``symbol``, ``request_date`` and ``requested_qty``, and is read twice.

    Each request is matched to its quote: the symbol's latest metrics row before the request date, regardless of age.
    A rejected request's ``status`` is the first that applies of 'no_quote' (no quote, or null availability),
    'not_eligible' (on the request date) and 'no_quantity' (not a positive number). Valid requests are filled in id
    order and marked 'full', 'partial' or 'exhausted'. A quote's total ``granted_qty`` never exceeds its availability.

    Requests may be heavily skewed to one symbol or quote, so the lookup is salted and the allocation runs in chunks.
    """
    requests = requests.select(*_REQUEST_COLUMNS)
    quotes = _lookup_quotes_as_of(
        requests.selectExpr("symbol", "request_date AS date").dropna().distinct(),
        metrics,
        short_sale_lists,
    )
    with_quotes = broadcast_or_salted_join(
        requests, scratch_table(quotes), ["symbol", "request_date"], ["request_id"]
    )
    screened = scratch_table(
        with_quotes.withColumn("status", expr(_REJECTION_REASON_SQL))
    )

    # Cast to decimal because the total quantity requested against one quote can overflow a long.
    requested_qty = col("requested_qty").cast("decimal(28, 0)")
    order_by = ["request_id", "request_date", "requested_qty"]
    with_totals = running_total(
        screened.filter("status IS NULL"),
        requested_qty,
        order_by,
        "asked_so_far",
        by=["symbol", "quote_date"],
    )
    granted_qty = expr(
        "bigint(greatest(0, requested_qty - greatest(0, asked_so_far - available_borrow_qty)))"
    )
    allocated = with_totals.withColumn("granted_qty", granted_qty).withColumn(
        "status", expr(_OUTCOME_SQL)
    )
    rejected = screened.filter("status IS NOT NULL").withColumn("granted_qty", lit(0))
    return (
        allocated.drop("asked_so_far")
        .unionByName(rejected)
        .select(*_REQUEST_COLUMNS, *_QUOTE_COLUMNS, "status", "granted_qty")
    )


def _lookup_quotes_as_of(
    request_keys: DataFrame, metrics: DataFrame, short_sale_lists: DataFrame
) -> DataFrame:
    """Look up the quote and eligibility for each distinct ``symbol`` and ``date`` with a per-symbol as-of join."""
    quote_expr = "struct(date AS quote_date, available_borrow_qty, borrow_fee_bps, hard_to_borrow_flag) AS quote"
    timeline = request_keys.unionByName(
        metrics.selectExpr("symbol", "date", quote_expr), allowMissingColumns=True
    )
    # Sort requests before the same day's quote, which is not available until end of day.
    window = Window.partitionBy("symbol").orderBy("date", isnotnull("quote"))
    last_quote = last("quote", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        timeline.withColumn("known", last_quote)
        .filter("quote IS NULL")
        .select("symbol", "date", "known.*")
    )
    return short_eligibility(matched, short_sale_lists).withColumnRenamed(
        "date", "request_date"
    )
