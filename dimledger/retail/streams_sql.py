"""Expected final results of the streaming jobs, as DuckDB SQL queries."""

from dimledger.retail.model_sql import (
    SELECT_FINAL_HISTORY,
    QUEUED_RUNS,
    STORE_COLUMNS,
    valid_on_sql,
    build_load_series_cte,
    build_load_ctes,
)
from dimledger.retail.reports_sql import RECEIPTS_VERSION_LOOKUP
from dimledger.retail.staging_sql import PARSED_LINES_CTES

STAGE_INGEST = f"WITH {PARSED_LINES_CTES} SELECT file_name, {STORE_COLUMNS} FROM parsed WHERE reason IS NULL"

ARRIVING_RUNS = f"""
    WITH RECURSIVE nothing AS (
        SELECT {STORE_COLUMNS}, NULL::DATE AS start_date, NULL::DATE AS end_date, '' AS active_flag
        FROM store_batches WHERE false
    ),
    {build_load_series_cte(QUEUED_RUNS, "store_batches", "nothing")}
    {SELECT_FINAL_HISTORY}"""

FEED_TO_HISTORY = f"""
    WITH RECURSIVE daily AS (
        SELECT received_at::DATE AS run_id, {STORE_COLUMNS} FROM store_feed WHERE store_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id, run_id ORDER BY received_at DESC, feed_id DESC) = 1
    ),
    days AS (SELECT DISTINCT run_id, run_id AS run_date, false AS is_full FROM daily),
    {build_load_series_cte("days", "daily", "store_history")}
    {SELECT_FINAL_HISTORY}"""

LATEST_STAGING = f"""
    SELECT {STORE_COLUMNS}, feed_id, changed_at FROM store_feed WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1"""

REAL_CHANGES = f"""
    SELECT feed_id, {STORE_COLUMNS}, row_number() OVER w = 1 AS is_first,
           lag(location) OVER w AS old_location, lag(value) OVER w AS old_value
    FROM (SELECT DISTINCT * FROM store_feed WHERE store_id IS NOT NULL)
    WINDOW w AS (PARTITION BY store_id ORDER BY received_at, feed_id)
    QUALIFY is_first OR (location, value) IS DISTINCT FROM (old_location, old_value)"""

LATE_ARRIVALS = f"""
    WITH dated AS (
        SELECT *, changed_at::DATE AS day,
               CASE WHEN store_id IS NOT NULL THEN greatest(
                   (SELECT max(start_date) FROM store_history h WHERE h.store_id = m.store_id),
                   max(changed_at::DATE) OVER (
                       PARTITION BY store_id ORDER BY received_at, feed_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                   )
               ) END AS open_day
        FROM (SELECT DISTINCT * FROM store_feed) m
    )
    SELECT feed_id, {STORE_COLUMNS}, day::VARCHAR AS change_date, open_day::VARCHAR AS open_date,
           CASE WHEN store_id IS NULL THEN 'null_key' WHEN day IS NULL THEN 'undated'
                WHEN day < open_day THEN 'late' ELSE 'load' END AS route
    FROM dated"""

FEED_MONITOR = """
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries, count(DISTINCT feed_id) AS messages,
           count(DISTINCT feed_id) FILTER (store_id IS NULL) AS null_keys,
           count(DISTINCT feed_id) FILTER (changed_at IS NULL) AS undated,
           count(DISTINCT feed_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late,
           count(DISTINCT feed_id) FILTER (changed_at::DATE < received_at::DATE) AS backdated
    FROM store_feed GROUP BY 1"""

RECEIPTS_BY_LOCATION = f"""
    SELECT strftime(sold_at, '%Y-%m') AS sale_month, location, count(*) AS receipts,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM ({RECEIPTS_VERSION_LOOKUP}) WHERE matched GROUP BY ALL"""


def _matched_receipts_sql(history_table: str) -> str:
    return f"""(
        SELECT receipt_id, (location, start_date)::STRUCT(location VARCHAR, start_date DATE) AS version
        FROM firsts r JOIN {history_table} h ON r.store_id = h.store_id AND {valid_on_sql("sold_at::DATE")}
        QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY start_date DESC NULLS LAST) = 1
    )"""


RECEIPTS_RETRY = f"""
    WITH {build_load_ctes("caught_up", "store_snapshot", "store_history")},
    firsts AS (
        SELECT *, uploaded_at < DATE '2022-10-29' AS early FROM receipt_uploads
        QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY uploaded_at, upload_id) = 1
    ),
    tries AS (
        SELECT firsts.*, if(early, earlier.version, later.version) AS first_try, later.version AS retry
        FROM firsts
        LEFT JOIN {_matched_receipts_sql("store_history")} earlier USING (receipt_id)
        LEFT JOIN {_matched_receipts_sql("caught_up")} later USING (receipt_id)
    )
    SELECT receipt_id, store_id, sold_at, amount,
           CASE WHEN first_try IS NOT NULL THEN 'matched' WHEN retry IS NOT NULL THEN 'recovered'
                ELSE 'held' END AS status,
           coalesce(first_try, retry).location AS location, coalesce(first_try, retry).start_date::VARCHAR AS start_date
    FROM tries"""
