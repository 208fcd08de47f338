"""Expected results of the report jobs, as DuckDB SQL queries."""

from dimledger.retail.model_sql import (
    OPEN_END_DATE,
    PRICE_KEYS,
    RUN_DAY,
    STORE_COLUMNS,
    valid_on_sql,
)

_ORDER_BY_START_DESC = "ORDER BY h.start_date DESC NULLS LAST"
_NON_EMPTY_VERSIONS_CTE = "versions AS (SELECT * FROM store_history WHERE coalesce(start_date <= end_date, true))"
_VERSION_WINDOW = "WINDOW w AS (PARTITION BY store_id ORDER BY start_date NULLS FIRST)"


def _history_as_of_sql(date_expr: str) -> str:
    return f"""(
        SELECT * FROM store_history h WHERE {valid_on_sql(date_expr)}
        QUALIFY row_number() OVER (PARTITION BY store_id {_ORDER_BY_START_DESC}) = 1
    )"""


def _receipts_as_of_sql(date_expr: str) -> str:
    return f"""(
        SELECT r.*, h.store_id IS NOT NULL AS matched, location, value, start_date
        FROM (SELECT DISTINCT * FROM store_receipts) r
        LEFT JOIN store_history h ON r.store_id = h.store_id AND {valid_on_sql(date_expr)}
        QUALIFY row_number() OVER (PARTITION BY receipt_id {_ORDER_BY_START_DESC}) = 1
    )"""


HISTORY_AS_OF = f"""
    SELECT {STORE_COLUMNS}, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date
    FROM {_history_as_of_sql("DATE '2021-12-31'")}"""

HISTORY_DIFF = f"""
    SELECT store_id,
           CASE WHEN o.store_id IS NULL THEN 'added' WHEN n.store_id IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type,
           o.location AS old_location, o.value AS old_value, n.location AS new_location, n.value AS new_value
    FROM {_history_as_of_sql("DATE '2021-10-26'")} o FULL JOIN {_history_as_of_sql(RUN_DAY)} n USING (store_id)
    WHERE (o.store_id, o.location, o.value) IS DISTINCT FROM (n.store_id, n.location, n.value)"""

HISTORY_CHANGE_LOG = f"""
    WITH {_NON_EMPTY_VERSIONS_CTE},
    linked AS (
        SELECT *, lag(location) OVER w AS old_location, lag(value) OVER w AS old_value,
               coalesce(start_date = lag(end_date) OVER w + 1, false) AS follows,
               coalesce(lead(start_date) OVER w = end_date + 1, false) AS followed
        FROM versions {_VERSION_WINDOW}
    )
    SELECT store_id, start_date::VARCHAR AS effective_date, 'update' AS operation,
           old_location, old_value, location AS new_location, value AS new_value
    FROM linked WHERE follows AND (location, value) IS DISTINCT FROM (old_location, old_value)
    UNION ALL SELECT store_id, start_date::VARCHAR, 'insert', NULL, NULL, location, value FROM linked WHERE NOT follows
    UNION ALL SELECT store_id, (end_date + 1)::VARCHAR, 'delete', location, value, NULL, NULL
    FROM linked WHERE NOT followed AND end_date <> {OPEN_END_DATE}"""

DAILY_VERSION_CHURN = f"""
    WITH events AS (
        SELECT store_id, start_date AS day, 1 AS step FROM store_history WHERE start_date IS NOT NULL
        UNION ALL SELECT store_id, end_date + 1, -1 FROM store_history WHERE end_date <> {OPEN_END_DATE}
    )
    SELECT day::VARCHAR AS load_date, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
           count(DISTINCT store_id) AS stores_touched,
           (sum(sum(step)) OVER (ORDER BY day))::BIGINT
               + (SELECT count(*) FROM store_history WHERE start_date IS NULL) AS open_after
    FROM events GROUP BY day"""

HISTORY_VERSION_KEYS = f"""
    SELECT store_id, start_date::VARCHAR AS start_date, (row_number() OVER w)::INT AS version_no,
           (count(*) OVER (PARTITION BY store_id))::INT AS version_count,
           sha256(coalesce('10:' || start_date, '-') || strlen(store_id) || ':' || store_id) AS version_key
    FROM store_history {_VERSION_WINDOW}"""

MONTH_END_LOCATION_TOTALS = f"""
    WITH valid AS (
        SELECT day, location, value
        FROM (SELECT last_day(range) AS day FROM range(DATE '2020-01-01', DATE '2022-10-01', INTERVAL 1 MONTH))
        JOIN store_history h ON {valid_on_sql("day")}
        QUALIFY row_number() OVER (PARTITION BY store_id, day {_ORDER_BY_START_DESC}) = 1
    )
    SELECT day::VARCHAR AS month_end, location, count(*) AS stores, sum(value)::DECIMAL(38, 0) AS total_value
    FROM valid GROUP BY ALL"""

TIME_WEIGHTED_VALUE = f"""
    WITH valid AS (
        SELECT * FROM (
            SELECT store_id, start_date, value, unnest(generate_series(
                greatest(start_date, DATE '2020-01-01'), least(end_date, {RUN_DAY}), INTERVAL 1 DAY
            )) AS day
            FROM store_history
        ) h
        QUALIFY row_number() OVER (PARTITION BY store_id, day {_ORDER_BY_START_DESC}) = 1
    )
    SELECT store_id, year(day)::INT AS calendar_year, count(*)::INT AS covered_days, count(value)::INT AS valued_days,
           avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM valid GROUP BY ALL"""

RECEIPTS_VERSION_LOOKUP = f"SELECT * REPLACE (start_date::VARCHAR AS start_date) FROM {_receipts_as_of_sql('sold_at::DATE')}"

REVENUE_AS_WAS_AND_AS_IS = " UNION ALL ".join(
    f"""
    SELECT '{basis}' AS basis, year(sold_at)::INT AS sale_year, location, count(*) AS receipts,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM {_receipts_as_of_sql(date_expr)} WHERE sold_at IS NOT NULL GROUP BY ALL"""
    for basis, date_expr in (("as_was", "sold_at::DATE"), ("as_is", RUN_DAY))
)

PRICE_STORE_INTERVAL_JOIN = f"""
    SELECT {", ".join(PRICE_KEYS)}, valid_from::VARCHAR AS valid_from, start_date::VARCHAR AS start_date,
           first_day::VARCHAR AS from_date, last_day::VARCHAR AS to_date, price, location, value
    FROM (
        SELECT *, greatest(valid_from, start_date) AS first_day, least(valid_to, end_date, {OPEN_END_DATE}) AS last_day
        FROM price_history JOIN store_history USING (store_id)
    ) WHERE coalesce(first_day <= last_day, true)"""

REKEYED_STORE_LINEAGE = f"""
    WITH RECURSIVE {_NON_EMPTY_VERSIONS_CTE},
    ranked AS (
        SELECT *, row_number() OVER w = 1 AS is_first, lead(store_id) OVER w IS NULL AS is_last
        FROM versions {_VERSION_WINDOW}
    ),
    links AS (
        SELECT b.store_id, min(a.store_id) AS predecessor_id
        FROM (FROM ranked WHERE is_first) b LEFT JOIN (FROM ranked WHERE is_last) a
            ON b.start_date = a.end_date + 1 AND b.location = a.location AND b.value = a.value
        GROUP BY 1
    ),
    traced AS (
        SELECT *, store_id AS origin_id, 0 AS hops FROM links WHERE predecessor_id IS NULL
        UNION ALL SELECT l.*, origin_id, hops + 1 FROM links l JOIN traced t ON l.predecessor_id = t.store_id
    )
    SELECT * FROM traced"""

RECEIPTS_RESTATEMENT = f"""
    WITH corrected AS (
        SELECT r.*, f.feed_id, f.location AS new_location, f.value AS new_value, f.changed_at::DATE AS day
        FROM ({RECEIPTS_VERSION_LOOKUP}) r
        JOIN store_feed f ON r.store_id = f.store_id AND f.changed_at::DATE <= r.sold_at::DATE
        QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY f.changed_at DESC, f.feed_id DESC) = 1
    ),
    turns AS (
        SELECT store_id, unnest([start_date, end_date + 1]) AS day
        FROM store_history WHERE (end_date < start_date) IS NOT TRUE
    )
    SELECT receipt_id, store_id, sold_at, amount, if(c.matched, 'changed', 'gained') AS kind,
           location AS old_location, value AS old_value, feed_id, new_location, new_value
    FROM corrected c
    WHERE (NOT c.matched OR (location, value) IS DISTINCT FROM (new_location, new_value))
      AND NOT EXISTS (
          SELECT 1 FROM turns t WHERE t.store_id = c.store_id AND t.day > c.day AND t.day <= c.sold_at::DATE
      )"""
