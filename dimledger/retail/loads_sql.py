"""Expected results of the load jobs, in DuckDB SQL."""

from dimledger.retail.model_sql import (
    SELECT_FINAL_HISTORY,
    NEXT_DAY,
    NULL_DATE,
    OPEN_END_DATE,
    PRICE_KEYS,
    QUEUED_RUNS,
    STORE_COLUMNS,
    VERSION_COLUMNS,
    build_load_series_cte,
    build_load_ctes,
)
from dimledger.retail.staging_sql import LAST_LINES_CTES

_SELECT_STORES = f"SELECT {VERSION_COLUMNS} FROM result"
_SELECT_PRICES = f"""
    SELECT {", ".join(PRICE_KEYS)}, price, on_promo, facings, shelf_text, remark,
           valid_from::VARCHAR AS valid_from, valid_to::VARCHAR AS valid_to
    FROM result"""
_ROW_COUNTS = f"count(*) AS history_rows, count(*) FILTER (end_date IS NULL OR end_date = {OPEN_END_DATE}) AS current_rows"
_MORNING_LOAD_CTES = build_load_ctes(
    "morning", "store_snapshot", "store_history", full="true"
)


def _initial_versions_cte(open_end: str) -> str:
    return f"""first_day AS (
        SELECT *, DATE '2022-10-26' AS start_date, {open_end} AS end_date, 'Y' AS active_flag FROM store_snapshot
    )"""


DELTA_LOAD = (
    f"WITH {build_load_ctes('result', 'store_delta', 'store_history')} {_SELECT_STORES}"
)

FULL_REFRESH = f"WITH {build_load_ctes('result', 'store_snapshot', 'store_history', full='true')} {_SELECT_STORES}"

INITIAL_LOAD = f"""
    SELECT {STORE_COLUMNS}, '2022-10-26' AS start_date, '9999-12-31' AS end_date, 'Y' AS active_flag
    FROM store_snapshot"""

EMPTY_FULL_REFRESH = f"""
    WITH nothing AS (SELECT {STORE_COLUMNS} FROM store_history WHERE false),
    {build_load_ctes("result", "nothing", "store_history", full="true")}
    {_SELECT_STORES}"""

SAME_DAY_CORRECTION = f"WITH {_MORNING_LOAD_CTES}, {build_load_ctes('result', 'store_delta', 'morning')} {_SELECT_STORES}"

CSV_TO_HISTORY = f"WITH {LAST_LINES_CTES}, {build_load_ctes('result', 'last_lines', 'store_history')} {_SELECT_STORES}"

BOOTSTRAP_FROM_CSV = f"""
    WITH {LAST_LINES_CTES},
    base AS (SELECT *, {NULL_DATE} AS start_date, {NULL_DATE} AS end_date, NULL::VARCHAR AS active_flag FROM last_lines),
    {build_load_ctes("result", "store_delta", "base")}
    {_SELECT_STORES}"""

FEED_TO_DELTA_LOAD = f"""
    WITH latest AS (
        SELECT {STORE_COLUMNS} FROM store_feed WHERE store_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1
    ),
    {build_load_ctes("result", "latest", "store_history", "(SELECT max(received_at)::DATE FROM store_feed)")}
    {_SELECT_STORES}"""

COMPOSITE_KEY_LOAD = f"""
    WITH {build_load_ctes("result", "price_snapshot", "price_history", full="true", open_end=NULL_DATE, prices=True)}
    {_SELECT_PRICES}"""

OPEN_END_SWITCH = f"WITH {build_load_ctes('result', 'price_snapshot', 'price_history', NEXT_DAY, prices=True)} {_SELECT_PRICES}"

OPEN_END_MIGRATION = f"""
    WITH rewritten AS (SELECT * REPLACE (nullif(end_date, {OPEN_END_DATE}) AS end_date) FROM store_history),
    {build_load_ctes("result", "store_delta", "rewritten", NEXT_DAY, open_end=NULL_DATE)}
    {_SELECT_STORES}"""

NULL_OPEN_END = f"""
    WITH {_initial_versions_cte(NULL_DATE)},
    {build_load_ctes("second_day", "store_delta", "first_day", NEXT_DAY, open_end=NULL_DATE)},
    {build_load_ctes("result", "store_snapshot", "second_day", "DATE '2022-10-28'", "true", NULL_DATE)}
    {_SELECT_STORES}"""

REORDERED_NO_FLAG = f"""
    WITH {_initial_versions_cte(OPEN_END_DATE)}, {build_load_ctes("result", "store_delta", "first_day", NEXT_DAY)}
    SELECT start_date::VARCHAR AS valid_from, end_date::VARCHAR AS valid_to, value, location, store_id FROM result"""

REACTIVATION = f"""WITH {_MORNING_LOAD_CTES}, {build_load_ctes("result", "store_delta", "morning", "DATE '2022-10-29'")} {_SELECT_STORES}"""

IDEMPOTENT_RERUN = f"""
    WITH {build_load_ctes("once", "store_delta", "store_history")},
    {build_load_ctes("twice", "store_delta", "once")},
    {build_load_ctes("next_day", "store_delta", "twice", NEXT_DAY)}
    SELECT 1 AS attempt, '2022-10-26' AS run_date, ok::INT - 1 AS return_code, * EXCLUDE (ok)
    FROM once_gate, once_counts
    UNION ALL SELECT 2, '2022-10-26', ok::INT - 1, * EXCLUDE (ok) FROM twice_gate, twice_counts
    UNION ALL SELECT 3, '2022-10-27', ok::INT - 1, * EXCLUDE (ok) FROM next_day_gate, next_day_counts"""

RERUN_AFTER_STOP = f"""
    WITH {_MORNING_LOAD_CTES}
    SELECT 1 AS attempt, 0::BIGINT AS rows_inserted, 0::BIGINT AS rows_updated, {_ROW_COUNTS} FROM store_history
    UNION ALL SELECT 2, * FROM morning_counts, (SELECT {_ROW_COUNTS} FROM morning)
    UNION ALL SELECT 3, 0, 0, {_ROW_COUNTS} FROM morning"""

CONCURRENT_LOADS = f"""
    WITH {_MORNING_LOAD_CTES}, {build_load_ctes("result", "store_delta", "morning")},
    {build_load_ctes("outdated", "store_delta", "store_history")}
    SELECT 'full' AS mode, false AS started_over, ok::INT - 1 AS return_code, * EXCLUDE (ok)
    FROM morning_gate, morning_counts, (SELECT {_ROW_COUNTS} FROM morning)
    UNION ALL
    SELECT 'delta', EXISTS (FROM morning_changes) AND EXISTS (FROM outdated_changes), ok::INT - 1, * EXCLUDE (ok)
    FROM result_gate, result_counts, (SELECT {_ROW_COUNTS} FROM result)"""

RUN_SEQUENCE = f"WITH RECURSIVE {build_load_series_cte(QUEUED_RUNS, 'store_batches', 'store_history')} {SELECT_FINAL_HISTORY}"

RUN_REPORT = f"""
    WITH RECURSIVE {build_load_series_cte(QUEUED_RUNS, "store_batches", "store_history")}
    SELECT run_id, CASE WHEN is_full THEN 'full' ELSE 'delta' END AS mode,
           (SELECT count(*) FROM store_batches b WHERE b.run_id = queue.run_id) AS source_rows,
           outcome.ok::INT - 1 AS return_code, outcome.rows_inserted, outcome.rows_updated
    FROM queue JOIN series USING (step) WHERE outcome IS NOT NULL"""

NEW_TRACKED_COLUMN = f"""
    WITH filled AS (
        SELECT h.*, s.store_format FROM store_history h
        LEFT JOIN store_snapshot_v2 s ON h.store_id = s.store_id AND coalesce(h.end_date, {OPEN_END_DATE}) = {OPEN_END_DATE}
    ),
    {build_load_ctes("refreshed", "store_snapshot_v2", "filled", NEXT_DAY, "true", also_tracked=("store_format",))},
    {build_load_ctes("result", "store_delta_v2", "refreshed", "DATE '2022-10-28'", also_tracked=("store_format",))}
    SELECT {VERSION_COLUMNS.replace(STORE_COLUMNS, f"{STORE_COLUMNS}, store_format")} FROM result"""
