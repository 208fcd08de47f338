"""Expected results of the dry-run jobs, in DuckDB SQL."""

from dimledger.retail.model_sql import (
    CURRENT_STORES,
    OPEN_END_DATE,
    PRICE_KEYS,
    PRICE_TRACKED,
    RUN_DAY,
    STORE_COLUMNS,
    VERSION_COLUMNS,
)

_IS_CHANGED = (
    "(s.location IS DISTINCT FROM c.location OR s.value IS DISTINCT FROM c.value)"
)
_CHANGE_TYPE_CTES = f"""
    new_rows AS (SELECT * FROM store_snapshot ANTI JOIN {CURRENT_STORES} USING (store_id)),
    changed AS (
        SELECT * FROM store_snapshot s SEMI JOIN {CURRENT_STORES} c ON s.store_id = c.store_id AND {_IS_CHANGED}
    ),
    superseded AS (
        SELECT * FROM {CURRENT_STORES} c SEMI JOIN store_snapshot s ON s.store_id = c.store_id AND {_IS_CHANGED}
        WHERE start_date IS DISTINCT FROM {RUN_DAY}
    ),
    missing AS (SELECT * FROM {CURRENT_STORES} ANTI JOIN store_snapshot USING (store_id)),
    delta_changes AS (
        SELECT {STORE_COLUMNS}, {RUN_DAY} AS start_date, {OPEN_END_DATE} AS end_date, 'Y' AS active_flag
        FROM (FROM new_rows UNION ALL FROM changed)
        UNION ALL SELECT {STORE_COLUMNS}, start_date, {RUN_DAY} - 1, 'N' FROM superseded
    )"""

TABLE_SCAN = f"SELECT {VERSION_COLUMNS} FROM store_history"

CURRENT_ROWS = f"SELECT {VERSION_COLUMNS} FROM {CURRENT_STORES}"

ROW_FINGERPRINT = f"""
    SELECT *, sha256(
        coalesce(strlen(location) || ':' || location, '-')
        || coalesce(strlen(store_id) || ':' || store_id, '-')
        || coalesce(strlen(value::VARCHAR) || ':' || value, '-')
    ) AS fingerprint
    FROM (
        SELECT 'source' AS side, {STORE_COLUMNS} FROM store_snapshot
        UNION ALL SELECT 'target', {STORE_COLUMNS} FROM {CURRENT_STORES}
    )"""

NEW_ROWS = f"""
    WITH {_CHANGE_TYPE_CTES}
    SELECT n.*, CASE WHEN count(h.store_id) > 0 THEN 'reactivated' ELSE 'new' END AS kind,
           max(end_date)::VARCHAR AS last_end_date
    FROM new_rows n LEFT JOIN store_history h ON n.store_id = h.store_id
    GROUP BY ALL"""

CHANGED_ROWS = f"WITH {_CHANGE_TYPE_CTES} SELECT {STORE_COLUMNS} FROM changed"

SUPERSEDED_ROWS = f"WITH {_CHANGE_TYPE_CTES} SELECT {VERSION_COLUMNS} FROM superseded"

MISSING_ROWS = f"WITH {_CHANGE_TYPE_CTES} SELECT {VERSION_COLUMNS} FROM missing"

CHANGE_SET = f"""
    WITH {_CHANGE_TYPE_CTES}
    SELECT {VERSION_COLUMNS},
           CASE WHEN EXISTS (
               FROM store_history h WHERE h.store_id = c.store_id AND h.start_date IS NOT DISTINCT FROM c.start_date
           ) THEN 'update' ELSE 'insert' END AS merge_action
    FROM (FROM delta_changes UNION ALL SELECT {STORE_COLUMNS}, start_date, {RUN_DAY} - 1, 'N' FROM missing) c"""

OPEN_VERSIONS = (
    f"SELECT * EXCLUDE (merge_action) FROM ({CHANGE_SET}) WHERE active_flag = 'Y'"
)

CLOSE_VERSIONS = (
    f"SELECT * EXCLUDE (merge_action) FROM ({CHANGE_SET}) WHERE active_flag = 'N'"
)

CHANGE_SUMMARY = f"""
    WITH {_CHANGE_TYPE_CTES},
    pairs AS (
        SELECT {_IS_CHANGED} AS different, start_date IS NOT DISTINCT FROM {RUN_DAY} AS today
        FROM store_snapshot s JOIN {CURRENT_STORES} c USING (store_id)
    )
    SELECT 'new' AS change_type, count(*) AS row_count FROM new_rows
    UNION ALL SELECT 'missing', count(*) FROM missing
    UNION ALL SELECT 'unchanged', count(*) FROM pairs WHERE NOT different
    UNION ALL SELECT 'corrected', count(*) FROM pairs WHERE different AND today
    UNION ALL SELECT 'changed', count(*) FROM pairs WHERE different AND NOT today"""

CHANGE_PREVIEW = f"""
    WITH {_CHANGE_TYPE_CTES}
    SELECT (row_number() OVER (ORDER BY store_id, start_date NULLS FIRST))::INT AS row_no, {VERSION_COLUMNS}
    FROM delta_changes QUALIFY row_no <= 10"""

CHANGED_PRICE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT {", ".join(PRICE_KEYS)}, valid_from::VARCHAR AS valid_from, '{column}' AS column_name
    FROM price_history h JOIN price_snapshot s USING ({", ".join(PRICE_KEYS)})
    WHERE valid_to IS NULL AND h.{column} IS DISTINCT FROM s.{column}"""
    for column in PRICE_TRACKED
)
