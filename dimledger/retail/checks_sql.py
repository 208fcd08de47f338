"""DuckDB reference queries for the checks and audits."""

from dimledger.retail.model import CALLABLE_TABLES
from dimledger.retail.model_sql import (
    OPEN_END_DATE,
    RUN_DAY,
    VERSION_COLUMNS,
    valid_on_sql,
)

_IS_CURRENT = f"(end_date IS NULL OR end_date = {OPEN_END_DATE})"

VALIDATION_REPORT = f"""
    WITH counted(rule, violations) AS (
        SELECT 'source_duplicate_key', count(store_id)
        FROM (SELECT store_id FROM store_feed GROUP BY 1 HAVING count(*) > 1)
        UNION ALL SELECT 'source_null_key', count(*) FROM store_feed WHERE store_id IS NULL
        UNION ALL SELECT 'target_duplicate_current', count(store_id)
        FROM (SELECT store_id FROM legacy_history WHERE {_IS_CURRENT} GROUP BY 1 HAVING count(*) > 1)
        UNION ALL SELECT 'target_null_key', count(*) FROM legacy_history WHERE {_IS_CURRENT} AND store_id IS NULL
        UNION ALL SELECT 'start_after_run_date', count(*) FROM legacy_history WHERE start_date > {RUN_DAY}
        UNION ALL SELECT 'end_after_open_end', count(*) FROM legacy_history WHERE end_date > {OPEN_END_DATE}
        UNION ALL SELECT 'hidden_open_version', count(*)
        FROM legacy_history WHERE NOT {_IS_CURRENT} AND end_date >= {RUN_DAY}
    )
    SELECT *, violations = 0 AS passed, CASE WHEN max(violations) OVER () = 0 THEN 0 ELSE -1 END AS return_code
    FROM counted"""

_SCHEMAS = " UNION ALL ".join(
    f"SELECT '{table}' AS name, list(lower(column_name)) AS names FROM (DESCRIBE {table})"
    for table in CALLABLE_TABLES
)

CALL_STRUCTURE_CHECK = f"""
    WITH tables AS ({_SCHEMAS}),
    calls AS (
        SELECT request_id, s.names AS source, t.names AS target,
               list_distinct([lower(coalesce(k, '')) FOR k IN coalesce(key_columns, [])]) AS keys,
               [lower(coalesce(a, '')) FOR a IN [start_column, end_column, flag_column]] AS audit,
               [c FOR c IN target IF NOT list_contains(audit, c)] AS business
        FROM load_requests JOIN tables s ON s.name = lower(source_table) JOIN tables t ON t.name = lower(target_table)
    ),
    blamed(request_id, rule, names) AS (
        SELECT request_id, 'key_not_in_source', [k FOR k IN keys IF NOT list_contains(source, k)]
        FROM calls WHERE len(keys) <= 5
        UNION ALL SELECT request_id, 'key_not_in_target', [k FOR k IN keys IF NOT list_contains(target, k)]
        FROM calls WHERE len(keys) <= 5
        UNION ALL SELECT request_id, 'column_mismatch',
            [c FOR c IN source || business IF list_contains(source, c) <> list_contains(business, c)]
        FROM calls
    )
    SELECT request_id, rule, array_to_string(list_sort(names), ',') AS column_names FROM blamed WHERE len(names) > 0
    UNION ALL SELECT request_id, 'unknown_table', NULL FROM load_requests ANTI JOIN calls USING (request_id)
    UNION ALL SELECT request_id, 'start_column', NULL FROM calls WHERE NOT list_contains(target, audit[1])
    UNION ALL SELECT request_id, 'end_column', NULL FROM calls WHERE NOT list_contains(target, audit[2])
    UNION ALL SELECT request_id, 'key_count', NULL FROM calls WHERE len(keys) NOT BETWEEN 1 AND 5"""

TARGET_DUPLICATE_CURRENT = f"""
    SELECT store_id, count(*) AS current_rows,
           min(start_date)::VARCHAR AS first_start, max(start_date)::VARCHAR AS last_start
    FROM legacy_history WHERE {_IS_CURRENT} GROUP BY store_id HAVING count(*) > 1"""

RUN_DATE_CHECK = " UNION ALL ".join(f"""
    SELECT '{table}' AS target_table, run_id, latest_start, later_rows, later_rows = 0 AS passed
    FROM (
        SELECT run_id, (SELECT max(start_date)::VARCHAR FROM {table}) AS latest_start,
               (SELECT count(*) FROM {table} WHERE start_date > run_date) AS later_rows
        FROM load_runs
    )""" for table in ("store_history", "legacy_history"))

OPEN_END_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS target_table, '{marker}' AS open_end, max({end})::VARCHAR AS latest_end,
           coalesce(max({end}) <= try_cast('{marker}' AS DATE), true) AS passed,
           count(*) FILTER ({end} IS NULL OR {end}::VARCHAR = '{marker}') AS current_rows,
           count(*) FILTER ({end} >= {RUN_DAY} AND {end}::VARCHAR <> '{marker}') AS hidden_rows
    FROM {table}"""
    for table, end in (
        ("store_history", "end_date"),
        ("legacy_history", "end_date"),
        ("price_history", "valid_to"),
    )
    for marker in ("none", "2999-12-31", "9999-12-31")
)

HISTORY_ROW_AUDIT = f"""
    WITH counted AS (
        SELECT *, count(*) OVER (PARTITION BY store_id, start_date) AS variants
        FROM (SELECT *, count(*) AS copies FROM legacy_history GROUP BY ALL)
    )
    SELECT {VERSION_COLUMNS}, fault, copies
    FROM counted, LATERAL (VALUES
        ('null_key', store_id IS NULL),
        ('repeated', copies > 1),
        ('conflict', store_id IS NOT NULL AND variants > 1),
        ('reversed', end_date < start_date - 1),
        ('future_start', start_date > {RUN_DAY}),
        ('hidden_open', NOT {_IS_CURRENT} AND end_date >= {RUN_DAY}),
        ('wrong_flag', active_flag IS DISTINCT FROM CASE WHEN {_IS_CURRENT} THEN 'Y' ELSE 'N' END)
    ) faults(fault, found)
    WHERE found"""

HISTORY_OVERLAPS = f"""
    WITH spans AS (
        SELECT store_id, coalesce(start_date, DATE '-infinity') AS first_day, coalesce(end_date, {OPEN_END_DATE}) AS last_day
        FROM legacy_history WHERE store_id IS NOT NULL AND first_day <= last_day
    ),
    edges AS (SELECT store_id, first_day AS day FROM spans UNION SELECT store_id, last_day + 1 FROM spans),
    depths AS (
        SELECT e.store_id, day, count(s.store_id) AS depth
        FROM edges e LEFT JOIN spans s ON e.store_id = s.store_id AND day BETWEEN first_day AND last_day
        GROUP BY ALL
    ),
    pieces AS (
        SELECT *, lead(day) OVER w - 1 AS last_day, count(*) FILTER (depth < 2) OVER w AS stretch
        FROM depths WINDOW w AS (PARTITION BY store_id ORDER BY day)
    )
    SELECT store_id, nullif(min(day), DATE '-infinity')::VARCHAR AS from_date, max(last_day)::VARCHAR AS to_date,
           max(depth) AS max_versions
    FROM pieces WHERE depth > 1 GROUP BY store_id, stretch"""

HISTORY_GAPS = f"""
    WITH versions AS (SELECT * FROM store_history WHERE coalesce(start_date <= end_date, true)),
    uncovered AS (
        SELECT DISTINCT store_id, end_date + 1 AS day FROM versions v
        WHERE NOT EXISTS (FROM versions h WHERE h.store_id = v.store_id AND {valid_on_sql("v.end_date + 1")})
    )
    SELECT store_id, day::VARCHAR AS gap_start, (min(start_date) - 1)::VARCHAR AS gap_end,
           (min(start_date) - day)::INT AS gap_days
    FROM uncovered JOIN versions USING (store_id) WHERE start_date > day GROUP BY store_id, day"""

_NORMALIZED_END_COLUMNS = f"* REPLACE (nullif(nullif(end_date, {OPEN_END_DATE}), DATE '2999-12-31') AS end_date)"

HISTORY_RECONCILIATION = f"""
    WITH verdicts AS (
        SELECT coalesce(l.store_id, n.store_id) AS store_id, coalesce(l.start_date, n.start_date) AS start_date,
               CASE WHEN count(n.store_id) = 0 THEN 'only_legacy'
                    WHEN count(l.store_id) = 0 THEN 'only_new'
                    WHEN bool_and(
                        (l.location, l.value, l.end_date) IS NOT DISTINCT FROM (n.location, n.value, n.end_date)
                    ) THEN 'matching'
                    ELSE 'differing' END AS verdict
        FROM (SELECT {_NORMALIZED_END_COLUMNS} FROM legacy_history) l
        FULL JOIN (SELECT {_NORMALIZED_END_COLUMNS} FROM store_history) n
            ON l.store_id = n.store_id AND l.start_date IS NOT DISTINCT FROM n.start_date
        GROUP BY 1, 2
    )
    SELECT store_id, count(*) FILTER (verdict = 'matching') AS matching,
           count(*) FILTER (verdict = 'differing') AS differing,
           count(*) FILTER (verdict = 'only_legacy') AS only_legacy,
           count(*) FILTER (verdict = 'only_new') AS only_new,
           differing + only_legacy + only_new = 0 AS agrees
    FROM verdicts SEMI JOIN legacy_history USING (store_id) GROUP BY store_id"""
