"""Shared DuckDB SQL fragments for computing expected results.

Loads are expressed as separate joins, deliberately differing from the Spark plan under test.
"""

from textwrap import dedent

STORE_COLUMNS = "store_id, location, value"
VERSION_COLUMNS = f"{STORE_COLUMNS}, start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date, active_flag"
PRICE_KEYS = ("store_id", "product_id", "channel", "currency", "min_qty")
PRICE_TRACKED = (
    "price",
    "tax_rate",
    "on_promo",
    "facings",
    "shelf_text",
    "remark",
    "tags",
    "pack",
    "reviewed_at",
)

RUN_DAY = "DATE '2022-10-26'"
NEXT_DAY = "DATE '2022-10-27'"
OPEN_END_DATE = "DATE '9999-12-31'"
NULL_DATE = "NULL::DATE"

CURRENT_STORES = f"(SELECT * FROM store_history WHERE end_date IS NULL OR end_date = {OPEN_END_DATE})"


def valid_on_sql(as_of_date: str, alias: str = "h") -> str:
    """Build a predicate that checks whether a store version is valid on `as_of_date`."""
    return f"coalesce({alias}.start_date, {as_of_date}) <= {as_of_date} AND {as_of_date} <= coalesce({alias}.end_date, {as_of_date})"


def build_load_ctes(
    name: str,
    source: str,
    target: str,
    run_date: str = RUN_DAY,
    full: str = "false",
    open_end: str = OPEN_END_DATE,
    prices: bool = False,
    also_tracked: tuple[str, ...] = (),
) -> str:
    """Build the CTEs for one SCD Type 2 load.

    `<name>` is the resulting history, `<name>_gate` has the validation result `ok`, and `<name>_counts` has
    `rows_inserted` and `rows_updated`.
    """
    keys, tracked_columns = (
        (PRICE_KEYS, PRICE_TRACKED)
        if prices
        else (("store_id",), ("location", "value", *also_tracked))
    )
    start, end = ("valid_from", "valid_to") if prices else ("start_date", "end_date")
    active_flag, inactive_flag = (
        ("", "") if prices else (", 'Y' AS active_flag", ", 'N'")
    )
    key_list = ", ".join(keys)
    business_columns = ", ".join(keys + tracked_columns)
    duplicate_or_null_key = " OR ".join(
        ["count(*) > 1", *(f"{key} IS NULL" for key in keys)]
    )
    key_match = " AND ".join(f"s.{key} = t.{key}" for key in keys)
    row_match = " AND ".join(
        [
            key_match,
            *(
                f"s.{column} IS NOT DISTINCT FROM t.{column}"
                for column in tracked_columns
            ),
        ]
    )
    version_match = f"{key_match} AND s.{start} IS NOT DISTINCT FROM t.{start}"
    return dedent(f"""
        {name}_current AS (SELECT * FROM {target} WHERE {end} IS NULL OR {end} = {open_end}),
        {name}_gate AS (
            SELECT NOT EXISTS (SELECT 1 FROM {source} GROUP BY {key_list} HAVING {duplicate_or_null_key})
               AND NOT EXISTS (SELECT 1 FROM {name}_current GROUP BY {key_list} HAVING {duplicate_or_null_key})
               AND NOT EXISTS (
                   SELECT 1 FROM {target}
                   WHERE {start} > {run_date} OR ({end} >= {run_date} AND {end} IS DISTINCT FROM {open_end})
               ) AS ok
        ),
        {name}_changes AS (
            SELECT * FROM (
                SELECT {business_columns}, {run_date} AS {start}, {open_end} AS {end}{active_flag}
                FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {name}_current t WHERE {row_match})
                UNION ALL
                SELECT {business_columns}, {start}, {run_date} - 1{inactive_flag}
                FROM {name}_current t
                WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE {row_match})
                  AND CASE WHEN EXISTS (SELECT 1 FROM {source} s WHERE {key_match})
                           THEN {start} IS DISTINCT FROM {run_date} ELSE {full} END
            ) WHERE (SELECT ok FROM {name}_gate)
        ),
        {name}_counts AS (
            SELECT count(*) - count(t.store_id) AS rows_inserted, count(t.store_id) AS rows_updated
            FROM {name}_changes s LEFT JOIN {target} t ON {version_match}
        ),
        {name} AS (
            SELECT * FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM {name}_changes s WHERE {version_match})
            UNION ALL BY NAME
            SELECT * FROM {name}_changes
        )""")


def build_versions_sql(daily_states: str) -> str:
    """Build a query that derives store versions from daily states.

    `daily_states` has store_id, day, present, location and value, with one row per store and day.
    """
    return dedent(f"""
        SELECT {STORE_COLUMNS}, day::VARCHAR AS start_date,
               coalesce(next_day - 1, {OPEN_END_DATE})::VARCHAR AS end_date,
               CASE WHEN next_day IS NULL THEN 'Y' ELSE 'N' END AS active_flag
        FROM (
            SELECT *, lead(day) OVER (PARTITION BY store_id ORDER BY day NULLS FIRST) AS next_day
            FROM (
                SELECT * FROM {daily_states}
                QUALIFY (present, location, value) IS DISTINCT FROM
                    lag((present, location, value)) OVER (PARTITION BY store_id ORDER BY day NULLS FIRST)
            )
        ) WHERE present""")


def build_load_series_cte(runs: str, batches: str, history: str) -> str:
    """Build the recursive CTE `series`, which applies runs in order, one per `step`.

    `runs` has run_id, run_date and is_full; `batches` has run_id and the store columns. Each step contains
    the history rows, with a null `outcome`, plus one row with the run's `outcome`.
    """
    load_ctes = build_load_ctes(
        "loaded",
        "batch",
        "before",
        "(SELECT run_date FROM run)",
        "(SELECT is_full FROM run)",
    )
    return f"""
        queue AS (SELECT *, row_number() OVER (ORDER BY run_id) AS step FROM {runs}),
        series AS (
            SELECT 0::BIGINT AS step, {STORE_COLUMNS}, start_date, end_date, active_flag,
                   NULL::STRUCT(ok BOOLEAN, rows_inserted BIGINT, rows_updated BIGINT) AS outcome
            FROM (SELECT * FROM {history})
            UNION ALL SELECT 0, NULL, NULL, NULL, NULL, NULL, NULL, (true, 0, 0)
            UNION ALL (
                WITH run AS (SELECT * FROM queue WHERE step = (SELECT max(step) + 1 FROM series)),
                batch AS (SELECT {STORE_COLUMNS} FROM {batches} WHERE run_id = (SELECT run_id FROM run)),
                before AS (SELECT * EXCLUDE (step, outcome) FROM series WHERE outcome IS NULL),
                {load_ctes}
                SELECT step, loaded.*, NULL FROM run, loaded
                UNION ALL
                SELECT step, NULL, NULL, NULL, NULL, NULL, NULL, (ok, rows_inserted, rows_updated)
                FROM run, loaded_gate, loaded_counts
            )
        )"""


QUEUED_RUNS = "(SELECT run_id, run_date, lower(trim(refresh_type)) = 'full' AS is_full FROM load_runs)"
SELECT_FINAL_HISTORY = f"SELECT {VERSION_COLUMNS} FROM series WHERE outcome IS NULL AND step = (SELECT count(*) FROM queue)"
