"""Expected results of the rebuild and maintenance jobs, as DuckDB SQL queries."""

from dimledger.retail.model_sql import (
    OPEN_END_DATE,
    STORE_COLUMNS,
    VERSION_COLUMNS,
    build_versions_sql,
)

_FEED_POINTS_CTE = """
    feed_points AS (
        SELECT store_id, changed_at::DATE AS day, true AS present, location, value
        FROM store_feed WHERE store_id IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id, day ORDER BY changed_at DESC, feed_id DESC) = 1
    )"""
_NON_EMPTY_VERSIONS_CTE = "versions AS (SELECT * FROM store_history WHERE coalesce(start_date <= end_date, true))"

REBUILD_FROM_FEED = f"WITH {_FEED_POINTS_CTE} {build_versions_sql('feed_points')}"

REBUILD_FROM_SNAPSHOTS = f"""
    WITH snapshots AS (
        SELECT run_date AS day, max(run_id) AS run_id FROM load_runs WHERE lower(trim(refresh_type)) = 'full' GROUP BY 1
    ),
    held AS (
        SELECT *, true AS present FROM store_batches JOIN snapshots USING (run_id) WHERE store_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY run_id, store_id ORDER BY value DESC NULLS LAST, location DESC NULLS LAST
        ) = 1
    ),
    points AS (
        SELECT store_id, day, present, location, value
        FROM (SELECT DISTINCT store_id, unnest((SELECT list(day) FROM snapshots)) AS day FROM held)
        LEFT JOIN held USING (store_id, day)
    )
    {build_versions_sql("points")}"""

LATE_CHANGES_SPLICE = f"""
    WITH {_FEED_POINTS_CTE}, {_NON_EMPTY_VERSIONS_CTE},
    points AS (
        SELECT * FROM (
            SELECT *, 1 AS rank FROM feed_points
            UNION ALL SELECT store_id, start_date, true, location, value, 2 FROM versions
            UNION ALL SELECT store_id, end_date + 1, false, NULL, NULL, 3 FROM versions WHERE end_date <> {OPEN_END_DATE}
        ) QUALIFY row_number() OVER (PARTITION BY store_id, day ORDER BY rank) = 1
    )
    {build_versions_sql("points")}"""

MERGE_UPSERT = f"""
    WITH incoming AS (
        SELECT * FROM (SELECT DISTINCT * FROM legacy_history WHERE store_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY store_id, start_date) = 1
    )
    SELECT {VERSION_COLUMNS},
           CASE WHEN EXISTS (
               FROM store_history h WHERE h.store_id = i.store_id AND h.start_date IS NOT DISTINCT FROM i.start_date
           ) THEN 'updated' ELSE 'inserted' END AS merge_action
    FROM incoming i
    UNION ALL
    SELECT {VERSION_COLUMNS}, 'kept' FROM store_history h
    WHERE NOT EXISTS (
        FROM incoming i WHERE h.store_id = i.store_id AND h.start_date IS NOT DISTINCT FROM i.start_date
    )"""

COMPACTION = f"""
    WITH {_NON_EMPTY_VERSIONS_CTE},
    marked AS (
        SELECT *, coalesce(start_date = lag(end_date) OVER w + 1, false)
                  AND (location, value) IS NOT DISTINCT FROM lag((location, value)) OVER w AS continues
        FROM versions WINDOW w AS (PARTITION BY store_id ORDER BY start_date NULLS FIRST)
    ),
    chains AS (
        SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY store_id ORDER BY start_date NULLS FIRST) AS chain
        FROM marked
    )
    SELECT {STORE_COLUMNS}, first(start_date ORDER BY start_date NULLS FIRST)::VARCHAR AS start_date,
           last(end_date ORDER BY start_date NULLS FIRST)::VARCHAR AS end_date,
           last(active_flag ORDER BY start_date NULLS FIRST) AS active_flag, count(*) AS versions_joined
    FROM chains GROUP BY {STORE_COLUMNS}, chain"""

REPAIR = f"""
    WITH read AS (
        SELECT {STORE_COLUMNS}, start_date,
               CASE WHEN end_date < DATE '2999-12-31' THEN end_date ELSE {OPEN_END_DATE} END AS end_date
        FROM legacy_history WHERE store_id IS NOT NULL
    ),
    kept AS (
        SELECT * FROM read WHERE coalesce(start_date <= end_date, true)
        QUALIFY row_number() OVER (
            PARTITION BY store_id, start_date ORDER BY end_date DESC, value DESC NULLS LAST, location DESC NULLS LAST
        ) = 1
    ),
    cut AS (
        SELECT * REPLACE (
            least(end_date, lead(start_date) OVER (PARTITION BY store_id ORDER BY start_date NULLS FIRST) - 1)
            AS end_date
        ) FROM kept
    )
    SELECT {VERSION_COLUMNS}
    FROM (SELECT *, CASE WHEN end_date = {OPEN_END_DATE} THEN 'Y' ELSE 'N' END AS active_flag FROM cut)"""

ROLLBACK = f"""
    SELECT {STORE_COLUMNS}, start_date::VARCHAR AS start_date,
           CASE WHEN undone THEN '9999-12-31' ELSE end_date::VARCHAR END AS end_date,
           CASE WHEN undone THEN 'Y' ELSE active_flag END AS active_flag
    FROM (SELECT *, end_date >= DATE '2022-06-30' AND end_date <> {OPEN_END_DATE} AS undone FROM store_history)
    WHERE start_date IS NULL OR start_date <= DATE '2022-06-30'"""

ARCHIVE = f"""
    SELECT {VERSION_COLUMNS}, CASE WHEN year(end_date) < 2022 THEN 'archive' ELSE 'live' END AS destination,
           CASE WHEN year(end_date) < 2022 THEN year(end_date)::INT END AS archive_year
    FROM store_history"""

PLACEHOLDER_LOAD = f"""
    SELECT {VERSION_COLUMNS} FROM store_history
    UNION ALL
    SELECT store_id, NULL, NULL, min(sold_at)::DATE::VARCHAR, '9999-12-31', 'Y'
    FROM store_receipts ANTI JOIN store_history USING (store_id)
    WHERE store_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY store_id"""
