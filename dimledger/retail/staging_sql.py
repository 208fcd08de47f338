"""Expected results of the staging jobs, as DuckDB SQL queries."""

from itertools import combinations

from dimledger.retail.model_sql import PRICE_KEYS

PARSED_LINES_CTES = """
    fields AS (
        SELECT file_name, line_no,
               list_transform(string_split(line_text, ','), lambda f: nullif(nullif(f, ''), 'NULL')) AS f
        FROM stage_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line_text, ' ') <> ''
    ),
    parsed AS (
        SELECT file_name, line_no, f[1] AS store_id, f[2] AS location, try_cast(f[3] AS BIGINT) AS value,
               CASE WHEN len(f) > 3 THEN 'surplus_fields'
                    WHEN length(f[1]) > 5 OR length(f[2]) > 100 THEN 'too_long'
                    WHEN f[3] IS NOT NULL AND (value IS NULL OR NOT regexp_full_match(f[3], '[+-]?[0-9]+'))
                        THEN 'bad_value'
               END AS reason
        FROM fields
    )"""

LAST_LINES_CTES = f"""{PARSED_LINES_CTES},
    last_lines AS (
        SELECT store_id, location, value FROM parsed WHERE reason IS NULL AND store_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY file_name DESC, line_no DESC) = 1
    )"""

STAGE_CSV_TO_STAGING = f"WITH {PARSED_LINES_CTES} SELECT store_id, location, value FROM parsed WHERE reason IS NULL"

STAGING_LOAD = f"""
    SELECT *, NULL::VARCHAR AS start_date, NULL::VARCHAR AS end_date, NULL::VARCHAR AS active_flag
    FROM ({STAGE_CSV_TO_STAGING})"""

NULL_MARKER_COUNTS = f"""
    WITH {PARSED_LINES_CTES}
    SELECT file_name, count(line_no) AS data_lines, data_lines - count(f[1]) AS null_store_id,
           data_lines - count(f[2]) AS null_location, data_lines - count(f[3]) AS null_value
    FROM (SELECT DISTINCT file_name FROM stage_lines) LEFT JOIN fields USING (file_name) GROUP BY file_name"""

STAGE_POSITIONAL_SCAN = f"""
    WITH {PARSED_LINES_CTES}
    SELECT file_name, f[1] AS field_1, f[2] AS field_2, f[3] AS field_3 FROM fields"""

STAGE_FILE_REPORT = f"""
    WITH {PARSED_LINES_CTES},
    contents AS (SELECT file_name, list(line_text ORDER BY line_no) AS content FROM stage_lines GROUP BY 1),
    files AS (
        SELECT file_name, nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of FROM contents
    )
    SELECT file_name, count(line_no) AS data_lines,
           count(*) FILTER (reason = 'surplus_fields') AS surplus_fields,
           count(*) FILTER (reason = 'too_long') AS too_long,
           count(*) FILTER (reason = 'bad_value') AS bad_value,
           count(line_no) FILTER (reason IS NULL AND store_id IS NULL) AS null_key,
           count(store_id) FILTER (reason IS NULL) AS good_lines,
           copy_of
    FROM files LEFT JOIN parsed USING (file_name)
    GROUP BY file_name, copy_of"""

SOURCE_DUPLICATE_KEYS = """
    SELECT run_id, store_id, count(*) AS row_count, count(DISTINCT (location, value)) AS variants
    FROM store_batches GROUP BY run_id, store_id HAVING count(*) > 1"""

BATCH_SCREENING = """
    SELECT run_id, store_id, location, value, count(*) AS copies,
           CASE WHEN store_id IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY run_id, store_id) > 1 THEN 'conflict'
                ELSE 'load' END AS verdict
    FROM store_batches GROUP BY run_id, store_id, location, value"""

CANDIDATE_KEY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{",".join(candidate_key)}' AS key_columns, count(*) AS distinct_keys,
           count(*) FILTER (size > 1) AS repeated_keys, coalesce(max(size), 0) AS largest_group,
           repeated_keys = 0 AS is_unique
    FROM (SELECT count(*) AS size FROM price_snapshot GROUP BY {", ".join(candidate_key)})"""
    for num_columns in range(1, len(PRICE_KEYS) + 1)
    for candidate_key in combinations(sorted(PRICE_KEYS), num_columns)
)
