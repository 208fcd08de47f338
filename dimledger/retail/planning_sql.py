"""Expected result of the only exact planning job, in DuckDB SQL. Estimates are tested against their error bounds."""

from dimledger.retail.model_sql import CURRENT_STORES

SUSPECT_VALUE_CHANGES = f"""
    WITH usual AS (
        SELECT avg(ln(value / before)) AS mean, nullif(stddev_samp(ln(value / before)), 0) AS spread
        FROM (
            SELECT value, lag(value) OVER (PARTITION BY store_id ORDER BY start_date NULLS FIRST) AS before
            FROM store_history
        ) WHERE value > 0 AND before > 0 AND value <> before
    ),
    pairs AS (
        SELECT store_id, c.value AS old_value, s.value AS new_value
        FROM store_snapshot s JOIN {CURRENT_STORES} c USING (store_id)
        QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY start_date DESC NULLS LAST) = 1
    )
    SELECT pairs.*, abs(ln(new_value / old_value) - mean) / spread AS score, coalesce(score > 4, false) AS suspect
    FROM pairs, usual WHERE old_value > 0 AND new_value > 0 AND old_value <> new_value"""
