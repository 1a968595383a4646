WITH cells AS (
    SELECT 'account_holders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM account_holders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'account_plans', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM account_plans)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ledger_txns', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger_txns)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
), source_columns AS (
    SELECT 'account_holders' AS table_name, column_name FROM (DESCRIBE account_holders)
    UNION ALL
    SELECT 'account_plans', column_name FROM (DESCRIBE account_plans)
    UNION ALL
    SELECT 'ledger_txns', column_name FROM (DESCRIBE ledger_txns)
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM source_columns
LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY ALL
