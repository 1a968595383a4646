WITH spans AS (
    SELECT owner_id, txn_at AS window_end,
           count(*) OVER recent AS inflow_count,
           (sum(amount_minor) OVER recent)::DECIMAL(36, 0) * 0.01 AS deposits
    FROM ledger_txns
    WHERE amount_minor > 0 AND owner_id IS NOT NULL AND txn_at IS NOT NULL
    WINDOW recent AS (
        PARTITION BY owner_id ORDER BY epoch_us(txn_at)
        RANGE BETWEEN 30 * 86400000000 - 1 PRECEDING AND CURRENT ROW
    )
)
FROM spans
QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY deposits DESC, window_end) = 1
