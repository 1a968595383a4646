WITH inflows AS (
    SELECT t.owner_id AS payer, p.owner_id AS receiver,
           amount_minor::DECIMAL(36, 0) * 0.01 AS amount,
           unnest(list_distinct([t.owner_id, p.owner_id])) AS party
    FROM ledger_txns t
    LEFT JOIN account_plans p USING (plan_id)
    WHERE amount_minor > 0
)
SELECT party AS owner_id,
       sum(if(party = payer, amount, 0)) AS paid,
       sum(if(party = receiver, amount, 0)) AS received,
       sum(if(party = payer AND receiver <> payer, amount, 0)) AS paid_to_others,
       sum(if(party = payer AND receiver IS NULL, amount, 0)) AS paid_unplaced,
       sum(if(party = receiver AND payer IS DISTINCT FROM party, amount, 0)) AS received_from_others
FROM inflows
GROUP BY party
HAVING bool_or(payer IS DISTINCT FROM receiver)
