SELECT year(joined_at)::INT AS join_year, count(*) AS customer_count
FROM account_holders
GROUP BY ALL
