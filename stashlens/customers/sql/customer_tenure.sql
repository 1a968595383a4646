SELECT customer_id,
       first_name || ' ' || last_name AS name,
       if(joined_at <= TIMESTAMP '2025-02-28',
          date_diff('month', joined_at, TIMESTAMP '2025-02-28')
              - (strftime(joined_at, '%d %H%M%S%f') > '28 000000000000')::INT,
          date_diff('month', joined_at, TIMESTAMP '2025-02-28') + (day(joined_at) < 28)::INT
       ) AS tenure_months
FROM account_holders
