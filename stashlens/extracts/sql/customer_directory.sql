SELECT customer_id, first_name || ' ' || last_name AS name, joined_at FROM account_holders
