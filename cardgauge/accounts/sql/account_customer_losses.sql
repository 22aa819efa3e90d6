-- The losses of each holder of each open account.
SELECT * EXCLUDE (as_of_date)
FROM (SELECT orig_account_nbr, unnest(if(customer_ids = [], [NULL], customer_ids)) AS customer_id FROM account_card_rollup)
LEFT JOIN customer_loss_load USING (customer_id)
