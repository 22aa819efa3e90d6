-- Open cards rolled up to their account.
SELECT orig_account_nbr,
    list_sort(list_distinct(list(customer_id))) AS customer_ids,
    list_sort(list_distinct(list(current_account_nbr))) AS card_nbrs,
    list_sort(list_distinct(list(card_token))) AS tokens,
    list_sort(list_distinct(list(bin))) AS bins,
    max(sys) AS sys,
    CASE WHEN max(sys) = '6362' THEN 'DISC'
         WHEN max(sys) IN ('1136', '1192', '1246', '1312', '1326', '1327', '1363', '1364', '1365', '1366', '1407',
             '1408', '1409', '1410', '1411', '1468', '1469', '3935') THEN 'MC'
         WHEN max(sys) IN ('3179', '3394', '3659', '3665', '3894', '3895', '3941', '4543', '5156', '5160', '5166',
             '5168', '5931') THEN 'VISA'
         ELSE 'PLCC' END AS card_network,
    min(open_date) AS open_date, max(last_plastic_date) AS last_card_date, max(nbr_of_cards_current) AS cards_issued,
    $run_day - min(open_date) AS days_on_book, $run_day - max(last_plastic_date) AS days_since_last_card
FROM account_xref_load
WHERE orig_account_nbr != '0000000000000000' AND (external_status = 'A' OR external_status IS NULL)
GROUP BY orig_account_nbr
