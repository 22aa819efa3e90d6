-- Accounts connected through shared holders, found by following every link.
WITH RECURSIVE holdings AS (
    SELECT orig_account_nbr, customer_id, bool_or(external_status = 'Z') AS written_off
    FROM account_xref_load
    WHERE orig_account_nbr != '0000000000000000'
    GROUP BY ALL
), reachable AS (
    SELECT orig_account_nbr, orig_account_nbr AS origin FROM holdings
    UNION
    SELECT theirs.orig_account_nbr, origin
    FROM reachable
    JOIN holdings AS mine USING (orig_account_nbr)
    JOIN holdings AS theirs USING (customer_id)
    WHERE origin < theirs.orig_account_nbr
), members AS (
    SELECT orig_account_nbr, min(origin) AS group_id,
        orig_account_nbr IN (SELECT orig_account_nbr FROM claim_case_load) AS claimed
    FROM reachable
    GROUP BY orig_account_nbr
), sizes AS (
    SELECT group_id, count(DISTINCT orig_account_nbr) AS group_accounts, count(DISTINCT customer_id) AS group_customers,
        count(DISTINCT orig_account_nbr) FILTER (written_off) AS group_written_off,
        count(DISTINCT orig_account_nbr) FILTER (claimed) AS group_claimed
    FROM members
    JOIN holdings USING (orig_account_nbr)
    GROUP BY ALL
)
SELECT orig_account_nbr, sizes.* FROM members JOIN sizes USING (group_id)
