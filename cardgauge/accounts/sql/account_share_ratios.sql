-- World-tier, online and cross-border shares of approved and declined authorisations.
WITH marked AS (
    SELECT orig_account_nbr, if(outcome IN ('approved', 'declined'), age, NULL) AS age, coalesce(tran_amount, 0) AS amt,
        1 AS cnt, card_tier = 'WRLD' AS world, entry_mode = '81' AS online, country_cd != '840' AS cross_border
    FROM account_auths
)
SELECT orig_account_nbr,
    sum(if(world AND age <= 1, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 1), 0) AS world_cnt_share_1d,
    sum(if(world AND age <= 7, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 7), 0) AS world_cnt_share_7d,
    sum(if(world AND age <= 30, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 30), 0) AS world_cnt_share_30d,
    sum(if(world AND age <= 60, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 60), 0) AS world_cnt_share_60d,
    sum(if(world AND age <= 90, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 90), 0) AS world_cnt_share_90d,
    sum(if(world AND age <= 1, amt, 0)) / nullif(sum(amt) FILTER (age <= 1), 0) AS world_amt_share_1d,
    sum(if(world AND age <= 7, amt, 0)) / nullif(sum(amt) FILTER (age <= 7), 0) AS world_amt_share_7d,
    sum(if(world AND age <= 30, amt, 0)) / nullif(sum(amt) FILTER (age <= 30), 0) AS world_amt_share_30d,
    sum(if(world AND age <= 60, amt, 0)) / nullif(sum(amt) FILTER (age <= 60), 0) AS world_amt_share_60d,
    sum(if(world AND age <= 90, amt, 0)) / nullif(sum(amt) FILTER (age <= 90), 0) AS world_amt_share_90d,
    sum(if(online AND age <= 1, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 1), 0) AS online_cnt_share_1d,
    sum(if(online AND age <= 7, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 7), 0) AS online_cnt_share_7d,
    sum(if(online AND age <= 30, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 30), 0) AS online_cnt_share_30d,
    sum(if(online AND age <= 60, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 60), 0) AS online_cnt_share_60d,
    sum(if(online AND age <= 90, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 90), 0) AS online_cnt_share_90d,
    sum(if(online AND age <= 1, amt, 0)) / nullif(sum(amt) FILTER (age <= 1), 0) AS online_amt_share_1d,
    sum(if(online AND age <= 7, amt, 0)) / nullif(sum(amt) FILTER (age <= 7), 0) AS online_amt_share_7d,
    sum(if(online AND age <= 30, amt, 0)) / nullif(sum(amt) FILTER (age <= 30), 0) AS online_amt_share_30d,
    sum(if(online AND age <= 60, amt, 0)) / nullif(sum(amt) FILTER (age <= 60), 0) AS online_amt_share_60d,
    sum(if(online AND age <= 90, amt, 0)) / nullif(sum(amt) FILTER (age <= 90), 0) AS online_amt_share_90d,
    sum(if(cross_border AND age <= 1, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 1), 0) AS cross_border_cnt_share_1d,
    sum(if(cross_border AND age <= 7, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 7), 0) AS cross_border_cnt_share_7d,
    sum(if(cross_border AND age <= 30, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 30), 0) AS cross_border_cnt_share_30d,
    sum(if(cross_border AND age <= 60, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 60), 0) AS cross_border_cnt_share_60d,
    sum(if(cross_border AND age <= 90, cnt, 0)) / nullif(sum(cnt) FILTER (age <= 90), 0) AS cross_border_cnt_share_90d,
    sum(if(cross_border AND age <= 1, amt, 0)) / nullif(sum(amt) FILTER (age <= 1), 0) AS cross_border_amt_share_1d,
    sum(if(cross_border AND age <= 7, amt, 0)) / nullif(sum(amt) FILTER (age <= 7), 0) AS cross_border_amt_share_7d,
    sum(if(cross_border AND age <= 30, amt, 0)) / nullif(sum(amt) FILTER (age <= 30), 0) AS cross_border_amt_share_30d,
    sum(if(cross_border AND age <= 60, amt, 0)) / nullif(sum(amt) FILTER (age <= 60), 0) AS cross_border_amt_share_60d,
    sum(if(cross_border AND age <= 90, amt, 0)) / nullif(sum(amt) FILTER (age <= 90), 0) AS cross_border_amt_share_90d
FROM marked
GROUP BY ALL
