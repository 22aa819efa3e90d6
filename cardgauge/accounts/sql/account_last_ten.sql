-- The ten newest approved or declined authorisations side by side.
WITH listed AS (
    SELECT orig_account_nbr,
        list({'amt': tran_amount::DOUBLE, 'ts': tran_ts, 'vaa': vaa_score, 'r3': r3_score, 'ems': ems_score}
            ORDER BY tran_ts DESC NULLS LAST, tran_amount DESC NULLS LAST, vaa_score DESC NULLS LAST,
                r3_score DESC NULLS LAST, ems_score DESC NULLS LAST
        ) FILTER (outcome IN ('approved', 'declined')) AS newest
    FROM account_auths
    GROUP BY ALL
)
SELECT orig_account_nbr,
    newest[1].amt AS last_amt_1,
    newest[2].amt AS last_amt_2,
    newest[3].amt AS last_amt_3,
    newest[4].amt AS last_amt_4,
    newest[5].amt AS last_amt_5,
    newest[6].amt AS last_amt_6,
    newest[7].amt AS last_amt_7,
    newest[8].amt AS last_amt_8,
    newest[9].amt AS last_amt_9,
    newest[10].amt AS last_amt_10,
    newest[1].ts AS last_ts_1,
    newest[2].ts AS last_ts_2,
    newest[3].ts AS last_ts_3,
    newest[4].ts AS last_ts_4,
    newest[5].ts AS last_ts_5,
    newest[6].ts AS last_ts_6,
    newest[7].ts AS last_ts_7,
    newest[8].ts AS last_ts_8,
    newest[9].ts AS last_ts_9,
    newest[10].ts AS last_ts_10,
    newest[1].vaa AS last_vaa_1,
    newest[2].vaa AS last_vaa_2,
    newest[3].vaa AS last_vaa_3,
    newest[4].vaa AS last_vaa_4,
    newest[5].vaa AS last_vaa_5,
    newest[6].vaa AS last_vaa_6,
    newest[7].vaa AS last_vaa_7,
    newest[8].vaa AS last_vaa_8,
    newest[9].vaa AS last_vaa_9,
    newest[10].vaa AS last_vaa_10,
    newest[1].r3 AS last_r3_1,
    newest[2].r3 AS last_r3_2,
    newest[3].r3 AS last_r3_3,
    newest[4].r3 AS last_r3_4,
    newest[5].r3 AS last_r3_5,
    newest[6].r3 AS last_r3_6,
    newest[7].r3 AS last_r3_7,
    newest[8].r3 AS last_r3_8,
    newest[9].r3 AS last_r3_9,
    newest[10].r3 AS last_r3_10,
    newest[1].ems AS last_ems_1,
    newest[2].ems AS last_ems_2,
    newest[3].ems AS last_ems_3,
    newest[4].ems AS last_ems_4,
    newest[5].ems AS last_ems_5,
    newest[6].ems AS last_ems_6,
    newest[7].ems AS last_ems_7,
    newest[8].ems AS last_ems_8,
    newest[9].ems AS last_ems_9,
    newest[10].ems AS last_ems_10
FROM listed
