SELECT count(*) AS n_rows, min(dk_risk) AS min_dk_risk, max(dk_risk) AS max_dk_risk,
       favg(dk_risk) AS avg_dk_risk, stddev_samp(dk_risk) AS stddev_risk
FROM {{risk/score_dk_risk}}
