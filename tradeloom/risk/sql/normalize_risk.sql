SELECT *, favg(dk_risk) OVER () AS avg_dk_risk, stddev_samp(dk_risk) OVER () AS stddev_risk,
       20 * ((dk_risk - min(dk_risk) OVER ()) / nullif(max(dk_risk) OVER () - min(dk_risk) OVER (), 0))
           AS min_max_dk_risk
FROM {{risk/score_dk_risk}}
