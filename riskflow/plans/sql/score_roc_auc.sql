-- ROC area of -anomaly_score against analyst labels by the rank-sum formula with average ranks.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
m AS (SELECT lab.is_suspicious AS label, l.is_suspicious AS predicted, -l.anomaly_score AS s
      FROM latest l JOIN location_labels lab USING (event_id)),
r AS (SELECT label, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS avg_rank FROM m),
t AS (SELECT sum(avg_rank) FILTER (WHERE label = 1) AS rs, count(*) FILTER (WHERE label = 1) AS p,
             count(*) FILTER (WHERE label = 0) AS n FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc, p AS positives, n AS negatives
FROM t
