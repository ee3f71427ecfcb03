-- Precision, recall and F1 of the suspicious flag (class 1) against analyst labels.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
m AS (SELECT lab.is_suspicious AS label, l.is_suspicious AS predicted, -l.anomaly_score AS s
      FROM latest l JOIN location_labels lab USING (event_id)),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn,
             count(*) AS n FROM m),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p,
                 CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r FROM c)
SELECT p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1,
  tp + fn AS support, n AS matched
FROM pr
