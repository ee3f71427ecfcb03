-- Per-class precision, recall, F1 and support, plus accuracy and macro and weighted means.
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
k AS (SELECT *,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
  tp + fn AS s1, tn + fp AS s0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1,
                CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
                CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS acc FROM k)
SELECT '0' AS name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0.0 END,
  CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0.0 END, CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0.0 END, n FROM f
