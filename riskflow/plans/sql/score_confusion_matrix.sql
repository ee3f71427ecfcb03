-- Matched events by actual and predicted class, all four cells.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY inference_timestamp DESC, run_id DESC) AS rn
    FROM location_score_log)
  WHERE rn = 1),
m AS (SELECT lab.is_suspicious AS label, l.is_suspicious AS predicted, -l.anomaly_score AS s
      FROM latest l JOIN location_labels lab USING (event_id)),
cells AS (SELECT a.label, b.predicted FROM (VALUES (0), (1)) a(label), (VALUES (0), (1)) b(predicted))
SELECT CAST(c.label AS INTEGER) AS label, CAST(c.predicted AS INTEGER) AS predicted,
  count(m.label) AS count
FROM cells c LEFT JOIN m ON m.label = c.label AND m.predicted = c.predicted
GROUP BY c.label, c.predicted
