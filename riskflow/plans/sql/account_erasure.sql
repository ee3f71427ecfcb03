-- Rows of each table before and after two accounts are erased.
WITH named AS (
  SELECT *, lower(trim(coalesce(user_id, ''), ' ')) AS name, name IN ('usr_120bcc4ae0', 'usr_68d315df05') AS own FROM location_raw),
devices AS (
  SELECT device_id FROM named WHERE device_id <> '' GROUP BY device_id
  HAVING bool_or(own) AND NOT bool_or(NOT own AND name <> '')),
removed AS (
  SELECT event_id FROM named WHERE own OR (name = '' AND device_id IN (FROM devices))),
logged AS (
  SELECT 'location_score_log' AS table_name, event_id, lower(trim(coalesce(user_id, ''), ' ')) AS name FROM location_score_log
  UNION ALL SELECT 'location_labels', event_id, lower(trim(coalesce(user_id, ''), ' ')) FROM location_labels),
counted AS (
  SELECT 'location_raw' AS table_name, (SELECT count(*) FROM location_raw) AS rows_before, (SELECT count(*) FROM removed) AS rows_removed
  UNION ALL
  SELECT table_name, count(*), count(*) FILTER (WHERE name IN ('usr_120bcc4ae0', 'usr_68d315df05')
    OR (name = '' AND event_id IN (FROM removed))) FROM logged GROUP BY table_name
  UNION ALL
  SELECT 'wifi_raw', count(*), count(*) FILTER (WHERE device_id IN (FROM devices)) FROM wifi_raw)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_left FROM counted
