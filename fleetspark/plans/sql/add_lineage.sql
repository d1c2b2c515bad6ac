, d AS (SELECT min(service_date) AS day FROM pings)
SELECT v.*, strftime(d.day, '%Y%m%d') AS date_key, CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP) AS analysed_at,
       'segments/service_date=' || strftime(d.day, '%Y-%m-%d') AS source_path
FROM vehicle_stats v, d WHERE v.service_date = d.day
