SELECT service_date, CAST(ts AS DATE) AS ping_date, count(*) AS pings,
       max(CAST(epoch(polled_at) AS BIGINT) - (CAST(epoch(ts) AS BIGINT) - 7200)) AS max_delay_s
FROM parsed WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> service_date
GROUP BY ALL
