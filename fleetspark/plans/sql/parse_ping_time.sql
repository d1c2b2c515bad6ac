-- standalone
SELECT batch_id, vehicle, "time",
       CASE WHEN regexp_full_match("time", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime("time", '%Y-%m-%d %H:%M:%S') END AS ts
FROM bus_pings
