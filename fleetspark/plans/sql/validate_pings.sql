SELECT batch_id, service_date, vehicle, "time",
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN vehicle IS NULL OR trim(vehicle) = '' THEN 'no_vehicle'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position' END AS reason
FROM parsed
