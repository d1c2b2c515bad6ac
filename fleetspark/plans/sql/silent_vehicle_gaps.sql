SELECT service_date, vehicle, line, brigade, prev_ts AS gap_start, ts AS gap_end, delta_s AS gap_s
FROM segments WHERE delta_s > 900
