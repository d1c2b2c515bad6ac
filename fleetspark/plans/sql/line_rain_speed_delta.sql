SELECT d.service_date, d.line, d.line_avg_kmph AS dry_kmph, w.line_avg_kmph AS wet_kmph,
       w.line_avg_kmph - d.line_avg_kmph AS delta_kmph
FROM line_rain d JOIN line_rain w
  ON d.service_date = w.service_date AND d.line IS NOT DISTINCT FROM w.line AND d.rain = 0 AND w.rain = 1
