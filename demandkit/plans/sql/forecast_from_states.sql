-- point forecasts from stored smoothing states
WITH s AS (SELECT DISTINCT * FROM model_states WHERE status = 'ok')
SELECT series_id, model, CAST(h AS INTEGER) AS h, fit_end + CAST(h AS INTEGER) AS ds,
       CASE model WHEN 'ses' THEN level
                  WHEN 'holt' THEN level + h * slope
                  WHEN 'hw_additive' THEN level + h * slope + season[((h - 1) % 7) + 1]
                  WHEN 'hw_multiplicative' THEN (level + h * slope) * season[((h - 1) % 7) + 1]
                  WHEN 'hw_damped' THEN (level + CASE WHEN phi = 1 THEN h ELSE phi * (1 - pow(phi, h)) / (1 - phi) END * slope)
                                        * season[((h - 1) % 7) + 1] END AS mean
FROM s CROSS JOIN range(1, 29) r(h)
