-- error, wins, gain over seasonal naive and interval coverage per model
WITH act AS (SELECT series_id, ds, max(y) AS actual FROM daily_demand GROUP BY series_id, ds),
direct AS (SELECT f.*, actual, variance IS NOT NULL AND mean IS NOT NULL AND actual IS NOT NULL AS known,
                  abs(actual - mean) / sqrt(variance) AS z
           FROM (SELECT DISTINCT * FROM forecast_rows WHERE rep IS NULL) f LEFT JOIN act USING (series_id, ds)),
scores AS (SELECT series_id, model, avg(100 * abs(actual - mean) / abs(actual)) FILTER (WHERE actual <> 0) AS mape
           FROM direct GROUP BY series_id, model),
best AS (SELECT series_id, first(model ORDER BY mape, model) AS model FROM scores WHERE mape IS NOT NULL GROUP BY series_id),
cover AS (SELECT model, count(*) FILTER (WHERE known) AS n,
                 count(*) FILTER (WHERE known AND (z <= 1.2815515655446 OR actual = mean)) AS in80,
                 count(*) FILTER (WHERE known AND (z <= 1.9599639845401 OR actual = mean)) AS in95 FROM direct GROUP BY model)
SELECT s.model, count(s.mape) AS n_series, avg(s.mape) AS mean_mape, count(b.model) AS n_best, avg(n.mape - s.mape) AS gain,
       any_value(CASE WHEN c.n > 0 THEN in80 / c.n END) AS coverage80, any_value(CASE WHEN c.n > 0 THEN in95 / c.n END) AS coverage95
FROM scores s JOIN cover c USING (model) LEFT JOIN best b ON b.series_id = s.series_id AND b.model = s.model
LEFT JOIN scores n ON n.series_id = s.series_id AND n.model = 'snaive' GROUP BY s.model
