-- history since August 2024 beside the direct and the bagged damped forecast
WITH days AS (SELECT series_id, ds, max(y) AS y FROM daily_demand GROUP BY series_id, ds),
bounds AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM days GROUP BY series_id),
grid AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM bounds),
stored AS (SELECT DISTINCT * FROM forecast_rows),
direct AS (SELECT * FROM stored WHERE rep IS NULL AND model = 'hw_damped'),
bagged AS (SELECT series_id, ds, avg(mean) AS bagged FROM stored WHERE rep IS NOT NULL GROUP BY series_id, ds
           HAVING count(mean) > 0),
every AS (SELECT series_id, ds FROM grid UNION SELECT series_id, ds FROM direct UNION SELECT series_id, ds FROM bagged)
SELECT e.series_id, e.ds, d.y AS actual, f.mean AS direct,
       f.mean - 1.2815515655446 * sqrt(f.variance) AS lo80, f.mean + 1.2815515655446 * sqrt(f.variance) AS hi80,
       f.mean - 1.9599639845401 * sqrt(f.variance) AS lo95, f.mean + 1.9599639845401 * sqrt(f.variance) AS hi95, b.bagged
FROM every e LEFT JOIN days d USING (series_id, ds) LEFT JOIN direct f USING (series_id, ds) LEFT JOIN bagged b USING (series_id, ds)
WHERE e.ds >= DATE '2024-08-01' AND e.series_id IN (SELECT series_id FROM stored WHERE rep IS NOT NULL)
