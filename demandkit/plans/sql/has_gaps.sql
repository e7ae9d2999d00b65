-- missing-date flags over own and panel spans
WITH s AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi, count(DISTINCT ds) AS n FROM daily_demand GROUP BY series_id),
span AS (SELECT min(ds) AS slo, max(ds) AS shi FROM daily_demand)
SELECT series_id, n < (hi - lo) + 1 AS gaps_own, n < (shi - slo) + 1 AS gaps_full FROM s CROSS JOIN span
