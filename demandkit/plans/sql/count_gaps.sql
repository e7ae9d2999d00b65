-- runs of absent dates per series over the panel span
WITH span AS (SELECT min(ds) AS slo, max(ds) AS shi FROM daily_demand),
p AS (SELECT DISTINCT series_id, ds FROM daily_demand
      UNION SELECT DISTINCT series_id, slo - 1 FROM daily_demand CROSS JOIN span
      UNION SELECT DISTINCT series_id, shi + 1 FROM daily_demand CROSS JOIN span),
n AS (SELECT series_id, ds, lead(ds) OVER (PARTITION BY series_id ORDER BY ds) AS nx FROM p)
SELECT series_id, ds + 1 AS gap_from, nx - 1 AS gap_to, CAST(nx - ds - 1 AS INTEGER) AS n FROM n WHERE nx - ds > 1
