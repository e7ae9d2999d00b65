-- twenty log-scale bins of gap-run lengths
WITH span AS (SELECT min(ds) AS slo, max(ds) AS shi FROM daily_demand),
p AS (SELECT DISTINCT series_id, ds FROM daily_demand
      UNION SELECT DISTINCT series_id, slo - 1 FROM daily_demand CROSS JOIN span
      UNION SELECT DISTINCT series_id, shi + 1 FROM daily_demand CROSS JOIN span),
n AS (SELECT series_id, ds, lead(ds) OVER (PARTITION BY series_id ORDER BY ds) AS nx FROM p),
l AS (SELECT log10(nx - ds - 1) AS v FROM n WHERE nx - ds > 1),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM l),
grid AS (SELECT lo, hi, unnest(range(1, CASE WHEN hi > lo THEN 21 ELSE 2 END)) AS bin FROM b WHERE lo IS NOT NULL),
binned AS (
  SELECT CASE WHEN hi > lo THEN least(CAST(floor(20 * (v - lo) / (hi - lo)) AS INTEGER) + 1, 20) ELSE 1 END AS bin,
         count(*) AS n
  FROM l CROSS JOIN b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin,
       pow(10, CASE WHEN hi > lo THEN lo + (g.bin - 1) * ((hi - lo) / 20) ELSE lo END) AS min_len,
       pow(10, CASE WHEN hi > lo THEN lo + g.bin * ((hi - lo) / 20) ELSE hi END) AS max_len,
       coalesce(n, 0) AS n_gaps
FROM grid g LEFT JOIN binned USING (bin)
