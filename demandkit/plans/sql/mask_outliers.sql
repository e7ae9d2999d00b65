-- outlying points masked in place
WITH q AS (SELECT series_id, quantile_cont(remainder, 0.25) AS q1, quantile_cont(remainder, 0.75) AS q3
           FROM series_components GROUP BY series_id),
f AS (SELECT c.*, coalesce(c.remainder < q1 - 3 * (q3 - q1) OR c.remainder > q3 + 3 * (q3 - q1), false) AS flag
      FROM series_components c JOIN q USING (series_id))
SELECT series_id, ds, y, CASE WHEN NOT flag THEN y END AS y_masked, flag AS was_outlier FROM f
