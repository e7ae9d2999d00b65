-- slope and bend of the trend along polynomials made orthogonal step by step
WITH t AS (SELECT series_id, trend, CAST(row_number() OVER s AS DOUBLE) AS t, count(*) OVER (PARTITION BY series_id) AS n
           FROM series_components WINDOW s AS (PARTITION BY series_id ORDER BY ds)),
one AS (SELECT *, t - avg(t) OVER p AS u FROM t WINDOW p AS (PARTITION BY series_id)),
two AS (SELECT *, u * u - avg(u * u) OVER p AS v FROM one WINDOW p AS (PARTITION BY series_id))
SELECT series_id, any_value(n) AS n,
       CASE WHEN any_value(n) >= 2 THEN sum(trend * u) / sqrt(sum(u * u)) END AS linearity,
       CASE WHEN any_value(n) >= 3 THEN sum(trend * v) / sqrt(sum(v * v)) END AS curvature
FROM two GROUP BY series_id
