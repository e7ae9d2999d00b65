-- remainders beyond three IQRs from the series' quartiles
WITH q AS (SELECT series_id, quantile_cont(remainder, 0.25) AS q1, quantile_cont(remainder, 0.75) AS q3
           FROM series_components GROUP BY series_id)
SELECT c.series_id, c.ds, c.y, c.remainder, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper
FROM series_components c JOIN q USING (series_id)
WHERE c.remainder < q1 - 3 * (q3 - q1) OR c.remainder > q3 + 3 * (q3 - q1)
