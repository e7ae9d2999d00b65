-- rows whose remainder lies within three IQRs of the series' quartiles
WITH q AS (SELECT series_id, quantile_cont(remainder, 0.25) AS q1, quantile_cont(remainder, 0.75) AS q3
           FROM series_components GROUP BY series_id)
SELECT c.* FROM series_components c JOIN q USING (series_id)
WHERE c.remainder BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
