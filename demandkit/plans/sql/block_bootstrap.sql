-- 100 moving-block replicates per series, block 28, md5 draws with seed 2022
WITH s AS (
  SELECT series_id, ds, trend, season, remainder,
         row_number() OVER (PARTITION BY series_id ORDER BY ds) - 1 AS i,
         count(*) OVER (PARTITION BY series_id) AS T, avg(remainder) OVER (PARTITION BY series_id) AS rbar
  FROM series_components),
r AS (SELECT s.*, rep FROM s CROSS JOIN range(1, 101) t(rep) WHERE T >= 28),
o AS (SELECT *, ('0x' || substr(md5('2022|' || series_id || '|' || rep || '|offset'), 1, 8))::UBIGINT % 28 AS o FROM r),
j AS (SELECT *, (i + o) // 28 AS blk, (i + o) % 28 AS within FROM o),
st AS (SELECT *, ('0x' || substr(md5('2022|' || series_id || '|' || rep || '|' || blk), 1, 8))::UBIGINT % (T - 27) AS start FROM j)
SELECT st.series_id, CAST(st.rep AS INTEGER) AS rep, st.ds, st.trend + st.season + (src.remainder - st.rbar) AS y
FROM st JOIN s src ON src.series_id = st.series_id AND src.i = st.start + st.within
