-- uses: scored
WITH ranges AS (
    SELECT model_name, min(e) - if(min(e) = max(e), 0.5, 0) AS lo,
           max(e) + if(min(e) = max(e), 0.5, 0) AS hi
    FROM scored GROUP BY ALL
), counts AS (
    SELECT model_name, least(1 + floor((e - lo) / (hi - lo) * 50), 50)::INT AS bin_no, count(*) AS n
    FROM scored JOIN ranges USING (model_name) GROUP BY ALL
)
SELECT model_name, bin_no, lo + (bin_no - 1) * (hi - lo) / 50 AS range_low,
       lo + bin_no * (hi - lo) / 50 AS range_high, coalesce(n, 0) AS frequency
FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (model_name, bin_no)
