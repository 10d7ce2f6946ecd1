WITH channel_values AS (
    SELECT hex, unnest([r, g, b]) AS v FROM all_dominant_colors
), bounded AS (
    SELECT hex, v, (CASE WHEN min(v) OVER () = max(v) OVER () THEN 0.5 ELSE 0 END)::DOUBLE AS margin,
           min(v) OVER () - margin AS lo, max(v) OVER () + margin AS hi
    FROM channel_values
), binned AS (
    SELECT hex, lo, hi, least(floor(100 * (v - lo) / (hi - lo)), 99)::INTEGER AS bin FROM bounded
)
SELECT hex, bin, lo + bin * (hi - lo) / 100 AS bin_start, lo + (bin + 1) * (hi - lo) / 100 AS bin_end, count(*) AS n
FROM binned
GROUP BY hex, bin, lo, hi
