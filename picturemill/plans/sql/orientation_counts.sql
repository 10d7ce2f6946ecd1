SELECT orientation, count(*) AS n FROM records GROUP BY ALL
