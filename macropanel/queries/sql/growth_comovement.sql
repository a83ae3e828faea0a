SELECT country_name, count(*)::INT AS rates,
       CASE WHEN min(common) < max(common) AND min(growth_pct) < max(growth_pct)
            THEN corr(growth_pct, common) END AS correlation,
       CASE WHEN min(common) < max(common) THEN regr_slope(growth_pct, common) END AS beta
FROM (SELECT *, median(growth_pct) OVER (PARTITION BY year) AS common FROM annual_growth)
GROUP BY country_name
HAVING count(*) >= 10
