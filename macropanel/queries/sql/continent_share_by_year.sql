WITH shares AS (
    SELECT *, total / sum(total) OVER (PARTITION BY year) * 100 AS share_pct FROM continent_years
)
SELECT this.continent, this.year, this.total AS total_gdp_usd, this.share_pct,
       this.share_pct - prior.share_pct AS share_change_pts
FROM shares this
LEFT JOIN shares prior ON prior.continent = this.continent AND prior.year = this.year - 1
