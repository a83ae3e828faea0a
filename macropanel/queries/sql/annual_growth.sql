SELECT this.country_name, this.year, this.gdp_usd,
       (this.gdp_usd / prior.gdp_usd - 1) * 100 AS growth_pct
FROM country_totals this
JOIN country_totals prior ON prior.country_name = this.country_name AND prior.year = this.year - 1
