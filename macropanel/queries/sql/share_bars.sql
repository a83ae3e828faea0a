WITH hundredths AS (
    SELECT *, round(contribution_pct * 100) AS part, sum(part) OVER () AS whole
    FROM continent_contribution
)
SELECT continent, contribution_pct, floor(contribution_pct / 100 * 40)::INT AS bar_length,
       repeat('█', bar_length) AS bar,
       if(part * 50 > whole, printf('%.1f%%', round_even(part * 1000 / whole, 0) / 10), '')
           AS pie_label
FROM hundredths
