-- uses: loan_outcomes
WITH lived AS (
    SELECT
        year(first_month) || 'Q' || quarter(first_month) AS vintage, outcome, duration_m,
        unnest(range(duration_m + 1))::INT AS age_m
    FROM loan_outcomes
), ages AS (
    SELECT
        vintage, age_m,
        count(*) AS n_at_risk,
        count(*) FILTER (age_m = duration_m AND outcome = 'prepaid') AS n_prepaid,
        count(*) FILTER (age_m = duration_m AND outcome <> 'prepaid') AS n_censored,
        n_prepaid / n_at_risk AS hazard
    FROM lived
    GROUP BY vintage, age_m
)
SELECT *, product(1 - hazard) OVER (PARTITION BY vintage ORDER BY age_m) AS survival FROM ages
