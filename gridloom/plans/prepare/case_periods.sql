SELECT *, if(period = 2050, 2040, period) AS target_year
FROM (SELECT DISTINCT scenario, unnest(investment_periods) AS period FROM model_cases)
