SELECT DISTINCT scenario, unnest(coalesce(climate_years, [1982]))::SMALLINT AS weather_year FROM model_cases
