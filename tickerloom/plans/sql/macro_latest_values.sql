SELECT * FROM macro_observations QUALIFY obs_date = max(obs_date) OVER (PARTITION BY indicator_code)
