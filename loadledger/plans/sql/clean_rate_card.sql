SELECT * FROM clean_rates
