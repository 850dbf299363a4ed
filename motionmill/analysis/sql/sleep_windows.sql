WITH ${sleep_periods}
SELECT * FROM periods
