-- normal 80% and 95% bounds of stored forecasts
SELECT *, mean - 1.2815515655446 * sqrt(variance) AS lo80, mean + 1.2815515655446 * sqrt(variance) AS hi80,
       mean - 1.9599639845401 * sqrt(variance) AS lo95, mean + 1.9599639845401 * sqrt(variance) AS hi95 FROM forecast_rows
