-- Each logged forecast with usable numbers once, with its error and its price or 0.
SELECT DISTINCT *, abs(sales - predicted) AS error, if(isfinite(unit_price), unit_price, 0) AS price
FROM forecast_log
WHERE isfinite(sales) AND isfinite(predicted) AND isfinite(baseline)
    AND sales >= 0 AND predicted >= 0 AND baseline >= 0
