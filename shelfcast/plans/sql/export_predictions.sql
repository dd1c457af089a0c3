-- uses: usable_forecasts
SELECT run_id, sku, sale_date, sales, predicted, error AS abs_error FROM usable_forecasts
