-- uses: price_index, model_features
SELECT symbol, count(*) AS n_bars, count(signal) AS n_index_rows,
       count(*) FILTER (signal = 1) AS n_buy,
       count(*) FILTER (signal = -1) AS n_sell,
       count(ma) AS n_training_rows,
       count(features) AS n_predictions,
       n_predictions > 0 AS has_model
FROM load_price_bars
LEFT JOIN price_index USING (symbol, trade_date)
LEFT JOIN training_table USING (symbol, trade_date)
LEFT JOIN model_features USING (symbol, trade_date)
GROUP BY 1
