-- uses: model_features
WITH usable AS (
    SELECT *
    FROM saved_models
    WHERE len(weights) = 11 AND len([w FOR w IN weights IF isfinite(w)]) = 11
      AND isfinite(intercept)
)
SELECT example.symbol, trade_date, model_id, label,
       intercept + list_sum([weights[i] * features[i] FOR i IN range(1, 12)]) AS prediction
FROM model_features AS example
LEFT JOIN usable
    ON usable.symbol = example.symbol AND make_timestamp(epoch_us(saved_at)) < trade_date
QUALIFY row_number() OVER (
    PARTITION BY example.symbol, trade_date ORDER BY saved_at DESC, model_id DESC) = 1
