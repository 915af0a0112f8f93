-- uses: indicator_panel
SELECT symbol, trade_date, obv,
       if(obv_change > 0, 1, 0) AS obv_vote,
       close_price, lagged_close,
       if(momentum > 0, 1, 0) AS momentum_vote,
       if(rsi - 50 > 1e-9, 1, 0) AS rsi_vote,
       if(k - 80 > 1e-9, 1, 0) AS stochastic_vote,
       if(ma_slope > 0, 1, 0) AS ma_vote,
       obv_vote + momentum_vote + rsi_vote + stochastic_vote + ma_vote AS votes,
       CASE WHEN votes = 5 THEN 1 WHEN votes <= 1 THEN -1 ELSE 0 END AS signal,
       if(close_price > prev_close, 1, -1) AS label,
       signal * label AS spike,
       if(spike > 0, 1, 0) AS correct,
       if(spike < 0, -1, 0) AS error
FROM indicator_panel
