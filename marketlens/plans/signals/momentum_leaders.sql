-- uses: price_index
SELECT trade_date, side,
       (row_number() OVER (PARTITION BY trade_date, side
                           ORDER BY direction * (close_price / lagged_close), symbol))::INTEGER
           AS place,
       symbol, close_price / lagged_close AS growth, signal
FROM price_index, (VALUES ('leader', -1), ('laggard', 1)) AS sides(side, direction)
QUALIFY place <= 10
