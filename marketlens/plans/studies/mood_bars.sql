-- The bars on whose day the symbol was talked about, with the net mood of that talk.
-- uses: numbered_bars, daily_sentiment
SELECT symbol, bar_no, daily_return, net AS mood
FROM numbered_bars JOIN daily_sentiment ON cashtag = '$' || symbol AND post_day = trade_date
