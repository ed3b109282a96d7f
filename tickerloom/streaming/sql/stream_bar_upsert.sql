-- uses: streamed_bar_fields
SELECT ticker, trade_date, fields['open'] AS open_price, fields['high'] AS high_price, fields['low'] AS low_price,
    fields['close'] AS close_price, trunc(fields['volume'])::BIGINT AS volume, messages
FROM streamed_bar_fields
