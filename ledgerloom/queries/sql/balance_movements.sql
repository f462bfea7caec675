-- uses: daily_movements
SELECT * REPLACE (amount::DOUBLE AS amount, movement::DOUBLE AS movement) FROM daily_movements
