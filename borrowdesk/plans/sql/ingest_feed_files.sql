-- The typed values of the accepted lines.
-- uses: judged_lines
SELECT file_name, line_no,
    try_cast(cell['date'] AS DATE) AS date,
    cell['symbol'] AS symbol,
    cell['sector'] AS sector,
    cell['available_borrow_qty']::BIGINT AS available_borrow_qty,
    cell['total_lendable_qty']::BIGINT AS total_lendable_qty,
    cell['borrowed_qty']::BIGINT AS borrowed_qty,
    cell['borrow_fee_bps']::DOUBLE AS borrow_fee_bps,
    cell['lending_rate_pct']::DOUBLE AS lending_rate_pct,
    cell['collateral_requirement_pct']::DOUBLE AS collateral_requirement_pct,
    cell['close_price']::DOUBLE AS close_price,
    cell['avg_daily_value']::DOUBLE AS avg_daily_value,
    cell['data_quality_note'] AS data_quality_note
FROM judged_lines
WHERE reason IS NULL
