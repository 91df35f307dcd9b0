-- needs: median_prices
SELECT p.symbol, p.time, i.currency, p.price,
    CASE WHEN i.currency <> 'USD' THEN r.time END AS rate_date,
    CASE WHEN i.currency = 'USD' THEN p.price
         WHEN r.symbol = 'USD/' || i.currency THEN p.price / r.price
         ELSE p.price * r.price END AS price_usd
FROM median_prices p JOIN instruments i ON i.symbol = p.symbol AND i.asset_class IN ('metal', 'future')
ASOF LEFT JOIN (SELECT * FROM median_prices WHERE price <> 0) r
    ON r.symbol = CASE WHEN 'USD/' || i.currency IN (SELECT symbol FROM instruments)
                       THEN 'USD/' || i.currency ELSE i.currency || '/USD' END
    AND p.time >= r.time
