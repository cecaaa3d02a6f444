-- Change envelopes flattened to row images.
SELECT img.position_id, img.account_id, img.ticker, img.shares_held, img.avg_buy_price, img.last_updated,
       __deleted, _cdc_op, ts_ms
FROM (
    SELECT CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img,
           CASE WHEN op = 'd' THEN 'true' ELSE 'false' END AS __deleted,
           op AS _cdc_op, ts_ms
    FROM position_changes WHERE op IS NOT NULL
) WHERE img IS NOT NULL
