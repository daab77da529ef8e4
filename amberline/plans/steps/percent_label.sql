SELECT entity_id, ts, fetched_at,
       CASE WHEN rate = floor(rate) THEN printf('%d %%', CAST(rate AS BIGINT))
            ELSE printf('%.2f %%', rate) END AS error_rate
FROM (SELECT *, CASE WHEN isfinite(value) THEN round_even(value * 100, 0) / 100 END AS rate FROM fetches)
WHERE resolution = '1d' AND metric = 'error_rate'
