SELECT eco AS raw, count(*) AS requests,
       CASE WHEN length(eco) = 3 AND regexp_full_match(eco, '[A-Ea-e][0-9][0-9]')
            THEN CAST((ascii(upper(substr(eco, 1, 1))) - 65) * 100 + CAST(substr(eco, 2, 2) AS INTEGER) AS SMALLINT)
       END AS code
FROM prediction_requests
GROUP BY eco
