-- uses: bronze_pings
SELECT (row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST))::INTEGER AS place, status, count(*) AS pings
FROM bronze_pings
GROUP BY status
