-- uses: visit_delays
SELECT
    count(*) AS total_visits,
    count(delay_minutes) AS moored_visits,
    total_visits - moored_visits AS never_moored,
    100 * moored_visits / nullif(total_visits, 0) AS moored_pct,
    100 * never_moored / nullif(total_visits, 0) AS never_moored_pct
FROM visit_delays
