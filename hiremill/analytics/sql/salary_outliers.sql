-- uses: vacancy_details
SELECT vacancy_id, source, salary_currency, coalesce(salary_from_rub, salary_to_rub) AS pay,
       (peers / 100)::DECIMAL(12, 2) AS peer_median,
       if(pay_cents > 5 * peers, 'high', 'low') AS direction
FROM (SELECT *, round(median(pay_cents) OVER (PARTITION BY experience_level)) AS peers
      FROM vacancy_details)
WHERE pay_cents > 5 * peers OR 5 * pay_cents < peers
