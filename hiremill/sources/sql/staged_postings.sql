-- Staged rows with their fields, the values that core derives, and the rules that they break.
-- uses: parsed_payloads
WITH priced AS (
    SELECT *, staged_id AS vacancy_id,
           CASE WHEN currency IN ('RUR', 'RUB') THEN 1 WHEN currency = 'EUR' THEN 100 END AS rate,
           list_transform([amounts[1:3], amounts[4:6]], lambda a: {
               own: coalesce(a[1], a[2], a[3] * 12),
               rub: if(rate IS NULL, coalesce(a[2], a[1], a[3] * 12) * 90,
                       coalesce(a[1], a[3] * 12) * rate)}) AS annual,
           list_transform(
               [annual[1].own, annual[2].own, annual[1].rub, annual[2].rub],
               lambda a: round(a::DECIMAL(30, 6) * 100 / 12)::BIGINT * 0.01)::DECIMAL(12, 2)[]
               AS monthly
    FROM parsed_payloads WHERE layer = 'staging')
SELECT *, monthly[1] AS salary_from, monthly[2] AS salary_to,
       monthly[3] AS salary_from_rub, monthly[4] AS salary_to_rub,
       CASE WHEN remote THEN 'remote' WHEN hybrid THEN 'hybrid' ELSE 'office' END AS schedule,
       coalesce(remote, schedule_id = 'remote') AS remote_possible,
       list_distinct([
           if(regexp_full_match(vacancy_id, '[1-9][0-9]{0,17}'), NULL, 'bad_id'),
           if(title IS NULL, 'no_title', NULL),
           if(list_count(written) > list_count(amounts), 'bad_amount', NULL),
           if(json_type(j, '$.remote') NOT IN ('BOOLEAN', 'NULL')
              OR json_type(j, '$.hybrid') NOT IN ('BOOLEAN', 'NULL'), 'bad_flag', NULL),
           if(coalesce(flat_date, nested_time) IS NOT NULL AND published_at IS NULL,
              'bad_date', NULL),
           if(greatest(length(company), length(industry)) > 200
              OR greatest(length(region), length(level), length(employment)) > 100
              OR list_max(list_transform(skills, lambda skill: length(skill))) > 100
              OR length(city) > 40 OR length(currency) > 6, 'too_long', NULL)]) AS broken_rules
FROM priced
