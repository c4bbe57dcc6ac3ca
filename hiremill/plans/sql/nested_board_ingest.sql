SELECT replace(phrase, ' ', '_') AS query_slug,
       row_number() OVER (PARTITION BY phrase ORDER BY published_at DESC NULLS LAST, id)::INT
           AS position,
       id AS vacancy_id, name AS title,
       id NOT IN (SELECT vacancy_id FROM vacancies_raw WHERE source = 'nested_board') AS is_new
FROM (SELECT DISTINCT * FROM nested_feed)
JOIN (VALUES ('data engineer'), ('analytics engineer'), ('data analyst'), ('ml engineer'))
    AS searches(phrase) ON contains(lower(name), phrase)
WHERE area.id = '1'
QUALIFY position <= 500
