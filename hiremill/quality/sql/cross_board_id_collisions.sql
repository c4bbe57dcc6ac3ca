SELECT *, (SELECT count(*) FROM vacancy_skills WHERE vacancy_id = shared.vacancy_id) AS link_count,
       (SELECT count(*) FROM vacancy_skills WHERE vacancy_id = shared.vacancy_id)
           * (len(sources) - 1) AS extra_pairs
FROM (SELECT vacancy_id, list(source ORDER BY source) AS sources,
             count(DISTINCT title) AS title_count
      FROM vacancies GROUP BY vacancy_id HAVING count(*) > 1) AS shared
