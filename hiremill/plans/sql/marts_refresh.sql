-- uses: skills_stats, company_stats, market_dynamics
SELECT mart, DATE '2026-06-30' AS stat_date, row_count, coalesce(total, 0)::BIGINT AS vacancy_sum
FROM (SELECT 'skills_stats', count(*), sum(vacancy_count) FROM skills_stats
      UNION ALL SELECT 'company_stats', count(*), sum(active_vacancies) FROM company_stats
      UNION ALL SELECT 'market_dynamics', count(*), sum(total_vacancies) FROM market_dynamics)
    AS marts(mart, row_count, total)
