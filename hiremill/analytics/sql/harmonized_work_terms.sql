-- uses: staged_postings
SELECT source,
       CASE WHEN level IN ('entry_level', 'noExperience') THEN 'junior'
            WHEN level IN ('mid_level', 'between1And3') THEN 'middle'
            WHEN level IN ('senior', 'manager', 'executive', 'between3And6', 'moreThan6')
                THEN 'senior'
            ELSE 'other' END AS seniority,
       if(coalesce(remote, hybrid) IS NULL, coalesce(schedule_id, 'unknown'), schedule) AS schedule,
       CASE json_extract(j, '$.salary.gross')::VARCHAR
           WHEN 'true' THEN 'gross' WHEN 'false' THEN 'net' ELSE 'unknown' END AS pay_basis,
       count(*) AS postings
FROM staged_postings GROUP BY ALL
