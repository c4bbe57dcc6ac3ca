WITH RECURSIVE pairs AS (
    SELECT * FROM (SELECT employer.id AS employer_id, employer.name AS name FROM nested_feed
                   UNION SELECT employer_id, employer_name FROM sheet_rows)
    WHERE employer_id <> '' AND name <> ''),
reached(employer_id, other_id) AS (
    SELECT employer_id, employer_id FROM pairs
    UNION
    SELECT reached.employer_id, b.employer_id
    FROM reached JOIN pairs AS a ON a.employer_id = other_id JOIN pairs AS b USING (name))
SELECT DISTINCT employer_id, identity_id,
       count(DISTINCT employer_id) OVER (PARTITION BY identity_id) AS id_count,
       count(DISTINCT name) OVER (PARTITION BY identity_id) AS name_count
FROM pairs JOIN (SELECT employer_id, min(other_id) AS identity_id FROM reached GROUP BY employer_id)
USING (employer_id)
