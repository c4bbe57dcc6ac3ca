SELECT DISTINCT id, job_title, date_posted, remote, min_annual_salary_usd,
       if(company_object IS NULL, NULL,
          {name: company_object.name, industry: company_object.industry}) AS company_object,
       [if(place IS NULL, NULL,
           {city: place.city, country_code: place.country_code, country_name: place.country_name})
        FOR place IN locations] AS locations,
       technology_slugs, 16 AS member_count
FROM flat_feed
