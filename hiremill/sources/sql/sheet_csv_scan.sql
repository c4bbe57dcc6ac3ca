SELECT row_no, id, name, employer_name, employer_industry, salary_to, salary_currency, key_skills,
       (21 - list_count(list_value(*COLUMNS(* EXCLUDE row_no))))::INT AS null_cells
FROM sheet_rows
