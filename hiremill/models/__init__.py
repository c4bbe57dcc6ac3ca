"""Models that infer attributes missing from postings: pay, seniority, skills and segments."""
