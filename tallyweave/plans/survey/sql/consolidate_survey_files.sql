-- uses: survey
SELECT wholes['respondent'] AS respondent, wholes['survey_year'] AS survey_year,
    texts['country'] AS country, texts['job_role'] AS job_role, texts['org_size'] AS org_size,
    texts['work_mode'] AS work_mode, texts['years_coding'] AS years_coding,
    texts['languages'] AS languages, texts['data_stores'] AS data_stores,
    numbers['annual_pay'] AS annual_pay, numbers['hours/week'] AS hours_per_week,
    numbers['job sat. (0-10)'] AS job_sat, texts['remarks'] AS remarks
FROM response
