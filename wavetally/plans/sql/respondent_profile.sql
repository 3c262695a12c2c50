-- uses: harmonized_answers
SELECT *,
    if(
        job_title IN (
            'Business Analyst', 'DBA/Database Engineer', 'Data Administrator', 'Data Analyst',
            'Data Architect', 'Data Engineer', 'Data Scientist', 'Software Engineer'
        ),
        'Data-related', 'Exclude'
    ) AS job_title_group
FROM (
    PIVOT harmonized_answers
    ON question_index IN (
        'age', 'gender', 'country', 'education', 'salary', 'job_title', 'company_size',
        'ds_team_size', 'company_uses_ml', 'coding_exp_years', 'ml_exp', 'tup_usage_count',
        'industry'
    )
    USING min(response)
    GROUP BY id, surveyed_in
)
