SELECT topic, unnest([2020, 2021, 2022]) AS surveyed_in, unnest(codes) AS question_index
FROM (
    VALUES
        ('job_titles', ['Q5', 'Q5', 'Q23']),
        ('job_tasks', ['Q23', 'Q24', 'Q28']),
        ('languages', ['Q7', 'Q7', 'Q12']),
        ('databases', ['Q29A', 'Q32A', 'Q35']),
        ('visualization', ['Q14', 'Q14', 'Q15']),
        ('ml_algorithms', ['Q17', 'Q17', 'Q18'])
) AS topics (topic, codes)
