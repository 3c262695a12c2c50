-- uses: tool_answers
WITH held AS (
    SELECT id, surveyed_in, tool,
        count(*) OVER (PARTITION BY surveyed_in, tool) AS users,
        count(DISTINCT id) OVER (PARTITION BY surveyed_in) AS stacks
    FROM tool_answers
)
SELECT a.surveyed_in, a.tool AS tool_a, b.tool AS tool_b,
    count(*) AS both_count, a.users AS count_a, b.users AS count_b,
    both_count * a.stacks / (a.users * b.users) AS lift,
    both_count / (a.users + b.users - both_count) AS jaccard
FROM held AS a
JOIN held AS b ON a.id = b.id AND a.tool < b.tool
GROUP BY a.surveyed_in, a.tool, b.tool, a.users, b.users, a.stacks
