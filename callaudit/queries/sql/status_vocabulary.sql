SELECT account_id, prompt_id, answer AS status, sum(n)::BIGINT AS n_verdicts,
       sum(n) / sum(sum(n)) OVER (PARTITION BY account_id, prompt_id) AS share,
       count(*) AS n_spellings, first(spelling ORDER BY n DESC, spelling) AS top_spelling
FROM (SELECT account_id, prompt_id, answer, status AS spelling, count(*) AS n FROM folded_verdicts GROUP BY ALL)
GROUP BY account_id, prompt_id, answer
