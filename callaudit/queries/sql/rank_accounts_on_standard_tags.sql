WITH rates AS (
    SELECT tag, account_id, count(*) AS n, count(*) FILTER (answer = 'yes') AS passed
    FROM current_verdicts
    WHERE answer IN ('yes', 'no') AND tag IN (SELECT lower(trim(tag, ' ')) FROM evaluation_tags WHERE is_standard)
    GROUP BY ALL
)
SELECT r.tag, r.account_id, r.n AS n_decided, r.passed / r.n AS pass_rate, sum(peer.passed) / sum(peer.n) AS peer_rate,
       (1 + count(*) FILTER (peer.passed * r.n > r.passed * peer.n))::INT AS rank_no
FROM rates r LEFT JOIN rates peer ON peer.tag = r.tag AND peer.account_id <> r.account_id
GROUP BY r.tag, r.account_id, r.n, r.passed
