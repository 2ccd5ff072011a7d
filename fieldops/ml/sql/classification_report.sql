-- uses: build_features
WITH shares AS (
    SELECT outcome_id, requested_at < TIMESTAMP '2025-01-01' AS is_train,
           avg(if(outcome_id = 0, 1, 0)) FILTER (is_train) OVER (PARTITION BY channel, order_type) AS own_share,
           avg(if(outcome_id = 0, 1, 0)) FILTER (is_train) OVER () AS overall_share
    FROM build_features
), tested AS (
    SELECT outcome_id AS actual, if(own_share > overall_share, 0, 1) AS guess
    FROM shares
    WHERE NOT is_train AND overall_share IS NOT NULL
), counts AS (
    SELECT class,
           (SELECT count(*) FROM tested WHERE actual = class) AS support,
           (SELECT count(*) FROM tested WHERE guess = class) AS predicted,
           (SELECT count(*) FROM tested WHERE actual = class AND guess = class) AS correct
    FROM (SELECT actual AS class FROM tested UNION SELECT guess FROM tested)
), scores AS (
    SELECT *, if(predicted > 0, correct / predicted, 0) AS p, if(support > 0, correct / support, 0) AS r,
           if(p + r > 0, 2 * p * r / (p + r), 0) AS f
    FROM counts
), lines (label, precision_score, recall_score, f1_score, n) AS (
    SELECT CAST(class AS VARCHAR), p, r, f, support FROM scores
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM scores
    UNION ALL
    SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support), sum(support)
    FROM scores
    UNION ALL
    SELECT 'accuracy', share, share, share, n
    FROM (SELECT sum(correct) / sum(support) AS share, sum(support) AS n FROM scores)
)
SELECT * EXCLUDE (n), CAST(n AS BIGINT) AS support FROM lines WHERE n IS NOT NULL
