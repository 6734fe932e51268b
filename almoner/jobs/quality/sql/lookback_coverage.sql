-- Each revision that is over an hour late, under the smallest power of two of hours that covers it.
WITH needs AS (
    SELECT min(hours) AS lookback_hours
    FROM revisions JOIN (SELECT CAST(2 ** range AS BIGINT) AS hours FROM range(28))
      ON epoch_us(arrived_at) - epoch_us(updated_at) <= hours * 3600000000
    GROUP BY aid_id, revision
)
SELECT lookback_hours, count(*) AS revisions,
       sum(count(*)) OVER (ORDER BY lookback_hours) / sum(count(*)) OVER () AS share_caught
FROM needs WHERE lookback_hours > 1 GROUP BY lookback_hours
