-- uses: sent, verdicts
SELECT date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS month, environment,
       reason, count(*) AS n_rejected, count(DISTINCT client) AS n_clients,
       count(*) / sum(count(*)) OVER (PARTITION BY month, environment) AS share
FROM sent JOIN verdicts USING (request_id)
GROUP BY month, environment, reason QUALIFY reason IS NOT NULL
