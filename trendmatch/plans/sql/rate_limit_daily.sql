-- Per (run_date, geo): requests, calls, rate-limited calls, requests given up and the share.
WITH r AS (SELECT request_id, run_date, geo, count(*) AS calls, count(*) FILTER (WHERE outcome = 'rate_limited') AS rl,
                  arg_max(outcome, struct_pack(a := attempt, c := called_at, i := call_id)) AS final
           FROM provider_calls GROUP BY request_id, run_date, geo)
SELECT run_date, geo, count(*) AS requests, sum(calls) AS calls, sum(rl) AS rate_limited_calls,
       count(*) FILTER (WHERE final <> 'ok') AS given_up, sum(rl) / sum(calls) AS rate_limited_share
FROM r GROUP BY run_date, geo
