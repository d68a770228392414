-- Per provider request: attempts, rate limits, waits, final outcome and whether scores arrived.
SELECT request_id, min(run_date) AS run_date, min(geo) AS geo, CAST(max(attempt) AS INTEGER) AS attempts,
       count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited, sum(wait_s) AS waited_s,
       arg_max(outcome, struct_pack(a := attempt, c := called_at, i := call_id)) AS final_outcome,
       request_id IN (SELECT request_id FROM interest_scores) AS scored
FROM provider_calls GROUP BY request_id
